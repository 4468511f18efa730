-- Time-to-live dedup walked record by record per event id (ttl 600 000 ms of event time).
WITH RECURSIVE rec AS (SELECT DISTINCT * FROM click_archive),
o AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS pos FROM rec),
walk(event_id, pos, anchor, kept, k) AS (
  SELECT event_id, pos, click_ts, true, 1 FROM o WHERE pos = 1
  UNION ALL
  SELECT o.event_id, o.pos,
         CASE WHEN o.click_ts > w.anchor + 600000 THEN o.click_ts ELSE w.anchor END,
         o.click_ts > w.anchor + 600000,
         w.k + CASE WHEN o.click_ts > w.anchor + 600000 THEN 1 ELSE 0 END
  FROM walk w JOIN o ON o.event_id = w.event_id AND o.pos = w.pos + 1)
SELECT o.src_partition, o.src_offset, o.event_id, o.ad_id, o.click_ts, CAST(w.k AS INTEGER) AS copy_rank
FROM walk w JOIN o USING (event_id, pos) WHERE w.kept
