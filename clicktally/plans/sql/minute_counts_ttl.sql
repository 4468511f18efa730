-- Minute counts of the records kept by time-to-live dedup.
WITH RECURSIVE rec AS (SELECT DISTINCT * FROM click_archive),
o AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS pos FROM rec),
walk(event_id, pos, anchor, kept) AS (
  SELECT event_id, pos, click_ts, true FROM o WHERE pos = 1
  UNION ALL
  SELECT o.event_id, o.pos,
         CASE WHEN o.click_ts > w.anchor + 600000 THEN o.click_ts ELSE w.anchor END,
         o.click_ts > w.anchor + 600000
  FROM walk w JOIN o ON o.event_id = w.event_id AND o.pos = w.pos + 1)
SELECT o.ad_id, make_timestamp((o.click_ts - (((o.click_ts % 60000) + 60000) % 60000)) * 1000) AS click_minute,
       count(*) AS count
FROM walk w JOIN o USING (event_id, pos) WHERE w.kept GROUP BY ALL
