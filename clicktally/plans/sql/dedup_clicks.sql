-- First arrival of every event id (exact text) in the order ingest_ts, src_partition, src_offset.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec)
SELECT event_id, ad_id, click_ts, user_id, ip, country, ingest_ts, src_partition, src_offset
FROM ranked WHERE rn = 1
