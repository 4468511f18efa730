-- Deduplicated clicks per ad per UTC minute of arrival.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec)
SELECT ad_id, make_timestamp((epoch_us(ingest_ts) // 60000000) * 60000000) AS ingest_minute, count(*) AS count
FROM ranked WHERE rn = 1 GROUP BY ALL
