-- Top 10 ads per minute of the deduplicated minute counts; ties by ad_id.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec),
mc AS (
  SELECT ad_id, make_timestamp((click_ts - (((click_ts % 60000) + 60000) % 60000)) * 1000) AS click_minute,
         count(*) AS count
  FROM ranked WHERE rn = 1 GROUP BY ALL),
r AS (
  SELECT click_minute, CAST(row_number() OVER (PARTITION BY click_minute ORDER BY count DESC, ad_id) AS INTEGER) AS rank,
         ad_id, count FROM mc)
SELECT * FROM r WHERE rank <= 10
