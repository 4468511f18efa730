-- For every ad and minute bucket, the sum of the ad's counts over the last 10 minutes.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec),
mc AS (
  SELECT ad_id, (click_ts - (((click_ts % 60000) + 60000) % 60000)) // 60000 AS mn, count(*) AS count
  FROM ranked WHERE rn = 1 GROUP BY ALL)
SELECT a.ad_id, make_timestamp(a.mn * 60000000) AS click_minute, a.count,
       CAST(sum(b.count) AS BIGINT) AS rolling_count
FROM mc a JOIN mc b ON a.ad_id = b.ad_id AND b.mn BETWEEN a.mn - 9 AND a.mn
GROUP BY a.ad_id, a.mn, a.count
