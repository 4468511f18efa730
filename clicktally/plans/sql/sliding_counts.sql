-- Deduplicated clicks per ad in 5-minute windows sliding by 1 minute.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec),
k AS (SELECT ad_id, click_ts, click_ts - (((click_ts % 60000) + 60000) % 60000) AS m FROM ranked WHERE rn = 1),
w AS (SELECT ad_id, m - i * 60000 AS s FROM k, range(0, 5) t(i))
SELECT ad_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 300000) * 1000) AS window_end, count(*) AS count
FROM w GROUP BY ALL
