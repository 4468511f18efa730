-- Served current counts against counts recomputed from the raw store, 2026-03-01 to 03-03, where they differ.
WITH cur AS (
  SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
  FROM ad_click_aggregates GROUP BY ad_id, click_minute),
served AS (SELECT ad_id, epoch_us(click_minute) AS m, count FROM cur
           WHERE count > 0 AND click_minute >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
             AND click_minute < TIMESTAMPTZ '2026-03-03 00:00:00+00'),
rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn FROM rec),
all_counts AS (
  SELECT ad_id, (click_ts - (((click_ts % 60000) + 60000) % 60000)) * 1000 AS m, count(*) AS count
  FROM ranked WHERE rn = 1 GROUP BY ALL),
recomputed AS (
  SELECT * FROM all_counts
  WHERE m >= epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') AND m < epoch_us(TIMESTAMPTZ '2026-03-03 00:00:00+00'))
SELECT coalesce(s.ad_id, r.ad_id) AS ad_id, make_timestamp(coalesce(s.m, r.m)) AS click_minute,
       coalesce(s.count, 0) AS served_count, coalesce(r.count, 0) AS recomputed_count,
       coalesce(s.count, 0) - coalesce(r.count, 0) AS diff
FROM served s FULL OUTER JOIN recomputed r ON s.ad_id = r.ad_id AND s.m = r.m
WHERE coalesce(s.count, 0) <> coalesce(r.count, 0)
