-- Recomputed counts for 2026-03-01 to 03-03, plus 0 for stored keys with a current count but no clicks.
WITH cur AS (
  SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
  FROM ad_click_aggregates GROUP BY ad_id, click_minute),
served AS (SELECT ad_id, epoch_us(click_minute) AS m FROM cur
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
SELECT ad_id, make_timestamp(m) AS click_minute, count FROM recomputed
UNION ALL
SELECT s.ad_id, make_timestamp(s.m), 0 FROM served s ANTI JOIN recomputed r ON s.ad_id = r.ad_id AND s.m = r.m
