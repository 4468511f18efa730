-- ad-1007's deduplicated clicks in the 60 minute buckets ending with the one holding 2026-03-02 12:00 UTC.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn FROM rec)
SELECT 'ad-1007' AS ad_id, TIMESTAMPTZ '2026-03-02 11:01:00+00' AS window_start,
       TIMESTAMPTZ '2026-03-02 12:01:00+00' AS window_end,
       count(*) FILTER (WHERE ad_id = 'ad-1007'
         AND click_ts >= epoch_ms(TIMESTAMPTZ '2026-03-02 11:01:00+00')
         AND click_ts < epoch_ms(TIMESTAMPTZ '2026-03-02 12:01:00+00')) AS count
FROM ranked WHERE rn = 1
