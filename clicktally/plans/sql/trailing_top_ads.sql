-- Top 10 ads by deduplicated clicks summed over the 60 minute buckets ending at 2026-03-02 12:00 UTC.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn FROM rec),
c AS (SELECT ad_id, count(*) AS count FROM ranked
      WHERE rn = 1 AND click_ts >= epoch_ms(TIMESTAMPTZ '2026-03-02 11:01:00+00')
        AND click_ts < epoch_ms(TIMESTAMPTZ '2026-03-02 12:01:00+00') GROUP BY ad_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, ad_id) AS INTEGER) AS rank, ad_id, count FROM c)
SELECT * FROM r WHERE rank <= 10
