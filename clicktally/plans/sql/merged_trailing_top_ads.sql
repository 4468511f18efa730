-- Top 10 ads by their summed per-minute top-10 counts over the 60 minutes ending at 2026-03-02 12:00 UTC, beside their true window counts.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn FROM rec),
k AS (SELECT ad_id, click_ts, click_ts - (((click_ts % 60000) + 60000) % 60000) AS m FROM ranked WHERE rn = 1),
mc AS (SELECT ad_id, m, count(*) AS count FROM k GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY count DESC, ad_id) AS r FROM mc),
w AS (SELECT * FROM top WHERE r <= 10
        AND m >= epoch_ms(TIMESTAMPTZ '2026-03-02 11:01:00+00') AND m < epoch_ms(TIMESTAMPTZ '2026-03-02 12:01:00+00')),
merged AS (SELECT ad_id, CAST(sum(count) AS BIGINT) AS merged_count FROM w GROUP BY ad_id),
true_counts AS (SELECT ad_id, count(*) AS true_count FROM k
                WHERE click_ts >= epoch_ms(TIMESTAMPTZ '2026-03-02 11:01:00+00')
                  AND click_ts < epoch_ms(TIMESTAMPTZ '2026-03-02 12:01:00+00') GROUP BY ad_id),
o AS (SELECT CAST(row_number() OVER (ORDER BY merged_count DESC, ad_id) AS INTEGER) AS rank, ad_id, merged_count FROM merged)
SELECT o.rank, o.ad_id, o.merged_count, coalesce(t.true_count, 0) AS true_count
FROM o LEFT JOIN true_counts t USING (ad_id) WHERE o.rank <= 10
