-- Records per arrival second and the running total over seconds.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
s AS (SELECT make_timestamp((epoch_us(ingest_ts) // 1000000) * 1000000) AS ingest_second, count(*) AS records
      FROM rec GROUP BY 1)
SELECT ingest_second, records, CAST(sum(records) OVER (ORDER BY ingest_second) AS BIGINT) AS running_total FROM s
