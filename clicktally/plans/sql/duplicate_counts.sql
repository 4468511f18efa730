-- Records and duplicates (not the first arrival of their event id) per arrival minute.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec)
SELECT make_timestamp((epoch_us(ingest_ts) // 60000000) * 60000000) AS ingest_minute,
       count(*) AS records, count(*) FILTER (WHERE rn > 1) AS duplicates,
       count(*) FILTER (WHERE rn > 1) / count(*) AS duplicate_rate
FROM ranked GROUP BY 1
