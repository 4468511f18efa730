-- Lag of the last record of every arrival minute, and the minute's largest lag.
WITH rec AS (SELECT DISTINCT * FROM click_archive)
SELECT make_timestamp((epoch_us(ingest_ts) // 60000000) * 60000000) AS ingest_minute,
       arg_max(epoch_us(ingest_ts) // 1000 - click_ts, (ingest_ts, src_partition, src_offset)) AS last_lag_ms,
       max(epoch_us(ingest_ts) // 1000 - click_ts) AS max_lag_ms
FROM rec GROUP BY 1
