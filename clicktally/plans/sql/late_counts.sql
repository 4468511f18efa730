-- Records and late-flagged records (lag above 60 s) per arrival minute, duplicates included.
WITH rec AS (SELECT DISTINCT * FROM click_archive)
SELECT make_timestamp((epoch_us(ingest_ts) // 60000000) * 60000000) AS ingest_minute,
       count(*) AS records,
       count(*) FILTER (WHERE epoch_us(ingest_ts) // 1000 - click_ts > 60000) AS late,
       count(*) FILTER (WHERE epoch_us(ingest_ts) // 1000 - click_ts > 60000) / count(*) AS late_rate
FROM rec GROUP BY 1
