-- Arrival lag of every record and whether it is above 60 s.
WITH rec AS (SELECT DISTINCT * FROM click_archive)
SELECT src_partition, src_offset, event_id, epoch_us(ingest_ts) // 1000 - click_ts AS lag_ms,
       epoch_us(ingest_ts) // 1000 - click_ts > 60000 AS is_late
FROM rec
