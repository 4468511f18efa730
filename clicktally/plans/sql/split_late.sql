-- Deduplicated clicks (without far-ahead clocks) with their stream time and whether their minute was still open.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec),
d AS (SELECT * FROM ranked WHERE rn = 1 AND click_ts - epoch_us(ingest_ts) // 1000 <= 300000),
t AS (SELECT *, max(click_ts) OVER (ORDER BY ingest_ts, src_partition, src_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time FROM d)
SELECT src_partition, src_offset, event_id, ad_id, click_ts, stream_time,
       coalesce(NOT (click_ts - (((click_ts % 60000) + 60000) % 60000) + 60000 <= stream_time), true) AS accepted
FROM t
