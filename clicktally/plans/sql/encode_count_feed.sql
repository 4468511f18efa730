-- Every kept click in arrival order revises its (ad, minute) total: sequence number, ad id key and JSON payload.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn FROM rec),
k AS (SELECT ad_id, ingest_ts, src_partition, src_offset, click_ts - (((click_ts % 60000) + 60000) % 60000) AS m
      FROM ranked WHERE rn = 1),
c AS (SELECT *, row_number() OVER (ORDER BY ingest_ts, src_partition, src_offset) AS seq,
             count(*) OVER (PARTITION BY ad_id, m ORDER BY ingest_ts, src_partition, src_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
      FROM k)
SELECT CAST(seq AS BIGINT) AS seq, encode(ad_id) AS msg_key,
       encode(CAST(json_object('adId', ad_id,
                               'clickMinute', strftime(make_timestamp(m * 1000), '%Y-%m-%dT%H:%M:%SZ'),
                               'count', total) AS VARCHAR)) AS payload
FROM c
