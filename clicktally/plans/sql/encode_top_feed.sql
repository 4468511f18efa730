-- Each minute's top 10 ads as one JSON record keyed by the ISO minute.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn FROM rec),
mc AS (SELECT ad_id, click_ts - (((click_ts % 60000) + 60000) % 60000) AS m, count(*) AS count
       FROM ranked WHERE rn = 1 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY count DESC, ad_id) AS rank,
             strftime(make_timestamp(m * 1000), '%Y-%m-%dT%H:%M:%SZ') AS mt FROM mc),
lists AS (SELECT m, mt, list(json_object('adId', ad_id, 'clickMinute', mt, 'count', count) ORDER BY rank) AS l
          FROM r WHERE rank <= 10 GROUP BY m, mt)
SELECT make_timestamp(m * 1000) AS click_minute, encode(mt) AS msg_key,
       encode(CAST(json_object('clickMinute', mt, 'topAds', l) AS VARCHAR)) AS payload
FROM lists
