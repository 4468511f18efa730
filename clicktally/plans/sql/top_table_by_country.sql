-- Top 10 ads per minute and normalised country (null and empty countries left out).
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec),
k AS (
  SELECT ad_id, make_timestamp((click_ts - (((click_ts % 60000) + 60000) % 60000)) * 1000) AS click_minute,
         nullif(translate(regexp_replace(country, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'),
                          'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS country
  FROM ranked WHERE rn = 1),
c AS (SELECT click_minute, country, ad_id, count(*) AS count FROM k WHERE country IS NOT NULL GROUP BY ALL),
r AS (SELECT click_minute, country,
             CAST(row_number() OVER (PARTITION BY click_minute, country ORDER BY count DESC, ad_id) AS INTEGER) AS rank,
             ad_id, count FROM c)
SELECT * FROM r WHERE rank <= 10
