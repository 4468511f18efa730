-- Per-country and all-country minute counts; country trimmed and ASCII-upper-cased.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec),
k AS (
  SELECT ad_id, make_timestamp((click_ts - (((click_ts % 60000) + 60000) % 60000)) * 1000) AS click_minute,
         nullif(translate(regexp_replace(country, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'),
                          'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS country
  FROM ranked WHERE rn = 1)
SELECT ad_id, click_minute, country, false AS all_countries, count(*) AS count FROM k GROUP BY ad_id, click_minute, country
UNION ALL
SELECT ad_id, click_minute, NULL AS country, true AS all_countries, count(*) AS count FROM k GROUP BY ad_id, click_minute
