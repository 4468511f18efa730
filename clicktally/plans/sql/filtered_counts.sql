-- Minute counts of deduplicated clicks whose country is US after trimming and ASCII case folding.
WITH rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn
  FROM rec)
SELECT ad_id, make_timestamp((click_ts - (((click_ts % 60000) + 60000) % 60000)) * 1000) AS click_minute,
       count(*) AS count
FROM ranked
WHERE rn = 1
  AND translate(regexp_replace(country, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'),
                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'US'
GROUP BY ALL
