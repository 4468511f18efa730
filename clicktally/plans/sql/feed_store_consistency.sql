-- Keys of 2026-03-03 00:00 to 06:00 where the newest feed total and the current stored count differ.
WITH p AS (
  SELECT kafka_partition, kafka_offset, try_cast(try(decode(payload)) AS JSON) AS j
  FROM count_feed WHERE payload IS NOT NULL AND octet_length(payload) > 0),
ok AS (
  SELECT kafka_partition, kafka_offset, j->>'adId' AS ad_id,
         try_cast(replace(j->>'clickMinute', 'Z', '+00:00') AS TIMESTAMPTZ) AS click_minute,
         CAST(j->>'count' AS BIGINT) AS count
  FROM p
  WHERE json_type(j) = 'OBJECT' AND json_type(j, 'adId') = 'VARCHAR'
    AND json_type(j, 'clickMinute') = 'VARCHAR' AND json_type(j, 'count') IN ('BIGINT', 'UBIGINT')),
feed AS (SELECT ad_id, click_minute, arg_max(count, (kafka_offset, kafka_partition)) AS count
         FROM ok WHERE click_minute IS NOT NULL GROUP BY ad_id, click_minute),
cur AS (SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
        FROM ad_click_aggregates GROUP BY ad_id, click_minute),
store AS (SELECT * FROM cur WHERE count > 0),
f AS (SELECT * FROM feed WHERE click_minute >= TIMESTAMPTZ '2026-03-03 00:00:00+00' AND click_minute < TIMESTAMPTZ '2026-03-03 06:00:00+00'),
s AS (SELECT * FROM store WHERE click_minute >= TIMESTAMPTZ '2026-03-03 00:00:00+00' AND click_minute < TIMESTAMPTZ '2026-03-03 06:00:00+00')
SELECT coalesce(f.ad_id, s.ad_id) AS ad_id, coalesce(f.click_minute, s.click_minute) AS click_minute,
       f.count AS feed_count, s.count AS store_count
FROM f FULL OUTER JOIN s ON f.ad_id = s.ad_id AND f.click_minute = s.click_minute
WHERE f.count IS DISTINCT FROM s.count
