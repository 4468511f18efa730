-- Every non-empty changelog record as a typed row; malformed JSON gives parsed false and null values.
WITH p AS (
  SELECT kafka_partition, kafka_offset, broker_ts, msg_key, try_cast(try(decode(payload)) AS JSON) AS j
  FROM count_feed WHERE payload IS NOT NULL AND octet_length(payload) > 0),
x AS (
  SELECT *, try_cast(replace(j->>'clickMinute', 'Z', '+00:00') AS TIMESTAMPTZ) AS m,
         coalesce(json_type(j) = 'OBJECT' AND json_type(j, 'adId') = 'VARCHAR'
                  AND json_type(j, 'clickMinute') = 'VARCHAR'
                  AND json_type(j, 'count') IN ('BIGINT', 'UBIGINT'), false) AS shape
  FROM p)
SELECT kafka_partition, kafka_offset, broker_ts, try(decode(msg_key)) AS key_ad_id,
       shape AND m IS NOT NULL AS parsed,
       CASE WHEN shape AND m IS NOT NULL THEN j->>'adId' END AS ad_id,
       CASE WHEN shape AND m IS NOT NULL THEN m END AS click_minute,
       CASE WHEN shape AND m IS NOT NULL THEN CAST(j->>'count' AS BIGINT) END AS count
FROM x
