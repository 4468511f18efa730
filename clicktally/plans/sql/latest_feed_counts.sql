-- Newest well-formed changelog total per (adId, clickMinute), newest meaning the largest offset.
WITH p AS (
  SELECT kafka_partition, kafka_offset, try_cast(try(decode(payload)) AS JSON) AS j
  FROM count_feed WHERE payload IS NOT NULL AND octet_length(payload) > 0),
ok AS (
  SELECT kafka_partition, kafka_offset, j->>'adId' AS ad_id,
         try_cast(replace(j->>'clickMinute', 'Z', '+00:00') AS TIMESTAMPTZ) AS click_minute,
         CAST(j->>'count' AS BIGINT) AS count
  FROM p
  WHERE json_type(j) = 'OBJECT' AND json_type(j, 'adId') = 'VARCHAR'
    AND json_type(j, 'clickMinute') = 'VARCHAR' AND json_type(j, 'count') IN ('BIGINT', 'UBIGINT'))
SELECT ad_id, click_minute, arg_max(count, (kafka_offset, kafka_partition)) AS count
FROM ok WHERE click_minute IS NOT NULL GROUP BY ad_id, click_minute
