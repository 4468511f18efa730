-- Each minute's newest well-formed leaderboard record (largest offset), one row per entry as sent.
WITH p AS (
  SELECT kafka_partition, kafka_offset, try_cast(try(decode(payload)) AS JSON) AS j
  FROM top_feed WHERE payload IS NOT NULL AND octet_length(payload) > 0),
ok AS (
  SELECT kafka_partition, kafka_offset, json_extract(j, '$.topAds[*]') AS lst,
         try_cast(replace(j->>'clickMinute', 'Z', '+00:00') AS TIMESTAMPTZ) AS m
  FROM p
  WHERE json_type(j) = 'OBJECT' AND json_type(j, 'clickMinute') = 'VARCHAR' AND json_type(j, 'topAds') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(j, '$.topAds[*]'), lambda e:
          json_type(e) = 'OBJECT' AND json_type(e, 'adId') = 'VARCHAR'
          AND json_type(e, 'count') IN ('BIGINT', 'UBIGINT') AND json_type(e, 'clickMinute') = 'VARCHAR')), true)),
newest AS (SELECT m, arg_max(lst, (kafka_offset, kafka_partition)) AS lst FROM ok WHERE m IS NOT NULL GROUP BY m)
SELECT m AS click_minute, CAST(i AS INTEGER) AS rank, lst[i]->>'adId' AS ad_id, CAST(lst[i]->>'count' AS BIGINT) AS count
FROM newest, range(1, len(lst) + 1) t(i)
