-- Every non-empty leaderboard record: one row per entry when well-formed, else one row at position 0.
WITH p AS (
  SELECT kafka_partition, kafka_offset, broker_ts, try_cast(try(decode(payload)) AS JSON) AS j
  FROM top_feed WHERE payload IS NOT NULL AND octet_length(payload) > 0),
x AS (
  SELECT kafka_partition, kafka_offset, broker_ts, json_extract(j, '$.topAds[*]') AS lst,
         try_cast(replace(j->>'clickMinute', 'Z', '+00:00') AS TIMESTAMPTZ) AS m,
         coalesce(json_type(j) = 'OBJECT' AND json_type(j, 'clickMinute') = 'VARCHAR'
           AND json_type(j, 'topAds') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(j, '$.topAds[*]'), lambda e:
                 json_type(e) = 'OBJECT' AND json_type(e, 'adId') = 'VARCHAR'
                 AND json_type(e, 'count') IN ('BIGINT', 'UBIGINT')
                 AND json_type(e, 'clickMinute') = 'VARCHAR')), true), false) AS shape
  FROM p),
y AS (SELECT *, shape AND m IS NOT NULL AS ok FROM x)
SELECT kafka_partition, kafka_offset, CAST(i AS INTEGER) AS position, broker_ts, m AS click_minute,
       lst[i]->>'adId' AS ad_id, CAST(lst[i]->>'count' AS BIGINT) AS count, true AS parsed
FROM y, range(1, len(lst) + 1) t(i) WHERE ok
UNION ALL
SELECT kafka_partition, kafka_offset, 0, broker_ts, NULL, NULL, NULL, false FROM y WHERE NOT ok
