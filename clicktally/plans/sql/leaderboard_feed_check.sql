-- Minutes of 2026-03-03 00:00 to 06:00 whose newest published leaderboard and the store's top 10 differ as sets of (ad_id, count).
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
newest AS (SELECT m, arg_max(lst, (kafka_offset, kafka_partition)) AS lst FROM ok WHERE m IS NOT NULL GROUP BY m),
feed AS (SELECT m AS click_minute, lst[i]->>'adId' AS ad_id, CAST(lst[i]->>'count' AS BIGINT) AS count
         FROM newest, range(1, len(lst) + 1) t(i)
         WHERE m >= TIMESTAMPTZ '2026-03-03 00:00:00+00' AND m < TIMESTAMPTZ '2026-03-03 06:00:00+00'),
cur AS (SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
        FROM ad_click_aggregates GROUP BY ad_id, click_minute),
ranked AS (SELECT click_minute, ad_id, count, row_number() OVER (PARTITION BY click_minute ORDER BY count DESC, ad_id) AS r
           FROM cur WHERE count > 0
             AND click_minute >= TIMESTAMPTZ '2026-03-03 00:00:00+00' AND click_minute < TIMESTAMPTZ '2026-03-03 06:00:00+00'),
store AS (SELECT click_minute, ad_id, count FROM ranked WHERE r <= 10),
fp AS (SELECT DISTINCT * FROM feed), sp AS (SELECT DISTINCT * FROM store),
diff AS (
  SELECT coalesce(fp.click_minute, sp.click_minute) AS click_minute,
         list_sort(list(fp.ad_id) FILTER (WHERE sp.ad_id IS NULL)) AS only_in_feed,
         list_sort(list(sp.ad_id) FILTER (WHERE fp.ad_id IS NULL)) AS only_in_store
  FROM fp FULL OUTER JOIN sp ON fp.click_minute = sp.click_minute AND fp.ad_id = sp.ad_id AND fp.count = sp.count
  GROUP BY 1)
SELECT d.click_minute,
       CAST((SELECT count(*) FROM feed f WHERE f.click_minute = d.click_minute) AS INTEGER) AS feed_size,
       CAST((SELECT count(*) FROM store s WHERE s.click_minute = d.click_minute) AS INTEGER) AS store_size,
       coalesce(d.only_in_feed, []) AS only_in_feed, coalesce(d.only_in_store, []) AS only_in_store
FROM diff d
WHERE len(coalesce(d.only_in_feed, [])) > 0 OR len(coalesce(d.only_in_store, [])) > 0
