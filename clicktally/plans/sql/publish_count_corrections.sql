-- Keys whose newest total in the changelog differs from the right one: the restored total, else the store's.
WITH held AS ({{latest_feed_counts}}),
restored AS ({{restore_store_from_feed}}),
cur AS (SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
        FROM ad_click_aggregates GROUP BY ALL),
keys AS (SELECT ad_id, CAST(click_minute AS TIMESTAMP) AS click_minute FROM held
         UNION SELECT ad_id, CAST(click_minute AS TIMESTAMP) FROM cur)
SELECT k.ad_id, k.click_minute, h.count AS held_count, coalesce(r.count, c.count) AS count
FROM keys k
LEFT JOIN held h ON h.ad_id = k.ad_id AND CAST(h.click_minute AS TIMESTAMP) = k.click_minute
LEFT JOIN restored r ON r.ad_id = k.ad_id AND CAST(r.click_minute AS TIMESTAMP) = k.click_minute
LEFT JOIN cur c ON c.ad_id = k.ad_id AND CAST(c.click_minute AS TIMESTAMP) = k.click_minute
WHERE k.click_minute >= TIMESTAMP '2026-03-03 00:00:00' AND k.click_minute < TIMESTAMP '2026-03-03 06:00:00'
  AND coalesce(h.count, 0) <> coalesce(r.count, c.count)
