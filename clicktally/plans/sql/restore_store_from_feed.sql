-- Changelog totals that the store missed: no version of the key, or a lower and older one.
WITH p AS (
  SELECT broker_ts, try_cast(try(decode(payload)) AS JSON) AS j
  FROM count_feed WHERE payload IS NOT NULL AND octet_length(payload) > 0),
ok AS (
  SELECT broker_ts, j->>'adId' AS ad_id, CAST(j->>'count' AS BIGINT) AS n,
         try_cast(replace(j->>'clickMinute', 'Z', '') AS TIMESTAMP) AS click_minute
  FROM p
  WHERE json_type(j) = 'OBJECT' AND json_type(j, 'adId') = 'VARCHAR'
    AND json_type(j, 'clickMinute') = 'VARCHAR' AND json_type(j, 'count') IN ('BIGINT', 'UBIGINT')),
best AS (SELECT *, max(n) OVER (PARTITION BY ad_id, click_minute) AS top FROM ok WHERE click_minute IS NOT NULL),
total AS (SELECT ad_id, click_minute, top AS count, date_trunc('second', min(broker_ts)) AS sent_at
          FROM best WHERE n = top GROUP BY ALL),
cur AS (SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS stored_count, max(updated_at) AS updated_at
        FROM ad_click_aggregates GROUP BY ALL)
SELECT t.ad_id, t.click_minute, c.stored_count, t.count
FROM total t LEFT JOIN cur c ON t.ad_id = c.ad_id AND t.click_minute = c.click_minute
WHERE c.updated_at IS NULL OR (c.stored_count < t.count AND c.updated_at < t.sent_at)
