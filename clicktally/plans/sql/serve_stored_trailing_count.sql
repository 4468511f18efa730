-- Stored clicks of each requested ad in the minutes of its trailing window.
WITH latest AS (
  SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
  FROM ad_click_aggregates GROUP BY ad_id, click_minute),
req AS (
  SELECT DISTINCT request_id, ad_id, window_minutes, coalesce(top_n, 10) AS n,
         date_trunc('minute', received_at) AS last_minute,
         date_trunc('minute', received_at) - to_minutes(window_minutes - 1) AS first_minute
  FROM api_requests
  WHERE endpoint = 'ad_count_window' AND window_minutes >= 1 AND country IS NULL AND ad_id IS NOT NULL)
SELECT request_id, r.ad_id, window_minutes, CAST(coalesce(sum(count), 0) AS BIGINT) AS count
FROM req r LEFT JOIN latest l ON l.ad_id = r.ad_id AND click_minute BETWEEN first_minute AND last_minute
GROUP BY request_id, r.ad_id, window_minutes
