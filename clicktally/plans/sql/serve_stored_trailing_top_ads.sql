-- Each requested trailing window's ads, ranked by their stored clicks over the whole window.
WITH latest AS (
  SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
  FROM ad_click_aggregates GROUP BY ad_id, click_minute),
req AS (
  SELECT DISTINCT request_id, ad_id, window_minutes, coalesce(top_n, 10) AS n,
         date_trunc('minute', received_at) AS last_minute,
         date_trunc('minute', received_at) - to_minutes(window_minutes - 1) AS first_minute
  FROM api_requests
  WHERE endpoint = 'top_ads_window' AND window_minutes >= 1 AND country IS NULL AND coalesce(top_n, 10) BETWEEN 1 AND 100)
, sums AS (
  SELECT request_id, n, l.ad_id, CAST(sum(count) AS BIGINT) AS count
  FROM req JOIN latest l ON click_minute BETWEEN first_minute AND last_minute
  GROUP BY request_id, n, l.ad_id HAVING sum(count) > 0)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY count DESC, ad_id) AS rank, ad_id, count
FROM sums QUALIFY rank <= n
