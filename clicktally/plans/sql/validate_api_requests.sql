-- First failed rule of every logged request, else ok.
WITH r AS (SELECT DISTINCT * FROM api_requests),
t AS (
  SELECT *,
    list_transform([start_minute, end_minute, minute], lambda s:
      CASE WHEN regexp_full_match(s, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?')
           THEN try_cast(regexp_extract(s, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                         regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1) ||
                         coalesce(nullif(regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)', 1), ''), ':00') ||
                         replace(coalesce(nullif(regexp_extract(s, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z'), 'Z', '+00:00')
                         AS TIMESTAMPTZ) END) AS ts
  FROM r)
SELECT request_id, endpoint,
  CASE
    WHEN endpoint NOT IN ('aggregated_count', 'popular_ads', 'ad_count_window', 'top_ads_window') THEN 'unknown_endpoint'
    WHEN endpoint IN ('aggregated_count', 'ad_count_window') AND ad_id IS NULL THEN 'missing_ad'
    WHEN endpoint = 'aggregated_count' AND (ts[1] IS NULL OR ts[2] IS NULL) THEN 'bad_time'
    WHEN endpoint = 'popular_ads' AND ts[3] IS NULL THEN 'bad_time'
    WHEN endpoint IN ('popular_ads', 'top_ads_window') AND top_n IS NOT NULL AND (top_n < 1 OR top_n > 100) THEN 'bad_limit'
    WHEN endpoint IN ('ad_count_window', 'top_ads_window') AND (window_minutes IS NULL OR window_minutes < 1) THEN 'bad_window'
    ELSE 'ok' END AS reason
FROM t
