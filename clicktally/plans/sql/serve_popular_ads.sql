-- Per accepted popular_ads request: the minute's top ads by current count, ties by ad_id, up to top_n (default 10).
WITH r AS (SELECT DISTINCT * FROM api_requests),
t AS (
  SELECT request_id, coalesce(top_n, 10) AS n,
    CASE WHEN regexp_full_match(minute, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(regexp_extract(minute, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                       regexp_extract(minute, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1) ||
                       coalesce(nullif(regexp_extract(minute, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)', 1), ''), ':00') ||
                       replace(coalesce(nullif(regexp_extract(minute, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z'), 'Z', '+00:00')
                       AS TIMESTAMPTZ) END AS m
  FROM r WHERE endpoint = 'popular_ads' AND (top_n IS NULL OR top_n BETWEEN 1 AND 100)),
cur AS (SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
        FROM ad_click_aggregates GROUP BY ad_id, click_minute),
j AS (SELECT t.request_id, t.n, c.ad_id, c.count,
             CAST(row_number() OVER (PARTITION BY t.request_id ORDER BY c.count DESC, c.ad_id) AS INTEGER) AS rank
      FROM t JOIN cur c ON c.click_minute = t.m AND c.count > 0 WHERE t.m IS NOT NULL)
SELECT request_id, rank, ad_id, count FROM j WHERE rank <= n
