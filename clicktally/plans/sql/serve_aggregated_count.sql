-- Per accepted aggregated_count request: the ad's current stored minutes between its two bounds, both inclusive.
WITH r AS (SELECT DISTINCT * FROM api_requests),
t AS (
  SELECT *,
    list_transform([start_minute, end_minute], lambda s:
      CASE WHEN regexp_full_match(s, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?')
           THEN try_cast(regexp_extract(s, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                         regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1) ||
                         coalesce(nullif(regexp_extract(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)', 1), ''), ':00') ||
                         replace(coalesce(nullif(regexp_extract(s, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z'), 'Z', '+00:00')
                         AS TIMESTAMPTZ) END) AS ts
  FROM r WHERE endpoint = 'aggregated_count' AND ad_id IS NOT NULL),
q AS (SELECT request_id, ad_id, ts[1] AS lo, ts[2] AS hi FROM t WHERE ts[1] IS NOT NULL AND ts[2] IS NOT NULL),
cur AS (SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
        FROM ad_click_aggregates GROUP BY ad_id, click_minute)
SELECT q.request_id, q.ad_id, c.click_minute, c.count,
       CAST(row_number() OVER (PARTITION BY q.request_id ORDER BY c.click_minute) AS INTEGER) AS position
FROM q JOIN cur c ON c.ad_id = q.ad_id AND c.count > 0 AND c.click_minute BETWEEN q.lo AND q.hi
