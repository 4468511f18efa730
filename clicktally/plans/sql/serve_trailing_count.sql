-- Per accepted ad_count_window request: the ad's deduplicated clicks in its trailing window, country optional.
WITH r AS (SELECT DISTINCT * FROM api_requests),
q AS (SELECT request_id, ad_id, window_minutes,
             (epoch_us(received_at) // 60000000 + 1) * 60000 AS hi,
             (epoch_us(received_at) // 60000000 + 1 - window_minutes) * 60000 AS lo,
             translate(regexp_replace(country, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'),
                       'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ck
      FROM r WHERE endpoint = 'ad_count_window' AND ad_id IS NOT NULL
        AND window_minutes IS NOT NULL AND window_minutes >= 1),
rec AS (SELECT DISTINCT * FROM click_archive),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) AS rn FROM rec),
k AS (SELECT ad_id, click_ts,
             translate(regexp_replace(country, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'),
                       'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ck
      FROM ranked WHERE rn = 1)
SELECT q.request_id, q.ad_id, q.window_minutes,
       count(k.ad_id) AS count
FROM q LEFT JOIN k ON k.ad_id = q.ad_id AND k.click_ts >= q.lo AND k.click_ts < q.hi
                  AND (q.ck IS NULL OR k.ck = q.ck)
GROUP BY q.request_id, q.ad_id, q.window_minutes
