-- Per minute: distinct versions, ads with a current count above 0, first and last write after the minute closed.
WITH d AS (SELECT DISTINCT * FROM ad_click_aggregates),
cur AS (SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count FROM d GROUP BY ALL),
ads AS (SELECT click_minute, count(*) AS ads FROM cur WHERE count > 0 GROUP BY 1)
SELECT m.click_minute, count(*) AS versions, coalesce(any_value(ads.ads), 0) AS ads,
       min(epoch(d2.updated_at))::BIGINT - (epoch(m.click_minute)::BIGINT + 60) AS first_write_s,
       max(epoch(d2.updated_at))::BIGINT - (epoch(m.click_minute)::BIGINT + 60) AS last_write_s
FROM (SELECT DISTINCT click_minute FROM d) m
JOIN d d2 ON d2.click_minute = m.click_minute
LEFT JOIN ads ON ads.click_minute = m.click_minute
GROUP BY m.click_minute
