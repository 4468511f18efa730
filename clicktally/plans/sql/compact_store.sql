-- One row per key holding its current version, zero counts kept.
SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count,
       max(updated_at) AS updated_at, arg_max(insert_id, (updated_at, insert_id)) AS insert_id
FROM ad_click_aggregates GROUP BY ad_id, click_minute
