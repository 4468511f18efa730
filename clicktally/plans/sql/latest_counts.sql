-- Current version per key: greatest updated_at, then greatest insert_id; zero counts left out.
WITH cur AS (
  SELECT ad_id, click_minute, arg_max(count, (updated_at, insert_id)) AS count
  FROM ad_click_aggregates GROUP BY ad_id, click_minute)
SELECT ad_id, click_minute, count FROM cur WHERE count > 0
