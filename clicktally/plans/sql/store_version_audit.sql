-- Keys with replayed rows, a current count below the largest, or an insert whose clock ran behind.
WITH g AS (SELECT ad_id, click_minute, count, updated_at, insert_id, count(*) AS copies
           FROM ad_click_aggregates GROUP BY ALL),
k AS (
  SELECT ad_id, click_minute, count(*) AS versions, CAST(sum(copies - 1) AS BIGINT) AS replayed,
         max(count) AS max_count, arg_max(count, (updated_at, insert_id)) AS current_count
  FROM g GROUP BY ad_id, click_minute),
behind AS (
  SELECT DISTINCT a.ad_id, a.click_minute FROM g a JOIN g b
    ON a.ad_id = b.ad_id AND a.click_minute = b.click_minute
   AND a.insert_id > b.insert_id AND a.updated_at < b.updated_at)
SELECT k.ad_id, k.click_minute, versions, replayed, max_count, current_count,
       current_count < max_count AS lowered, behind.ad_id IS NOT NULL AS clock_behind
FROM k LEFT JOIN behind USING (ad_id, click_minute)
WHERE replayed > 0 OR current_count < max_count OR behind.ad_id IS NOT NULL
