-- Share of each day's error budget that dropped clicks, late clicks and stale counts used up, by hour.
WITH health AS MATERIALIZED ({{aggregator_health}}),
cur AS (SELECT click_minute, max(updated_at) AS updated_at FROM ad_click_aggregates GROUP BY ad_id, click_minute),
items AS (
  SELECT 'drop' AS objective, ingest_minute AS moment, records AS total, invalid + rejected_late AS bad FROM health
  UNION ALL SELECT 'late', ingest_minute, records, late_flagged FROM health
  UNION ALL SELECT 'freshness', CAST(click_minute AS TIMESTAMP), 1,
                   CAST(epoch_us(updated_at) - epoch_us(click_minute) > 120000000 AS INTEGER) FROM cur),
hours AS (SELECT objective, date_trunc('hour', moment) AS hour, sum(total) AS total, sum(bad) AS bad FROM items GROUP BY ALL)
SELECT objective, hour, CAST(total AS BIGINT) AS total, CAST(bad AS BIGINT) AS bad,
       CAST(sum(bad) OVER (PARTITION BY objective, date_trunc('day', hour) ORDER BY hour) AS DOUBLE)
       / (0.01 * CAST(sum(total) OVER (PARTITION BY objective, date_trunc('day', hour)) AS DOUBLE)) AS budget_used
FROM hours
