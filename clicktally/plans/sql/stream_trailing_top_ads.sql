-- Top ten ads of the last 60 minutes for every minute with a counted click, by first arrivals.
WITH v AS ({{validate_clicks}}),
f AS (SELECT arg_min(ad_id, (ingest_ts, kafka_partition, kafka_offset)) AS ad_id,
             arg_min(click_ts, (ingest_ts, kafka_partition, kafka_offset)) AS click_ts
      FROM v WHERE reason = 'valid' GROUP BY event_id),
c AS (SELECT ad_id, (click_ts - ((click_ts % 60000) + 60000) % 60000) // 60000 AS m, count(*) AS n
      FROM f WHERE click_ts BETWEEN -9223372036854775 AND 9223372036854775 GROUP BY ALL),
t AS (SELECT e.m, c.ad_id, sum(c.n) AS n
      FROM (SELECT DISTINCT m FROM c) e JOIN c ON c.m BETWEEN e.m - 59 AND e.m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY n DESC, ad_id) AS rank FROM t)
SELECT make_timestamp(m * 60000000) AS click_minute, rank, ad_id, CAST(n AS BIGINT) AS count FROM r WHERE rank <= 10
