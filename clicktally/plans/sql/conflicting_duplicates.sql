-- Event ids whose records disagree on ad_id or click_ts, with the first arrival's ad.
WITH rec AS (SELECT DISTINCT * FROM click_archive)
SELECT event_id, count(*) AS records, count(DISTINCT ad_id) AS ad_ids,
       max(click_ts) - min(click_ts) AS click_ts_span_ms,
       arg_min(ad_id, (ingest_ts, src_partition, src_offset)) AS kept_ad_id
FROM rec GROUP BY event_id
HAVING count(DISTINCT ad_id) > 1 OR min(click_ts) <> max(click_ts)
