-- Per arrival minute of non-empty click-events records: invalid, duplicate, late-rejected and counted records, late flags, rates and the watermark delay.
WITH RECURSIVE rec AS (
  SELECT kafka_partition, kafka_offset, any_value(topic) AS topic, any_value(broker_ts) AS broker_ts,
         any_value(payload) AS payload
  FROM click_wire GROUP BY kafka_partition, kafka_offset),
b AS (
  SELECT *, octet_length(payload) AS n, hex(payload) AS phex,
         list_transform(range(0, coalesce(octet_length(payload), 0)),
                        lambda i: CAST(('0x' || substr(hex(payload), 2 * i + 1, 2)) AS INTEGER)) AS bytes
  FROM rec WHERE payload IS NOT NULL AND octet_length(payload) > 0),
walk(kafka_partition, kafka_offset, f, pos, ok, vals, ts) AS (
  SELECT kafka_partition, kafka_offset, 0, 0, true, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT) FROM b
  UNION ALL
  SELECT w.kafka_partition, w.kafka_offset, w.f + 1,
         CASE WHEN s.vok AND (w.f = 2 OR (s.zz >= 0 AND w.pos + s.vlen + s.zz <= b.n))
              THEN w.pos + s.vlen + CASE WHEN w.f = 2 THEN 0 ELSE CAST(s.zz AS INTEGER) END ELSE w.pos END,
         s.vok AND (w.f = 2 OR (s.zz >= 0 AND w.pos + s.vlen + s.zz <= b.n
                    AND try(decode(unhex(substr(b.phex, 2 * (w.pos + s.vlen) + 1, 2 * CAST(s.zz AS INTEGER))))) IS NOT NULL)),
         CASE WHEN w.f = 2 THEN w.vals
              ELSE list_append(w.vals, try(decode(unhex(substr(b.phex, 2 * (w.pos + s.vlen) + 1, 2 * CAST(greatest(s.zz, 0) AS INTEGER)))))) END,
         CASE WHEN w.f = 2 THEN CAST(s.zz AS BIGINT) ELSE w.ts END
  FROM walk w JOIN b USING (kafka_partition, kafka_offset),
  LATERAL (
    SELECT vlen, vok,
           CASE WHEN v % 2 = 0 THEN v // 2 ELSE -(v // 2) - 1 END AS zz
    FROM (
      SELECT coalesce(list_position(list_transform(list_slice(b.bytes, w.pos + 1, w.pos + 10), lambda x: x < 128), true), 0) AS vlen0
    ) q0,
    LATERAL (
      SELECT vlen0 AS vlen, vlen0 > 0 AS vok,
             CAST(list_sum(list_transform(range(0, greatest(vlen0, 1)), lambda k:
                  CAST(coalesce(b.bytes[w.pos + k + 1], 0) & 127 AS HUGEINT) << (7 * k))) AS HUGEINT) % 18446744073709551616 AS v
    ) q1
  ) s
  WHERE w.f < 6 AND w.ok),
decoded AS (
SELECT b.kafka_partition, b.kafka_offset, b.topic, b.broker_ts, coalesce(w.ok, false) AS decoded,
       CASE WHEN w.ok THEN w.vals[1] END AS event_id, CASE WHEN w.ok THEN w.vals[2] END AS ad_id,
       CASE WHEN w.ok THEN w.ts END AS click_ts, CASE WHEN w.ok THEN w.vals[3] END AS user_id,
       CASE WHEN w.ok THEN w.vals[4] END AS ip, CASE WHEN w.ok THEN w.vals[5] END AS country
FROM b LEFT JOIN (SELECT * FROM walk WHERE f = 6) w USING (kafka_partition, kafka_offset)),
raw AS (
  SELECT kafka_partition, kafka_offset, any_value(topic) AS topic, any_value(broker_ts) AS broker_ts,
         any_value(payload) AS payload
  FROM click_wire GROUP BY kafka_partition, kafka_offset),
checked AS (
  SELECT r.kafka_partition, r.kafka_offset, r.broker_ts AS ingest_ts,
    CASE WHEN r.topic <> 'click-events' THEN 'wrong_topic'
         WHEN r.payload IS NULL THEN 'null_payload'
         WHEN octet_length(r.payload) = 0 THEN 'empty_payload'
         WHEN NOT d.decoded THEN 'undecodable'
         WHEN regexp_full_match(d.event_id, '[\s\x{0B}\x{85}\pZ]*') OR regexp_full_match(d.ad_id, '[\s\x{0B}\x{85}\pZ]*') THEN 'blank_id'
         WHEN d.click_ts - epoch_us(r.broker_ts) // 1000 > 300000 THEN 'future_time'
         ELSE 'valid' END AS reason,
    d.event_id, d.ad_id, d.click_ts, d.user_id, d.ip, d.country
  FROM raw r LEFT JOIN decoded d USING (kafka_partition, kafka_offset)),
v AS (
  SELECT c.*, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, kafka_partition, kafka_offset) AS pos
  FROM checked c JOIN raw r USING (kafka_partition, kafka_offset)
  WHERE c.reason = 'valid' AND r.topic = 'click-events'),
ttl_walk(event_id, pos, anchor, kept) AS (
  SELECT event_id, pos, click_ts, true FROM v WHERE pos = 1
  UNION ALL
  SELECT v.event_id, v.pos,
         CASE WHEN v.click_ts > w.anchor + 600000 THEN v.click_ts ELSE w.anchor END,
         v.click_ts > w.anchor + 600000
  FROM ttl_walk w JOIN v ON v.event_id = w.event_id AND v.pos = w.pos + 1),
k AS (SELECT v.* FROM ttl_walk w JOIN v USING (event_id, pos) WHERE w.kept),
t AS (SELECT *, max(click_ts) OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM k),
acc AS (SELECT *, st IS NULL OR click_ts - (((click_ts % 60000) + 60000) % 60000) + 60000 > st AS accepted FROM t),
base AS (SELECT c.* FROM checked c JOIN raw r USING (kafka_partition, kafka_offset)
         WHERE r.topic = 'click-events' AND c.reason NOT IN ('null_payload', 'empty_payload')),
per AS (SELECT (epoch_us(ingest_ts) // 60000000) * 60000000 AS mu, count(*) AS records,
               count(*) FILTER (WHERE reason <> 'valid') AS invalid,
               count(*) FILTER (WHERE reason = 'valid') AS valid,
               count(*) FILTER (WHERE reason = 'valid' AND epoch_us(ingest_ts) // 1000 - click_ts > 60000) AS late_flagged,
               max(epoch_us(ingest_ts) // 1000) AS last_ms
        FROM base GROUP BY 1),
kp AS (SELECT (epoch_us(ingest_ts) // 60000000) * 60000000 AS mu, count(*) AS kept,
              count(*) FILTER (WHERE NOT accepted) AS rejected_late, count(*) FILTER (WHERE accepted) AS counted,
              max(click_ts) AS kmax
       FROM acc GROUP BY 1),
j AS (SELECT per.*, coalesce(kp.kept, 0) AS kept, coalesce(kp.rejected_late, 0) AS rejected_late,
             coalesce(kp.counted, 0) AS counted, kp.kmax FROM per LEFT JOIN kp USING (mu))
SELECT make_timestamp(mu) AS ingest_minute, records, invalid, valid - kept AS duplicates, rejected_late, counted,
       late_flagged, (valid - kept) / records AS duplicate_rate, (invalid + rejected_late) / records AS drop_rate,
       last_ms - max(kmax) OVER (ORDER BY mu ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark_delay_ms
FROM j
