-- The raw archive: every decodable record of topic click-events, fields as sent, with the UTC date of click_ts.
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
FROM b LEFT JOIN (SELECT * FROM walk WHERE f = 6) w USING (kafka_partition, kafka_offset))
SELECT event_id, ad_id, click_ts, user_id, ip, country, broker_ts AS ingest_ts,
       kafka_partition AS src_partition, kafka_offset AS src_offset,
       DATE '1970-01-01' + CAST(floor(click_ts / 86400000) AS INTEGER) AS click_date
FROM decoded WHERE decoded AND topic = 'click-events'
