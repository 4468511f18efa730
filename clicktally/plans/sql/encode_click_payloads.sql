-- Bare Avro datum of every complete archived click: zig-zag varint lengths and UTF-8 bytes for strings, a zig-zag varint for click_ts.
WITH RECURSIVE rec AS (SELECT DISTINCT * FROM click_archive),
ok AS (SELECT * FROM rec WHERE event_id IS NOT NULL AND ad_id IS NOT NULL AND click_ts IS NOT NULL
         AND user_id IS NOT NULL AND ip IS NOT NULL AND country IS NOT NULL),
z AS (
  SELECT src_partition, src_offset,
         [CAST(octet_length(encode(event_id)) AS HUGEINT) * 2,
          CAST(octet_length(encode(ad_id)) AS HUGEINT) * 2,
          CASE WHEN click_ts >= 0 THEN CAST(click_ts AS HUGEINT) * 2 ELSE -CAST(click_ts AS HUGEINT) * 2 - 1 END,
          CAST(octet_length(encode(user_id)) AS HUGEINT) * 2,
          CAST(octet_length(encode(ip)) AS HUGEINT) * 2,
          CAST(octet_length(encode(country)) AS HUGEINT) * 2] AS zz,
         ['' || hex(encode(event_id)), hex(encode(ad_id)), '', hex(encode(user_id)), hex(encode(ip)),
          hex(encode(country))] AS body
  FROM ok),
v AS (
  SELECT src_partition, src_offset,
         list_transform(range(1, 7), lambda f:
           list_aggregate(list_transform(range(0, 10), lambda i:
             CASE WHEN i = 0 OR (zz[f] >> (7 * i)) > 0
                  THEN lpad(hex(CAST(((zz[f] >> (7 * i)) & 127) | CASE WHEN (zz[f] >> (7 * (i + 1))) > 0 THEN 128 ELSE 0 END AS INTEGER)), 2, '0')
                  ELSE '' END), 'string_agg', '') || body[f]) AS parts
  FROM z)
SELECT src_partition, src_offset, unhex(array_to_string(parts, '')) AS payload FROM v
