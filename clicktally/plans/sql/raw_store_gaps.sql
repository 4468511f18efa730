-- Runs of offsets between two archived records of a partition that no record has.
WITH r AS (SELECT DISTINCT src_partition, src_offset, ingest_ts FROM click_archive),
n AS (SELECT *, lead(src_offset) OVER w AS next_offset, lead(ingest_ts) OVER w AS after_ts
      FROM r WINDOW w AS (PARTITION BY src_partition ORDER BY src_offset))
SELECT src_partition, src_offset + 1 AS first_offset, next_offset - 1 AS last_offset,
       next_offset - src_offset - 1 AS missing, ingest_ts AS before_ts, after_ts
FROM n WHERE next_offset > src_offset + 1
