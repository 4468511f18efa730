"""The batch aggregator and its health report against a record-by-record walk."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from clicktally.plans import wire_jobs


def _walk(rows, ttl=600_000):
    """Apply the aggregator's rules one record at a time in arrival order."""
    anchor: dict = {}
    stream_time = None
    counts: Counter = Counter()
    kept_rows, accepted_rows = [], []
    for r in rows:
        eid, ts = r["event_id"], r["click_ts"]
        if eid in anchor and not ts > anchor[eid] + ttl:
            continue
        anchor[eid] = ts
        kept_rows.append(r)
        minute_end = ts - ts % 60_000 + 60_000
        if stream_time is None or minute_end > stream_time:
            counts[(r["ad_id"], ts - ts % 60_000)] += 1
            accepted_rows.append(r)
        stream_time = ts if stream_time is None else max(stream_time, ts)
    return counts, kept_rows, accepted_rows


def _valid_rows(spark, base):
    validated = wire_jobs.validate_clicks(spark, base)
    wire = spark.read.parquet(os.path.join(base, "click_wire.parquet")).select(
        "kafka_partition", "kafka_offset", "topic").dropDuplicates(["kafka_partition", "kafka_offset"])
    rows = (validated.join(wire, ["kafka_partition", "kafka_offset"])
            .where((F.col("topic") == "click-events") & (F.col("reason") == "valid"))
            .orderBy("ingest_ts", "kafka_partition", "kafka_offset").collect())
    return rows


def test_batch_aggregation_matches_walk(spark, tiny_dir):
    expected, _, _ = _walk(_valid_rows(spark, tiny_dir))
    got = {(r["ad_id"], int(r["click_minute"].timestamp() * 1000)): r["count"]
           for r in wire_jobs.batch_click_aggregation(spark, tiny_dir).collect()}
    assert got == dict(expected)


def test_health_totals_add_up(spark, tiny_dir):
    rows = _valid_rows(spark, tiny_dir)
    _, kept, accepted = _walk(rows)
    health = wire_jobs.aggregator_health(spark, tiny_dir).collect()
    assert sum(r["counted"] for r in health) == len(accepted)
    assert sum(r["duplicates"] for r in health) == len(rows) - len(kept)
    assert sum(r["rejected_late"] for r in health) == len(kept) - len(accepted)
    for r in health:
        assert r["records"] == r["invalid"] + r["duplicates"] + r["rejected_late"] + r["counted"]


def test_health_watermark_delay_matches_walk(spark, tiny_dir):
    rows = _valid_rows(spark, tiny_dir)
    _, kept, _ = _walk(rows)
    kept_ts = [(int(r["ingest_ts"].timestamp() * 1_000_000), r["click_ts"]) for r in kept]
    health = wire_jobs.aggregator_health(spark, tiny_dir).collect()
    validated = wire_jobs.validate_clicks(spark, tiny_dir).where(
        ~F.col("reason").isin("null_payload", "empty_payload"))
    wire = spark.read.parquet(os.path.join(tiny_dir, "click_wire.parquet")).select(
        "kafka_partition", "kafka_offset", "topic").dropDuplicates(["kafka_partition", "kafka_offset"])
    arrivals = (validated.join(wire, ["kafka_partition", "kafka_offset"])
                .where("topic = 'click-events'").select("ingest_ts").collect())
    last_us: dict = {}
    for r in arrivals:
        us = int(r["ingest_ts"].timestamp() * 1_000_000)
        minute = us - us % 60_000_000
        last_us[minute] = max(last_us.get(minute, us), us)
    for r in health:
        minute = int(r["ingest_minute"].timestamp() * 1_000_000)
        seen = [c for a, c in kept_ts if a < minute + 60_000_000]
        expected = (last_us[minute] // 1000 - max(seen)) if seen else None
        assert r["watermark_delay_ms"] == expected
