"""Streaming minute counts over hand-built micro-batches, one file per batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from clicktally.streaming import pipelines as P
from clicktally.streaming.jobs import store_counts
from clicktally.streaming.sources import folder_stream

# 2024-01-01T00:00:00Z in epoch milliseconds.
B = 1704067200000
# Made-up batches of (event_id, ad_id, seconds after B). Ids a..i click ad x; j
# and k click ad y far later.
BATCHES = [
    [("a", "x", 10), ("a", "x", 10), ("b", "x", 70), ("c", "x", 20)],
    [("d", "x", 30), ("e", "x", 130)],
    [("f", "x", 40), ("g", "x", 125), ("b", "x", 70)],
    [("h", "x", 50), ("i", "x", 121), ("j", "y", 2000)],
    [("k", "y", 4000)],
]
SCHEMA = ("event_id string, ad_id string, click_ts bigint, user_id string, ip string, "
          "country string, ingest_ts timestamp, src_partition int, src_offset bigint")


def _land(spark, batches, folder):
    offset = 0
    for n, batch in enumerate(batches):
        rows = []
        for eid, ad, sec in batch:
            arrival = dt.datetime.fromtimestamp((B + offset * 1000) / 1000 + 5000, dt.timezone.utc)
            rows.append((eid, ad, B + sec * 1000, "u", "ip", "US", arrival, 0, offset))
            offset += 1
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch{n}"))


def _counts(spark, batches, ttl_ms):
    work = tempfile.mkdtemp(prefix="batches-")
    _land(spark, batches, work + "/landing")
    schema = spark.read.parquet(work + "/landing/batch0").schema
    P.minute_count_stream(folder_stream(spark, work + "/landing/*", schema, 1), work, work + "/ck", ttl_ms)
    return {(r["ad_id"], int(r["click_minute"].timestamp() * 1000 - B) // 60000): r["count"]
            for r in store_counts(spark, work).collect()}


def test_minutes_close_as_clicks_arrive(spark):
    # b closes minute 0 for all after it, and e minute 1.
    assert _counts(spark, BATCHES, None) == {("x", 0): 1, ("x", 1): 1, ("x", 2): 3, ("y", 33): 1, ("y", 66): 1}


def test_one_record_per_batch_equals_one_batch(spark):
    clicks = [("a", "x", 0), ("a", "x", 660), ("b", "x", 650), ("a", "x", 700), ("a", "x", 1261)]
    whole = {("x", 0): 1, ("x", 11): 1, ("x", 21): 1}
    assert _counts(spark, [clicks], 600_000) == whole
    assert _counts(spark, [[c] for c in clicks], 600_000) == whole


def test_new_records_are_handed_on_as_read(spark):
    work, seen = tempfile.mkdtemp(prefix="records-"), []
    at = dt.datetime(2024, 1, 1, 0, 30, tzinfo=dt.timezone.utc)
    P._held.tables = []
    for number, offsets in enumerate([(1, 1, 2), (2, 3)]):
        batch = spark.createDataFrame([(0, o, at, b"x") for o in offsets],
                                      "kafka_partition int, kafka_offset long, broker_ts timestamp, payload binary")
        rows = P.new_records(batch, work, number, read=lambda df: df.withColumnRenamed("broker_ts", "ingest_ts").drop("payload"))
        assert rows.columns == ["kafka_partition", "kafka_offset", "ingest_ts"]
        seen.append(sorted(r.kafka_offset for r in rows.collect()))
    assert seen == [[1, 2], [3]]
