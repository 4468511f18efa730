"""Streaming jobs and approximate dedup, checked by their laws over real tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clicktally.operators.counts import minute_counts
from clicktally.plans import archive_jobs, feed_jobs, wire_jobs
from clicktally.sources.tables import table_path
from clicktally.streaming import jobs as S
from clicktally.streaming import pipelines as P
from clicktally.streaming.sources import folder_stream


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_validate_equals_batch_quarantine(spark, tiny_dir):
    streamed = S.stream_validate_clicks(spark, tiny_dir)
    batch = wire_jobs.validate_clicks(spark, tiny_dir).where("reason != 'valid'")
    cols = ["kafka_partition", "kafka_offset", "reason", "event_id", "click_ts"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_stream_count_feed_latest_equals_batch(spark, tiny_dir):
    cols = ["ad_id", "click_minute", "count"]
    assert _rows(S.stream_count_feed_latest(spark, tiny_dir), cols) == \
        _rows(feed_jobs.latest_feed_counts(spark, tiny_dir), cols)


def test_count_feed_stream_survives_restart_and_disorder(spark, tiny_dir):
    """Files arrive in two runs against one checkpoint; a later file holds older offsets."""
    feed = spark.read.parquet(table_path(tiny_dir, "count_feed"))
    work = tempfile.mkdtemp(prefix="feed-stream-")
    landing = os.path.join(work, "landing")
    newer = feed.where(F.col("kafka_offset") % 2 == 0)
    older = feed.where(F.col("kafka_offset") % 2 == 1)
    newer.write.parquet(os.path.join(landing, "f1"))
    P.latest_feed_stream(folder_stream(spark, landing + "/*", feed.schema), work, work + "/ck")
    older.write.parquet(os.path.join(landing, "f2"))
    P.latest_feed_stream(folder_stream(spark, landing + "/*", feed.schema), work, work + "/ck")
    got = P.latest_feed_totals(spark, work)
    cols = ["ad_id", "click_minute", "count"]
    assert _rows(got, cols) == _rows(feed_jobs.latest_feed_counts(spark, tiny_dir), cols)


def test_stream_minute_counts_equal_accepted_clicks(spark, tiny_dir):
    accepted = archive_jobs.split_late_clicks(spark, tiny_dir).where("accepted")
    cols = ["ad_id", "click_minute", "count"]
    assert _rows(S.stream_minute_counts(spark, tiny_dir), cols) == _rows(minute_counts(accepted), cols)


def test_stream_aggregation_and_leaderboards(spark, tiny_dir):
    counts = {(r["ad_id"], r["click_minute"]): r["count"]
              for r in S.stream_click_aggregation(spark, tiny_dir).collect()}
    valid = wire_jobs.validate_clicks(spark, tiny_dir).where(
        "reason = 'valid'").dropDuplicates(["kafka_partition", "kafka_offset"])
    pairs = valid.withColumn(
        "click_minute", F.expr("timestamp_millis(click_ts - pmod(click_ts, 60000))"))
    upper = {(r["ad_id"], r["click_minute"]): r["u"]
             for r in pairs.groupBy("ad_id", "click_minute")
             .agg(F.count_distinct("event_id", "click_ts").alias("u")).collect()}
    assert counts and all(0 < c <= upper[k] for k, c in counts.items())
    boards = S.stream_top_ads(spark, tiny_dir).collect()
    by_minute: dict = {}
    for r in boards:
        by_minute.setdefault(r["click_minute"], []).append((r["rank"], r["ad_id"], r["count"]))
    for minute, rows in by_minute.items():
        ranks = [x[0] for x in sorted(rows)]
        assert ranks == list(range(1, len(rows) + 1)) and len(rows) <= 10
        ordered = sorted(rows)
        assert all((a[2], b[1]) >= (b[2], a[1]) for a, b in zip(ordered, ordered[1:]))


def test_stream_ingest_metrics_exact_parts(spark, tiny_dir):
    got = S.stream_ingest_metrics(spark, tiny_dir).first()
    decoded = wire_jobs.decode_click_payloads(spark, tiny_dir)
    wire = spark.read.parquet(table_path(tiny_dir, "click_wire")).where("topic = 'click-events'")
    keys = wire.select("kafka_partition", "kafka_offset").distinct()
    processed = decoded.where("decoded").join(keys, ["kafka_partition", "kafka_offset"], "left_semi")
    assert got["processed"] == processed.count()
    health = wire_jobs.aggregator_health(spark, tiny_dir)
    assert got["duplicates"] == health.agg(F.sum("duplicates")).first()[0]


def test_archive_raw_clicks_keeps_every_decoded_record(spark, tiny_dir):
    archived = S.archive_raw_clicks(spark, tiny_dir)
    wire = spark.read.parquet(table_path(tiny_dir, "click_wire")).where("topic = 'click-events'")
    decoded = wire_jobs.Wire.decode_clicks(wire.dropDuplicates(["kafka_partition", "kafka_offset"]),
                                          "mark").where("decoded")
    assert archived.count() == decoded.count()
    assert archived.select("src_partition", "src_offset").distinct().count() == archived.count()


def test_approx_dedup_filter_laws(spark, small_dir):
    approx = archive_jobs.approx_dedup_filter(spark, small_dir)
    exact = archive_jobs.dedup_clicks(spark, small_dir)
    keys = ["src_partition", "src_offset"]
    assert approx.join(exact, keys, "left_anti").count() == 0
    assert approx.select("event_id").distinct().count() == approx.count()
    assert approx.count() >= 0.99 * exact.count()
