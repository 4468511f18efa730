"""Replays of the raw store, published corrections, live trailing lists and gaps in the raw store."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clicktally.operators import store as S
from clicktally.operators.gaps import offset_gaps
from clicktally.plans import feed_jobs, wire_jobs
from clicktally.sources import feeds as Feeds
from clicktally.sources.tables import archive_records, store, table_path
from clicktally.sources.wire import valid_clicks, validate_decoded
from clicktally.streaming import jobs as stream_jobs
from clicktally.streaming.sources import folder_stream
from clicktally.streaming.trailing import latest_lists, trailing_top_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _bounds(spark, base):
    """Least and greatest count of every key that a replay in micro-batches may store."""
    first, after = (int(t.timestamp() * 1000) for t in (stream_jobs.ARCHIVE_START, stream_jobs.ARCHIVE_END))
    clicks = archive_records(spark, base).where(F.col("click_ts").between(first, after - 1)).withColumnsRenamed(
        {"src_partition": "kafka_partition", "src_offset": "kafka_offset", "ingest_ts": "broker_ts"})
    valid = valid_clicks(validate_decoded(clicks)).withColumn(
        "m", F.timestamp_millis(F.expr("click_ts - pmod(click_ts, 60000)")))
    mixed = valid.groupBy("event_id").agg(F.count_distinct("ad_id", "click_ts").alias("n")).where("n > 1")
    _, timed = wire_jobs.aggregate_valid(valid)
    least = timed.where("accepted").groupBy("ad_id", F.timestamp_millis(
        F.expr("click_ts - pmod(click_ts, 60000)")).alias("m")).agg(F.count("*").alias("low"))
    doubtful = valid.join(mixed, "event_id", "left_semi").groupBy("ad_id", "m").agg(F.count("*").alias("doubt"))
    most = valid.groupBy("ad_id", "m").agg(F.count_distinct("event_id", "click_ts").alias("high"))
    rows = most.join(least, ["ad_id", "m"], "left").join(doubtful, ["ad_id", "m"], "left").fillna(0)
    return {(r.ad_id, r.m): (r.low - r.doubt, r.high) for r in rows.collect()}


def test_replays_keep_every_count_within_bounds(spark, tiny_dir, monkeypatch):
    work, target = tempfile.mkdtemp(prefix="replay-"), tempfile.mkdtemp(prefix="replayed-") + "/store"
    stray = spark.createDataFrame([("made-up-ad", dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc), 7)],
                                  "ad_id string, click_minute timestamp, count long")
    S.publish_versions(spark, target, store(spark, tiny_dir).limit(0), stray)
    aggregate, runs = stream_jobs.P.aggregate_stream, []

    def stopped(*args, **kwargs):
        runs.append(1)
        if len(runs) == 2:
            raise InterruptedError
        aggregate(*args, **kwargs)

    monkeypatch.setattr(stream_jobs.P, "aggregate_stream", stopped)
    try:
        stream_jobs.stream_backfill_replay(spark, tiny_dir, store_path=target, workdir=work)
        raise AssertionError("the first replay should stop")
    except InterruptedError:
        pass
    found = stream_jobs.stream_backfill_replay(spark, tiny_dir, store_path=target, workdir=work)
    again = stream_jobs.stream_backfill_replay(spark, tiny_dir, store_path=target, hours=48)
    bounds = _bounds(spark, tiny_dir)
    for rows in (found.collect(), again.collect()):
        assert all(r.stream_count or r.batch_count for r in rows)
        counts = {(r.ad_id, r.click_minute): r.stream_count for r in rows}
        assert "made-up-ad" not in {ad for ad, _ in counts}
        assert all(low <= counts.get(key, 0) <= high for key, (low, high) in bounds.items())
        assert all(key in bounds for key, count in counts.items() if count)


def test_corrections_and_a_restore_agree_in_either_order(spark, tiny_dir):
    start, end = feed_jobs.FEED_START, feed_jobs.FEED_END
    for restore_first in (True, False):
        work = tempfile.mkdtemp(prefix="corrections-")
        feed, target = f"{work}/feed", f"{work}/store"
        if restore_first:
            feed_jobs.restore_store_from_feed(spark, tiny_dir, target, feed)
        assert not feed_jobs.publish_count_corrections(spark, tiny_dir, feed_path=feed, store_path=target).isEmpty()
        if not restore_first:
            feed_jobs.restore_store_from_feed(spark, tiny_dir, target, feed)
        held = Feeds.latest_feed_counts(feed_jobs._changelog(spark, tiny_dir, feed)).where("count > 0")
        stored = S.latest_counts(S.with_written(spark, store(spark, tiny_dir), target))
        assert _rows(feed_jobs._feed_hours(held, start, end)) == _rows(feed_jobs._feed_hours(stored, start, end))
        assert feed_jobs.publish_count_corrections(spark, tiny_dir, feed_path=feed, store_path=target).isEmpty()


def test_a_minute_without_clicks_gets_an_empty_list(spark):
    minute = dt.datetime(2026, 3, 3, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(minute, None, None, None)], "click_minute timestamp, rank int, ad_id string, count long")
    assert bytes(Feeds.top_feed_records(rows).first().payload) == b'{"clickMinute":"2026-03-03T01:00:00Z","topAds":[]}'


def test_trailing_lists_do_not_depend_on_delivery(spark, tiny_dir):
    """Later batches bring earlier arrivals, and each batch is followed by a restart."""
    wire, work = spark.read.parquet(table_path(tiny_dir, "click_wire")), tempfile.mkdtemp(prefix="trailing-")
    for part in (2, 0, 1):
        wire.where(F.hour("broker_ts") % 3 == part).coalesce(1).write.parquet(f"{work}/in/{part}")
        trailing_top_stream(folder_stream(spark, f"{work}/in/*", wire.schema), work, f"{work}/checkpoint")
    assert _rows(latest_lists(spark, work)) == _rows(stream_jobs.stream_trailing_top_ads(spark, tiny_dir))


def test_gaps_span_blocks(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(p, o, at + dt.timedelta(seconds=o)) for p, offsets in ((0, [3, 4, 4, 7, 25, 26]), (1, [9]))
            for o in offsets]
    records = spark.createDataFrame(rows, "src_partition int, src_offset long, ingest_ts timestamp")
    for width in (1, 5, 1000):
        found = offset_gaps(records, width).select("src_partition", "first_offset", "last_offset", "missing")
        assert _rows(found) == [(0, 5, 6, 2), (0, 8, 24, 17)]
