"""Micro-batch cuts and restarts of the streaming aggregator, and store laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktally.operators import store as S
from clicktally.schemas import ARCHIVE_ORDER
from clicktally.plans import feed_jobs, store_jobs, wire_jobs
from clicktally.sources import wire as Wire
from clicktally.operators.ranking import top_n_per
from clicktally.sources.tables import store, table_path
from clicktally.streaming import jobs as stream_jobs
from clicktally.streaming import pipelines as P
from clicktally.streaming.sources import folder_stream

RECORD = ["kafka_partition", "kafka_offset"]


def _valid_clicks(spark, base):
    return Wire.valid_clicks(wire_jobs.validate_clicks(spark, base).where(
        F.col("reason") == "valid")).dropDuplicates(["kafka_partition", "kafka_offset"])


def _in_parts(run, parts, work, restarts=True):
    """Run a stream over ``parts``, one micro-batch each, stopping after every one or never."""
    landing = os.path.join(work, "landing")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{landing}/f{i}")
        if restarts or i == len(parts) - 1:
            run(folder_stream(part.sparkSession, landing + "/*", part.schema, 1), work, work + "/ck")


def _by_arrival(wire, parts):
    # A test-sized table: one ordered window is fine here.
    once = wire.dropDuplicates(["kafka_partition", "kafka_offset"])
    cut = once.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("broker_ts", "kafka_partition", "kafka_offset"))).persist()
    return [cut.where(F.col("_part") == i).drop("_part") for i in range(1, parts + 1)]


def _wire(spark, base):
    return spark.read.parquet(table_path(base, "click_wire"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_no_cut_or_restart_loses_a_record(spark, tiny_dir):
    wire = _wire(spark, tiny_dir)
    by_partition = [wire.where(F.col("kafka_partition") % 4 == i) for i in range(4)]
    by_hour = [wire.where(F.hour("broker_ts") % 3 == i) for i in (2, 0, 1)]
    rejects = _rows(wire_jobs.validate_clicks(spark, tiny_dir).where("reason != 'valid'"))
    decoded = wire_jobs.decode_click_payloads(spark, tiny_dir).where("decoded").select(*RECORD)
    topic = wire.where("topic = 'click-events'").select(*RECORD).distinct()
    archived = _rows(decoded.join(topic, RECORD, "left_semi"))
    for parts in (by_partition, [*by_hour, by_hour[0]]):  # the last files come twice
        work = tempfile.mkdtemp(prefix="cut-validate-")
        _in_parts(P.validate_stream, parts, work)
        found = stream_jobs.batches(spark, work + "/quarantine", stream_jobs._REJECT)
        assert _rows(found.drop("batch_id")) == rejects
        work = tempfile.mkdtemp(prefix="cut-archive-")
        _in_parts(P.archive_stream, parts, work)
        rows = stream_jobs.batches(spark, work + "/archive", stream_jobs._ARCHIVED)
        assert _rows(rows.select("src_partition", "src_offset")) == archived


def test_cuts_in_arrival_order_give_the_batch_result(spark, tiny_dir, monkeypatch):
    parts, work = _by_arrival(_wire(spark, tiny_dir), 4), tempfile.mkdtemp(prefix="cut-aggregate-")
    _in_parts(P.aggregate_stream, parts[:2], work)

    # The writer's clock is set back by an hour.
    slow = SimpleNamespace(now=lambda tz: dt.datetime.now(tz) - dt.timedelta(hours=1))
    monkeypatch.setattr(P, "dt", SimpleNamespace(datetime=slow, timezone=dt.timezone))
    later = os.path.join(work, "later")
    for i, part in enumerate(parts[2:]):  # a new checkpoint on the same store
        part.coalesce(1).write.parquet(f"{later}/f{i}")
    P.aggregate_stream(folder_stream(spark, later + "/*", parts[0].schema, 1), work, work + "/ck2")
    assert _rows(stream_jobs.store_counts(spark, work)) == _rows(wire_jobs.batch_click_aggregation(spark, tiny_dir))

    totals, health = P.ingest_totals(spark, work).first(), wire_jobs.aggregator_health(spark, tiny_dir)
    assert totals.duplicates == health.agg(F.sum("duplicates")).first()[0]
    boards, ranked = P.latest_leaderboards(spark, work), top_n_per(
        stream_jobs.store_counts(spark, work), ["click_minute"], 10)
    assert _rows(boards) == _rows(ranked.select(*boards.columns))


def test_checkpoints_take_turns_on_one_store(spark, tiny_dir):
    """No run overwrites another's batches, and no cached table is left."""
    clicks = spark.read.parquet(table_path(tiny_dir, "click_archive"))
    cached = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    cut, work = clicks.withColumn("_part", F.ntile(4).over(Window.orderBy(*ARCHIVE_ORDER))), tempfile.mkdtemp(prefix="turns-")
    for i, name in enumerate("abab"):
        cut.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.parquet(f"{work}/in-{name}/f{i}")
        P.minute_count_stream(folder_stream(spark, f"{work}/in-{name}/*", clicks.schema, 1), work, f"{work}/ck-{name}")
        seen = stream_jobs.batches(spark, f"{work}/store", P.STORE)
        assert seen.select("batch_id").distinct().count() == i + 1
    kept = stream_jobs.batches(spark, f"{work}/kept", P.KEPT.format("src_partition", "src_offset"))
    assert kept.count() == clicks.select("event_id").distinct().count()
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == cached


def test_a_restart_gives_the_uninterrupted_counts(spark, tiny_dir):
    found = stream_jobs.stream_restart_check(spark, tiny_dir)
    assert found.where("restarted_count != uninterrupted_count").isEmpty()
    batch = wire_jobs.batch_click_aggregation(spark, tiny_dir)
    assert _rows(found.drop("uninterrupted_count")) == _rows(batch)


def test_repairs_see_the_store_that_they_write_to(spark, tiny_dir):
    """A second restore has nothing to do, and a backfill hides counts that only this store has."""
    target = tempfile.mkdtemp(prefix="repairs-") + "/store"
    assert not feed_jobs.restore_store_from_feed(spark, tiny_dir, target).isEmpty()
    assert feed_jobs.restore_store_from_feed(spark, tiny_dir, target).isEmpty()
    minute = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    stray = spark.createDataFrame([("made-up-ad", minute, 7)], "ad_id string, click_minute timestamp, count long")
    S.publish_versions(spark, target, store(spark, tiny_dir), stray)
    store_jobs.backfill_minute_counts(spark, tiny_dir, store_path=target)
    assert S.latest_counts(S.read_store(spark, target)).where("ad_id = 'made-up-ad'").isEmpty()


def test_an_unfinished_batch_is_resumed_first(spark, tiny_dir, monkeypatch):
    wire, work = _wire(spark, tiny_dir), tempfile.mkdtemp(prefix="unfinished-")
    wire.coalesce(1).write.parquet(f"{work}/in/f0")
    stream = folder_stream(spark, f"{work}/in/*", wire.schema, 1)
    with monkeypatch.context() as broken:
        broken.setattr(P, "_counted", lambda *args: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            P.aggregate_stream(stream, work, f"{work}/ck-a")
    with pytest.raises(RuntimeError, match="ck-a is unfinished"):
        P.aggregate_stream(stream, work, f"{work}/ck-b")
    P.aggregate_stream(stream, work, f"{work}/ck-a")
    P.aggregate_stream(stream, work, f"{work}/ck-b")  # brings no new record
    assert _rows(stream_jobs.store_counts(spark, work)) == _rows(wire_jobs.batch_click_aggregation(spark, tiny_dir))


def test_compaction_changes_no_answer(spark, small_dir):
    before = store_jobs.latest_counts(spark, small_dir)
    compacted = store_jobs.compact_store(spark, small_dir)
    after = S.latest_counts(compacted)
    assert sorted(before.collect()) == sorted(after.collect())
    assert compacted.groupBy("ad_id", "click_minute").count().where("count > 1").count() == 0
    again = tempfile.mkdtemp(prefix="compact-twice-") + "/out"
    S.compact(compacted, again)
    rewritten = spark.read.schema(compacted.schema).parquet(again)
    assert sorted(rewritten.collect()) == sorted(compacted.collect())


def test_backfill_then_latest_counts(spark, small_dir):
    target = tempfile.mkdtemp(prefix="backfill-store-") + "/store"
    rows = store_jobs.backfill_minute_counts(spark, small_dir, store_path=target)
    merged = store(spark, small_dir).unionByName(S.read_store(spark, target).drop("click_date"))
    latest = S.latest_counts(merged)
    in_range = (F.col("click_minute") >= F.lit(store_jobs.ARCHIVE_START)) & \
        (F.col("click_minute") < F.lit(store_jobs.ARCHIVE_END))
    got = sorted(latest.where(in_range).collect())
    want = sorted(rows.where("count > 0").collect())
    assert got == want
    outside_before = sorted(store_jobs.latest_counts(spark, small_dir).where(~in_range).collect())
    assert sorted(latest.where(~in_range).collect()) == outside_before


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=2 ** 31), st.floats(min_value=0.05, max_value=0.5))
def test_redelivered_copies_change_no_count(spark, tiny_dir, seed, fraction):
    valid = _valid_clicks(spark, tiny_dir)
    copies = (valid.sample(fraction=fraction, seed=seed)
              .withColumn("kafka_offset", F.col("kafka_offset") + F.lit(10 ** 12))
              .withColumn("ingest_ts", F.col("ingest_ts") + F.expr("INTERVAL 7 SECONDS")))
    _, base = wire_jobs.aggregate_valid(valid)
    _, more = wire_jobs.aggregate_valid(valid.unionByName(copies))
    def counts(t):
        return sorted(t.where("accepted").groupBy("ad_id", F.expr(
            "click_ts - pmod(click_ts, 60000)").alias("m")).count().collect())
    assert counts(base) == counts(more)


def test_store_table_is_created_once_and_queryable(spark):
    name = "clicktally_store_test"
    location = tempfile.mkdtemp(prefix="store-table-") + "/t"
    S.ensure_store_table(spark, name, location)
    S.ensure_store_table(spark, name, location)
    m = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [("ad-1", m, 3, m, 1, m.date()), ("ad-1", m, 5, m, 2, m.date())],
        "ad_id string, click_minute timestamp, count bigint, updated_at timestamp, "
        "insert_id bigint, click_date date")
    rows.write.insertInto(name)
    current = S.latest_counts(spark.table(name)).collect()
    assert [(r["ad_id"], r["count"]) for r in current] == [("ad-1", 5)]
    spark.sql(f"DROP TABLE {name}")
