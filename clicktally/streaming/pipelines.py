"""Structured Streaming jobs that carry the batch rules from micro-batch to micro-batch.

Each job hands its micro-batches to the operators of the batch jobs, together
with what earlier batches left behind: the records seen, the clicks kept, the
largest event time and the stored totals.  So the result does not depend on how
the input is cut, as long as it arrives in order, and no record is lost to a
watermark.

Everything lies in tables under the job's folder, with one ``batch_id=N`` folder
per micro-batch.  A batch reads only what earlier ones wrote and replaces its
own folder, so a batch that is repeated after a failure gives the same tables.
``progress`` has one row per batch and is written last.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import HOUR_US, day_number, utc_date, utc_date_of_ms
from ..operators.counts import minute_counts
from ..operators.dedup import first_arrivals, ttl_dedup
from ..operators.lateness import accept_rule, lag_ms, not_too_far_ahead, with_stream_time
from ..operators.ranking import top_n_per
from ..operators.store import KEY
from ..schemas import (ARCHIVE_ORDER, ARCHIVE_RECORD_KEY, CLICK_TOPIC, DEDUP_TTL_MS,
                       LATE_AFTER_MS, TOP_N, WIRE_RECORD_KEY)
from ..sources import feeds as Feeds
from ..sources import wire as Wire
from ..sources.tables import one_per_record
from .sources import batches, run_until_caught_up, write_batch

PROGRESS = ("processed long, valid long, kept long, late_flagged long, last_lag_ms long, "
            "stream_time long, updated_at timestamp")
KEPT = "event_id string, ad_id string, click_ts long, ingest_ts timestamp, {} int, {} long, click_day int"
STORE = "ad_id string, click_minute timestamp, count long, updated_at timestamp, insert_id long, click_date date"
WIRE_ORDER = ["ingest_ts", *WIRE_RECORD_KEY]
# Tables that the batch of each thread has cached.
_held = threading.local()
_UNREADABLE = ["null_payload", "empty_payload", "undecodable"]


def _run(stream: DataFrame, out_dir: str, checkpoint: str,
         handle: Callable[[DataFrame, int], dict]) -> None:
    """Pass every micro-batch to ``handle`` with its number, and note its progress.

    Each batch of each checkpoint takes the folder's next number before it
    writes anything, and keeps that number if it is repeated.  So checkpoints
    may take turns on one folder, and no batch overwrites another's tables.
    An unfinished batch must be resumed before another checkpoint goes on.
    """
    spark = stream.sparkSession
    runs = batches(spark, f"{out_dir}/runs", "checkpoint string, batch long")
    done = batches(spark, f"{out_dir}/progress", PROGRESS).select("batch_id")
    open_runs = runs.join(done, "batch_id", "left_anti").where(F.col("checkpoint") != checkpoint)
    waiting = open_runs.select("checkpoint").first()
    if waiting:
        raise RuntimeError(f"a batch of {waiting[0]} is unfinished; resume that checkpoint first")
    top = runs.select("batch_id").union(done).agg(F.max("batch_id")).first()[0]
    last = -1 if top is None else top
    # Spark repeats no batch but the last one, so one row tells all.
    mine = (runs.where(F.col("checkpoint") == checkpoint).orderBy(F.desc("batch")).select("batch", "batch_id").first())
    numbers = {mine.batch: mine.batch_id} if mine else {}

    def each(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        if batch_id not in numbers:
            last += 1
            numbers[batch_id] = last
            write_batch(spark.createDataFrame([(checkpoint, batch_id)], "checkpoint string, batch long"),
                        f"{out_dir}/runs", last)
        number = numbers[batch_id]
        _held.tables = []
        try:
            noted = handle(batch, number)
        finally:
            for table in _held.tables:
                table.unpersist()
        row = [noted.get(c.split()[0]) for c in PROGRESS.split(", ")]
        write_batch(spark.createDataFrame([row], PROGRESS), f"{out_dir}/progress", number)

    run_until_caught_up(stream.writeStream.foreachBatch(each), checkpoint)


def _cached(df: DataFrame) -> DataFrame:
    """Keep ``df`` until the current batch ends."""
    _held.tables.append(df.persist())
    return df


def _before(spark: SparkSession, root: str, schema: str, number: int) -> DataFrame:
    return batches(spark, root, schema).where(F.col("batch_id") < number)


def _last_progress(spark: SparkSession, out_dir: str, number: int) -> dict:
    """Largest event time and writer's clock before batch ``number``."""
    return _before(spark, f"{out_dir}/progress", PROGRESS, number).agg(
        F.max("stream_time").alias("stream_time"), F.max("updated_at").alias("updated_at")).first().asDict()


def _hour(arrival: str) -> Column:
    return F.floor(F.unix_micros(arrival) / F.lit(HOUR_US)).cast("int")


def new_records(batch: DataFrame, out_dir: str, number: int, key: list[str] = WIRE_RECORD_KEY,
                arrival: str = "broker_ts", read: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Records that no earlier batch had, once each; they are noted in ``records``.

    With ``read`` they are returned as it gives them, with their ``key`` and ``ingest_ts``.

    Copies of a record share their arrival time, so only the records of the
    batch's arrival hours are compared.
    """
    spark = batch.sparkSession
    schema = f"{key[0]} int, {key[1]} long, arrival_hour int"
    hours = [r[0] for r in batch.select(_hour(arrival)).distinct().collect()]
    once = one_per_record(batch, key)
    seen = _before(spark, f"{out_dir}/records", schema, number).where(F.col("arrival_hour").isin(hours))
    fresh = once.join(seen.select(*key), key, "left_anti").select(*batch.columns)
    if read:
        fresh, arrival = read(fresh), "ingest_ts"
    fresh = _cached(fresh)
    write_batch(fresh.select(*key, _hour(arrival).alias("arrival_hour")), f"{out_dir}/records", number, ["arrival_hour"])
    return fresh


def _validated(batch: DataFrame, out_dir: str, number: int,
               validate: Callable[[DataFrame], DataFrame] = Wire.validate_clicks) -> tuple[DataFrame, dict]:
    """Validate new records and set rejects apart in ``quarantine``; also their totals."""
    rows = new_records(batch, out_dir, number, read=validate)
    write_batch(Wire.quarantine(rows), f"{out_dir}/quarantine", number)
    readable = ~F.col("reason").isin(_UNREADABLE)
    lag = lag_ms()
    totals = rows.agg(
        F.count_if(readable).alias("processed"), F.count_if(F.col("reason") == "valid").alias("valid"),
        F.count_if(readable & (lag > F.lit(LATE_AFTER_MS))).alias("late_flagged"),
        F.max_by(F.when(readable, lag), F.when(readable, F.struct(*WIRE_ORDER))).alias("last_lag_ms"))
    return rows, totals.first().asDict()


def validate_stream(wire: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Quarantine invalid records and write valid clicks to ``valid``, once per record."""
    def handle(batch: DataFrame, number: int) -> dict:
        rows, totals = _validated(batch, out_dir, number)
        write_batch(Wire.valid_clicks(rows), f"{out_dir}/valid", number)
        return totals

    _run(wire, out_dir, checkpoint, handle)


def _kept(clicks: DataFrame, out_dir: str, number: int, order: list[str], ttl_ms: int | None) -> DataFrame:
    """Clicks that dedup keeps after all earlier batches; they are added to ``kept``.

    An id's last kept click goes before the batch's own, as the rule looks no
    further back.  It is searched from the day on that the batch's oldest click
    can still repeat.
    """
    spark, schema = clicks.sparkSession, KEPT.format(*order[1:])
    earlier = _before(spark, f"{out_dir}/kept", schema, number)
    columns = ["event_id", "ad_id", "click_ts", *order]
    clicks = clicks.select(*columns)
    if ttl_ms is None:
        kept = first_arrivals(clicks, order=order).join(earlier.select("event_id"), "event_id", "left_anti")
    else:
        oldest = clicks.agg(F.min(day_number("click_ts"))).first()[0]
        days = -(-ttl_ms // 86_400_000)
        last = (earlier.where(F.col("click_day") >= F.lit((oldest or 0) - days))
                .join(clicks.select("event_id").distinct(), "event_id", "left_semi")
                .groupBy("event_id").agg(F.max("click_ts").alias("click_ts")))
        first = last.select("event_id", F.lit(None).cast("string").alias("ad_id"), "click_ts",
                            F.timestamp_seconds(F.lit(-62_135_596_800)).alias(order[0]),
                            *(F.lit(-1).alias(c) for c in order[1:]))
        known = clicks.withColumn("_known", F.lit(False)).unionByName(first.withColumn("_known", F.lit(True)))
        kept = ttl_dedup(known, ttl_ms, "event_id", order).where("not _known")
    kept = _cached(kept.select(*columns))
    write_batch(kept.withColumn("click_day", day_number("click_ts")), f"{out_dir}/kept", number, ["click_day"])
    return kept


def dedup_stream(wire: DataFrame, out_dir: str, checkpoint: str, ttl_ms: int = DEDUP_TTL_MS) -> None:
    """Validate and deduplicate the click topic; ``kept`` has the records that stay."""
    def handle(batch: DataFrame, number: int) -> dict:
        rows, totals = _validated(batch, out_dir, number)
        kept = _kept(Wire.valid_clicks(rows), out_dir, number, WIRE_ORDER, ttl_ms)
        return totals | {"kept": kept.count()}

    _run(wire, out_dir, checkpoint, handle)


def _counted(kept: DataFrame, out_dir: str, number: int, order: list[str]) -> tuple[DataFrame, dict]:
    """Add the clicks of open minutes to the store; all current counts of the days they touch.

    The rows that this batch revised are marked ``revised``.
    """
    spark = kept.sparkSession
    last = _last_progress(spark, out_dir, number)
    timed = with_stream_time(kept, order).withColumn(
        "stream_time", F.greatest("stream_time", F.lit(last["stream_time"]).cast("bigint")))
    new = _cached(minute_counts(timed.where(accept_rule(F.lit(0)))))
    click_date = utc_date("click_minute")
    # The days of one batch are few; naming them prunes the store's folders.
    days = [r[0] for r in new.select(click_date).distinct().collect()]
    stored = (_before(spark, f"{out_dir}/store", STORE, number).where(F.col("click_date").isin(days))
              .groupBy(*KEY).agg(F.max_by("count", "insert_id").alias("count")))
    current = _cached(new.withColumn("revised", F.lit(True)).unionByName(stored.withColumn("revised", F.lit(False)))
                      .groupBy(*KEY).agg(F.sum("count").alias("count"), F.max("revised").alias("revised")))
    # A writer's clock that was set back must not make new versions look old.
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    clock = F.greatest(F.to_timestamp(F.lit(f"{now}Z")), F.lit(last["updated_at"]).cast("timestamp"))
    versions = current.where("revised").select(*KEY, "count", clock.alias("updated_at"),
                                               F.lit(number).cast("bigint").alias("insert_id"))
    write_batch(versions.withColumn("click_date", click_date), f"{out_dir}/store", number, ["click_date"])
    latest, written = kept.agg(F.max("click_ts")).first()[0], spark.range(1).select(clock).first()[0]
    return current, {"kept": kept.count(), "updated_at": written,
                     "stream_time": max((t for t in (latest, last["stream_time"]) if t is not None), default=None)}


def minute_count_stream(clicks: DataFrame, out_dir: str, checkpoint: str, ttl_ms: int | None = None) -> None:
    """Per-ad minute counts of archived clicks, revised by every batch, in ``store``.

    An id counts once, or with ``ttl_ms`` again after that time.  A minute
    closes as in the batch rule, once a later click has arrived.
    """
    def handle(batch: DataFrame, number: int) -> dict:
        fresh = new_records(batch, out_dir, number, ARCHIVE_RECORD_KEY, "ingest_ts")
        kept = _kept(fresh, out_dir, number, ARCHIVE_ORDER, ttl_ms)
        return _counted(not_too_far_ahead(kept), out_dir, number, ARCHIVE_ORDER)[1]

    _run(clicks, out_dir, checkpoint, handle)


def aggregate_stream(wire: DataFrame, out_dir: str, checkpoint: str, n: int = TOP_N,
                     ttl_ms: int = DEDUP_TTL_MS,
                     validate: Callable[[DataFrame], DataFrame] = Wire.validate_clicks) -> None:
    """The click aggregator: quarantine, dedup, counts, the store and both feeds.

    Each batch appends the revised totals to the versioned ``store`` and
    publishes them as ``count_feed``.  Every minute it touched is ranked anew
    over all of its ads and published as ``leaderboards`` and ``top_feed``.
    ``progress`` has each batch's processed, valid, kept and late records and
    its last lag.  Records that hold decoded clicks need
    :func:`~clicktally.sources.wire.validate_decoded` as ``validate``.
    """
    def handle(batch: DataFrame, number: int) -> dict:
        rows, totals = _validated(batch, out_dir, number, validate)
        kept = _kept(Wire.valid_clicks(rows), out_dir, number, WIRE_ORDER, ttl_ms)
        current, counted = _counted(kept, out_dir, number, WIRE_ORDER)
        changes = current.where("revised").drop("revised")
        write_batch(Feeds.count_feed_records(changes).select("msg_key", "payload"),
                    f"{out_dir}/count_feed", number)
        touched = current.join(changes.select("click_minute").distinct(), "click_minute", "left_semi")
        ranked = _cached(top_n_per(touched, ["click_minute"], n).select("click_minute", "rank", "ad_id", "count"))
        write_batch(ranked, f"{out_dir}/leaderboards", number)
        write_batch(Feeds.top_feed_records(ranked).select("msg_key", "payload"), f"{out_dir}/top_feed", number)
        return totals | counted

    _run(wire.where(F.col("topic") == CLICK_TOPIC), out_dir, checkpoint, handle)


def ingest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row with the counters of all batches so far, over every restart."""
    noted = batches(spark, f"{out_dir}/progress", PROGRESS)
    return noted.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("processed", "late_flagged")),
                     F.coalesce(F.sum(F.col("valid") - F.col("kept")), F.lit(0)).alias("duplicates"),
                     F.max_by("last_lag_ms", F.when(F.col("last_lag_ms").isNotNull(), F.col("batch_id")))
                     .alias("last_lag_ms"))


def latest_leaderboards(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each minute's most recently published leaderboard, as rank rows."""
    rows = batches(spark, f"{out_dir}/leaderboards", "click_minute timestamp, rank int, ad_id string, count long")
    last = rows.groupBy("click_minute").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["click_minute", "batch_id"]).select("click_minute", "rank", "ad_id", "count")


CHANGES = "ad_id string, click_minute timestamp, count long, kafka_offset long, kafka_partition int"


def latest_feed_stream(feed: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Write the newest total per ad and minute of each batch of the count changelog.

    No state is held between batches: :func:`latest_feed_totals` picks the
    record with the largest offset, in whatever order records arrived.
    """
    place = F.struct("kafka_offset", "kafka_partition")

    def handle(batch: DataFrame, number: int) -> dict:
        rows = Feeds.decode_count_feed(batch).where("parsed")
        newest = (rows.groupBy(*KEY).agg(F.max_by(F.struct("count", "kafka_offset", "kafka_partition"), place)
                                         .alias("_n")).select(*KEY, "_n.*"))
        write_batch(newest, f"{out_dir}/changes", number)
        return {}

    _run(feed, out_dir, checkpoint, handle)


def latest_feed_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest total per ad and minute over all batches of the changelog."""
    return (batches(spark, f"{out_dir}/changes", CHANGES).groupBy(*KEY)
            .agg(F.max_by("count", F.struct("kafka_offset", "kafka_partition")).alias("count")))


def archive_stream(wire: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Land every decodable click record of the click topic in ``archive``, by event date."""
    date: Column = utc_date_of_ms("click_ts")

    def handle(batch: DataFrame, number: int) -> dict:
        rows = Wire.archived_clicks(new_records(batch, out_dir, number)).withColumn("click_date", date)
        write_batch(rows, f"{out_dir}/archive", number, ["click_date"])
        return {}

    _run(wire.where(F.col("topic") == CLICK_TOPIC), out_dir, checkpoint, handle)
