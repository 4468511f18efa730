"""Streaming jobs over the tables, each run until its input is processed.

Each job streams a table, keeps its outputs and checkpoint in a new folder
under the session's checkpoint folder (or ``workdir``), and returns the
result read back as a DataFrame.  Running a job again with the same
``workdir`` resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import HOUR_US
from ..operators import store as S
from ..operators.store import KEY, latest_counts
from ..plans.outputs import output_path
from ..plans.store_jobs import ARCHIVE_END, ARCHIVE_START, recomputed_counts
from ..schemas import CLICK_FIELDS, CLICK_TOPIC, STORE_SCHEMA
from ..session import reliable, scratch_path
from ..sources.tables import CLICK_ARCHIVE, CLICK_WIRE, COUNT_FEED, read_table
from ..sources.wire import validate_decoded
from . import pipelines as P
from .sources import batches, folder_stream, table_stream
from .trailing import latest_lists, trailing_top_stream

SPLIT_AT = dt.datetime(2026, 3, 3, 3, tzinfo=dt.timezone.utc)
_CLICK = "event_id string, ad_id string, click_ts long, user_id string, ip string, country string"
_REJECT = f"kafka_partition int, kafka_offset long, reason string, ingest_ts timestamp, {_CLICK}"
_ARCHIVED = f"{_CLICK}, ingest_ts timestamp, src_partition int, src_offset long, click_date date"


def _stream(spark: SparkSession, base_dir: str, table: str, run: Callable, name: str,
            workdir: str | None) -> str:
    """Run a pipeline over a table; returns the folder with its outputs."""
    out = workdir or scratch_path(spark, name)
    run(table_stream(spark, base_dir, table), out, f"{out}/checkpoint")
    return out


def stream_validate_clicks(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Validate the click stream; returns the quarantine (one row per rejected record)."""
    out = _stream(spark, base_dir, CLICK_WIRE, P.validate_stream, "validate-stream", workdir)
    return batches(spark, f"{out}/quarantine", _REJECT).drop("batch_id")


def stream_dedup_clicks(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Deduplicate the live clicks; returns the records kept."""
    out = _stream(spark, base_dir, CLICK_WIRE, P.dedup_stream, "dedup-stream", workdir)
    return batches(spark, f"{out}/kept", P.KEPT.format("kafka_partition", "kafka_offset")).select(
        "kafka_partition", "kafka_offset", "event_id", "ad_id", "click_ts")


def store_counts(spark: SparkSession, workdir: str) -> DataFrame:
    """Current counts of the store that a stream keeps under ``workdir``."""
    return latest_counts(batches(spark, f"{workdir}/store", P.STORE))


def stream_minute_counts(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Replay the raw store as a stream; final per-ad minute counts."""
    return store_counts(spark, _stream(spark, base_dir, CLICK_ARCHIVE, P.minute_count_stream,
                                       "minute-count-stream", workdir))


def _aggregated(spark: SparkSession, base_dir: str, workdir: str | None) -> str:
    return _stream(spark, base_dir, CLICK_WIRE, P.aggregate_stream, "click-aggregator", workdir)


def stream_click_aggregation(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """The continuous aggregator; returns the store's current counts afterwards."""
    return store_counts(spark, _aggregated(spark, base_dir, workdir))


def stream_restart_check(spark: SparkSession, base_dir: str, split_at: dt.datetime = SPLIT_AT,
                         workdir: str | None = None) -> DataFrame:
    """Counts of an aggregator that stopped at ``split_at`` beside those of one that did not.

    Both take the records that arrived before the split in one micro-batch and
    the others in the next; each keeps its own store and checkpoint.  The counts
    of a row are equal if the restart neither lost nor repeated a click.
    """
    out = workdir or scratch_path(spark, "restart-check")
    wire = read_table(spark, base_dir, CLICK_WIRE)
    early, landed = F.col("broker_ts") < F.lit(split_at), f"{out}/landed"

    def aggregate(name: str, max_files: int | None = None) -> None:
        stream = folder_stream(spark, f"{landed}/*", wire.schema, max_files)
        P.aggregate_stream(stream, f"{out}/{name}", f"{out}/{name}/checkpoint")

    wire.where(early).write.parquet(f"{landed}/early")
    aggregate("restarted")
    files = len(spark.read.schema(wire.schema).parquet(f"{landed}/early").inputFiles())
    wire.where(~early).repartition(files).write.parquet(f"{landed}/late")
    aggregate("restarted")
    # Files are taken oldest first, so this many make the same two micro-batches.
    aggregate("uninterrupted", files)
    counts = [store_counts(spark, f"{out}/{name}").withColumnRenamed("count", f"{name}_count")
              for name in ("restarted", "uninterrupted")]
    return counts[0].join(counts[1], KEY, "full").select(
        *KEY, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("restarted_count", "uninterrupted_count")))


def _replay(spark: SparkSession, clicks: DataFrame, out: str, hours: int) -> DataFrame:
    """Pass archived clicks to the aggregator in arrival order; returns the counts it stores.

    Clicks land in one folder per ``hours`` hours of arrival and each folder
    is one micro-batch.  A replay that was stopped goes on where it was: folders
    that are complete stay, and records of a half-written one count once.
    """
    width = hours * HOUR_US
    place = F.expr(f"unix_micros(ingest_ts) div {width}")
    # As many as the archive has spans of arrival time, by the broker's clock.
    spans = sorted(r[0] for r in clicks.select(place).distinct().collect())
    for span in spans:
        folder = f"{out}/landed/{span}"
        if not S.path_exists(spark, f"{folder}/_SUCCESS"):
            first, after = (F.timestamp_micros(F.lit(s * width)) for s in (span, span + 1))
            clicks.where((F.col("ingest_ts") >= first) & (F.col("ingest_ts") < after)).write.mode("append").parquet(folder)
        records = folder_stream(spark, f"{out}/landed/*", clicks.schema).select(
            F.col("src_partition").alias("kafka_partition"), F.col("src_offset").alias("kafka_offset"),
            F.lit(CLICK_TOPIC).alias("topic"), F.col("ingest_ts").alias("broker_ts"), *CLICK_FIELDS)
        P.aggregate_stream(records, f"{out}/aggregator", f"{out}/checkpoint", validate=validate_decoded)
    return store_counts(spark, f"{out}/aggregator")


def stream_backfill_replay(spark: SparkSession, base_dir: str, start: dt.datetime = ARCHIVE_START,
                           end: dt.datetime = ARCHIVE_END, store_path: str | None = None,
                           workdir: str | None = None, hours: int = 24) -> DataFrame:
    """Replay the clicks of ``[start, end)`` through the aggregator, beside a batch backfill.

    The replay's counts become the newest versions of the store at
    ``store_path``; keys of the range that it does not count get a 0.  With the
    same ``workdir`` a stopped replay resumes.
    """
    out, target = workdir or scratch_path(spark, "backfill-replay"), output_path(spark, "replayed-store", store_path)
    first, after = (int(t.timestamp() * 1000) for t in (start, end))
    clicks = read_table(spark, base_dir, CLICK_ARCHIVE).where(
        (F.col("click_ts") >= F.lit(first)) & (F.col("click_ts") < F.lit(after)))
    counts = _replay(spark, clicks, out, hours)

    def replaced(df: DataFrame) -> DataFrame:
        return df.where((F.col("click_minute") >= F.lit(start)) & (F.col("click_minute") < F.lit(end)))

    nothing = spark.createDataFrame([], STORE_SCHEMA)
    held = replaced(S.with_written(spark, nothing, target))
    S.publish_versions(spark, target, nothing, reliable(S.superseding(counts, held)))
    both = S.latest_counts(replaced(S.read_store(spark, target))).withColumnRenamed("count", "stream_count").join(
        recomputed_counts(spark, base_dir, start, end).withColumnRenamed("count", "batch_count"), KEY, "full")
    return both.fillna(0, ["stream_count", "batch_count"]).withColumn(
        "diff", F.col("stream_count") - F.col("batch_count"))


def stream_trailing_top_ads(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Most-clicked ads of the last 60 minutes, a list for every minute with clicks."""
    return latest_lists(spark, _stream(spark, base_dir, CLICK_WIRE, trailing_top_stream, "trailing-top-ads", workdir))


def stream_top_ads(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """The aggregator's live leaderboards; returns each minute's final one."""
    return P.latest_leaderboards(spark, _aggregated(spark, base_dir, workdir))


def stream_ingest_metrics(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Running health counters of the aggregator after the whole stream.

    ``processed`` counts decodable records (duplicates included) and
    ``late_flagged`` those with an arrival lag above a minute; ``duplicates``
    is what dedup dropped, and ``last_lag_ms`` the lag of the last record.
    """
    return P.ingest_totals(spark, _aggregated(spark, base_dir, workdir))


def stream_count_feed_latest(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """The newest total per ad and minute of the count changelog."""
    return P.latest_feed_totals(spark, _stream(spark, base_dir, COUNT_FEED, P.latest_feed_stream,
                                               "count-feed-stream", workdir))


def archive_raw_clicks(spark: SparkSession, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Land decoded clicks of the click topic as Parquet partitioned by click_date."""
    out = _stream(spark, base_dir, CLICK_WIRE, P.archive_stream, "raw-archive", workdir)
    return batches(spark, f"{out}/archive", _ARCHIVED).select(
        *CLICK_FIELDS, "ingest_ts", "src_partition", "src_offset", "click_date")


# Jobs this module offers, by name.
JOBS = [
    "stream_validate_clicks",
    "stream_dedup_clicks",
    "stream_minute_counts",
    "stream_click_aggregation",
    "stream_restart_check",
    "stream_backfill_replay",
    "stream_trailing_top_ads",
    "stream_top_ads",
    "stream_ingest_metrics",
    "stream_count_feed_latest",
    "archive_raw_clicks",
]
