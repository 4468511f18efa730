"""Jobs over the click topic as read from the broker (``click_wire``).

The batch aggregator applies the aggregator's exact per-record rules in
arrival order (``broker_ts``, ``kafka_partition``, ``kafka_offset``):
validate, deduplicate with a ten-minute time-to-live, close minutes with no
grace, count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.avro import encode_click
from ..functions.timecols import HOUR_US, MINUTE_US, SECOND_US, epoch_ms, floor_ts, minute_of_ts, utc_date
from ..operators import counts as C
from ..operators import store as S
from ..operators.dedup import ttl_dedup
from ..operators.lateness import lag_ms, split_late
from ..operators.ordered import running_total_by_time
from ..schemas import ARCHIVE_ORDER, ARCHIVE_RECORD_KEY, CLICK_FIELDS, CLICK_TOPIC, \
    DEDUP_TTL_MS, LATE_AFTER_MS
from ..session import reliable, scratch_path
from ..sources import wire as Wire
from ..sources.tables import archive_records, store, wire_records
from .outputs import output_path, write_and_read

ORDER = ["ingest_ts", "kafka_partition", "kafka_offset"]


def decode_click_payloads(spark: SparkSession, base_dir: str, on_error: str = "mark") -> DataFrame:
    """Every non-empty payload of the click topic decoded, with ``decoded`` marking failures.

    Pass ``on_error="fail"`` to stop at the first payload that does not decode.
    """
    return Wire.decode_clicks(wire_records(spark, base_dir), on_error)


def validate_clicks(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every record with its validation reason.

    The result is written partitioned by ``reason``: the ``reason=valid``
    folder holds the clicks that go on to deduplication and every other
    folder is the quarantine, each reject with its reason.
    """
    validated = Wire.validate_clicks(wire_records(spark, base_dir))
    path = output_path(spark, "validated-clicks", output)
    return write_and_read(validated, path, ["reason"], validated.columns)


def _valid_topic_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    records = wire_records(spark, base_dir).where(F.col("topic") == CLICK_TOPIC)
    return Wire.validate_clicks(records)


def aggregate_valid(valid: DataFrame, ttl_ms: int = DEDUP_TTL_MS, grace_ms: int = 0):
    """Dedup (with time-to-live) and close minutes over valid clicks.

    Returns ``(kept, timed)``: the records dedup keeps and the same records
    with ``stream_time`` and ``accepted``.
    """
    # Decoding runs in Python; materialise the decoded clicks once, since the
    # dedup rounds read them more than once.
    clicks = reliable(valid.select("kafka_partition", "kafka_offset", "ingest_ts", "event_id",
                                   "ad_id", "click_ts"))
    kept = ttl_dedup(clicks, ttl_ms, "event_id", ORDER, "click_ts", "copy_rank")
    timed = split_late(kept, grace_ms, ORDER)
    return kept, timed


def batch_click_aggregation(spark: SparkSession, base_dir: str,
                            ttl_ms: int = DEDUP_TTL_MS) -> DataFrame:
    """Final click count per ad and event-time minute under the exact per-record rules."""
    validated = _valid_topic_clicks(spark, base_dir)
    _, timed = aggregate_valid(Wire.valid_clicks(validated), ttl_ms)
    return C.minute_counts(timed.where("accepted"))


def aggregator_health(spark: SparkSession, base_dir: str, ttl_ms: int = DEDUP_TTL_MS,
                      late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per arrival minute: invalid, duplicate, late-rejected and counted records.

    Also the late-flag count, rates and the watermark delay (the minute's
    last arrival minus the largest event time kept so far).
    """
    # Decoded once: the per-minute totals and the dedup rounds both read it.
    validated = reliable(_valid_topic_clicks(spark, base_dir).where(
        ~F.col("reason").isin("null_payload", "empty_payload")))
    minute = minute_of_ts("ingest_ts").alias("ingest_minute")
    is_valid = F.col("reason") == "valid"
    lag = lag_ms()
    base = (validated.groupBy(minute)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(~is_valid).alias("invalid"),
                 F.count_if(is_valid).alias("_valid"),
                 F.count_if(is_valid & (lag > F.lit(late_after_ms))).alias("late_flagged"),
                 F.max("ingest_ts").alias("_last_arrival")))
    _, timed = aggregate_valid(Wire.valid_clicks(validated), ttl_ms)
    kept = (timed.groupBy(minute)
            .agg(F.count(F.lit(1)).alias("_kept"),
                 F.count_if(~F.col("accepted")).alias("rejected_late"),
                 F.count_if("accepted").alias("counted"),
                 F.max("click_ts").alias("_kept_max")))
    joined = base.join(kept, "ingest_minute", "left").fillna(0, ["_kept", "rejected_late", "counted"])
    with_max = running_total_by_time(joined, "ingest_minute", "_kept_max", "_seen_max",
                                     how="max")
    return with_max.select(
        "ingest_minute", "records", "invalid",
        (F.col("_valid") - F.col("_kept")).alias("duplicates"),
        F.col("rejected_late").cast("bigint"), F.col("counted").cast("bigint"), "late_flagged",
        ((F.col("_valid") - F.col("_kept")) / F.col("records")).alias("duplicate_rate"),
        ((F.col("invalid") + F.col("rejected_late")) / F.col("records")).alias("drop_rate"),
        (epoch_ms("_last_arrival") - F.col("_seen_max")).alias("watermark_delay_ms"))


def slo_error_budget(spark: SparkSession, base_dir: str, target: float = 0.99,
                     max_delay_s: int = 60) -> DataFrame:
    """How much of each UTC day's error budget is used up by the end of every hour.

    A day may have a share of ``1 - target`` bad items.  ``drop`` counts records
    that are invalid or too late, ``late`` those flagged late, and ``freshness``
    stored counts whose current version came over ``max_delay_s`` after the minute.
    """
    records = aggregator_health(spark, base_dir)
    bad = F.create_map(F.lit("drop"), F.col("invalid") + F.col("rejected_late"), F.lit("late"), F.col("late_flagged"))
    served = records.select("ingest_minute", F.col("records").alias("total"), F.explode(bad).alias("objective", "bad"))
    delay = F.unix_micros("updated_at") - F.unix_micros("click_minute") - F.lit(MINUTE_US)
    stored = S.current_versions(store(spark, base_dir)).select(
        "click_minute", F.lit(1).alias("total"), F.lit("freshness").alias("objective"),
        (delay > F.lit(max_delay_s * SECOND_US)).cast("long").alias("bad"))
    hours = (served.union(stored).groupBy("objective", floor_ts("ingest_minute", HOUR_US).alias("hour"))
             .agg(F.sum("total").alias("total"), F.sum("bad").alias("bad")))
    day = Window.partitionBy("objective", utc_date("hour"))
    return hours.withColumn("budget_used", F.sum("bad").over(day.orderBy("hour"))
                            / (F.lit(1 - target) * F.sum("total").over(day)))


def upsert_minute_counts(spark: SparkSession, base_dir: str,
                         store_path: str | None = None) -> DataFrame:
    """Append the batch aggregator's counts to a store as the newest versions.

    The versions are numbered after the rows of the given store and of the
    one written to; they are appended to ``store_path`` (a new store is created when it is missing).
    Returns the appended rows.
    """
    counts = batch_click_aggregation(spark, base_dir)
    target = store_path or scratch_path(spark, "count-store")
    return S.publish_versions(spark, target, store(spark, base_dir), counts)


def encode_click_payloads(spark: SparkSession, base_dir: str,
                          output: str | None = None) -> DataFrame:
    """Archived clicks turned back into bare Avro payloads and published as files.

    Files are range-partitioned and sorted by arrival, Kafka-shaped
    (``partition``, ``topic``, ``key``, ``value``), ready to replay in order.
    """
    records = archive_records(spark, base_dir)
    complete = records.where(F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(False)) for c in CLICK_FIELDS], F.lit(True)))
    out = complete.select(*ARCHIVE_RECORD_KEY, encode_click(*CLICK_FIELDS).alias("payload"),
                          "ingest_ts")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    published = (out.repartitionByRange(n, *ARCHIVE_ORDER).sortWithinPartitions(*ARCHIVE_ORDER)
                 .select(*ARCHIVE_RECORD_KEY, "ingest_ts",
                         F.col("src_partition").alias("partition"),
                         F.lit(CLICK_TOPIC).alias("topic"),
                         F.lit(None).cast("binary").alias("key"),
                         F.col("payload").alias("value")))
    path = output_path(spark, "click-payloads", output)
    back = write_and_read(published, path)
    return back.select(*ARCHIVE_RECORD_KEY, F.col("value").alias("payload"))


# Jobs this module offers, by name.
JOBS = [
    "decode_click_payloads",
    "validate_clicks",
    "batch_click_aggregation",
    "aggregator_health",
    "slo_error_budget",
    "upsert_minute_counts",
    "encode_click_payloads",
]
