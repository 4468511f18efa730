"""The click topic as read from the broker: decode and validate.

Records arrive as ``(kafka_partition, kafka_offset, topic, broker_ts,
msg_key, payload)``, from Kafka or from files of the same shape.  Every
record gets a validation reason; only ``valid`` ones reach deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.avro import decode_click, decode_click_columns
from ..functions.text import is_blank
from ..functions.timecols import ms_to_ts
from ..operators.lateness import lag_ms
from ..schemas import CLICK_FIELDS, CLICK_TOPIC, MAX_AHEAD_MS

def with_decoded(records: DataFrame, method: str = "arrow") -> DataFrame:
    """Add the decode result and the six click fields (null when not decoded).

    ``method="arrow"`` (the default) decodes whole Arrow batches in Python;
    ``"sql"`` uses JVM expressions only, for clusters without Python
    workers.  Both give the same rows; on the test tables the Arrow path
    measured about twice as fast, as the SQL walk runs interpreted lambdas.
    """
    present = F.col("payload").isNotNull() & (F.length("payload") > 0)
    if method == "sql":
        staged = decode_click_columns(
            records.withColumn("_payload", F.when(present, F.col("payload"))), "_payload")
        return staged.drop("_payload").select(*records.columns, "decoded", *CLICK_FIELDS)
    if method != "arrow":
        raise ValueError("method must be 'arrow' or 'sql'")
    dec = decode_click(F.when(present, F.col("payload")))
    staged = records.withColumn("_d", dec)
    return staged.select(
        *records.columns,
        F.when(present, F.col("_d.decoded")).alias("decoded"),
        *[F.col(f"_d.{c}").alias(c) for c in CLICK_FIELDS])


def decode_clicks(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Decode non-empty payloads into typed clicks with event time.

    ``on_error="fail"`` (the default) stops the job at the first payload
    that does not decode; ``"mark"`` keeps it with ``decoded`` false.
    Null and empty payloads are skipped.
    """
    present = records.where(F.col("payload").isNotNull() & (F.length("payload") > 0))
    out = with_decoded(present)
    if on_error == "fail":
        out = out.withColumn("decoded", F.when(
            F.col("decoded"), F.lit(True)).otherwise(F.raise_error(F.concat(
                F.lit("undecodable click payload at partition "),
                F.col("kafka_partition").cast("string"), F.lit(" offset "),
                F.col("kafka_offset").cast("string")))).cast("boolean"))
    elif on_error != "mark":
        raise ValueError("on_error must be 'fail' or 'mark'")
    return out.select(
        "kafka_partition", "kafka_offset", "decoded", *CLICK_FIELDS,
        ms_to_ts("click_ts").alias("click_time"), F.col("broker_ts").alias("ingest_ts"))


def archived_clicks(records: DataFrame) -> DataFrame:
    """Every decodable record of the click topic in the shape of the raw store."""
    present = records.where((F.col("topic") == CLICK_TOPIC) & (F.length("payload") > 0))
    return with_decoded(present).where("decoded").select(
        *CLICK_FIELDS, F.col("broker_ts").alias("ingest_ts"), F.col("kafka_partition").alias("src_partition"),
        F.col("kafka_offset").alias("src_offset"))


def click_reason(max_ahead_ms: int = MAX_AHEAD_MS, arrival: str = "broker_ts") -> F.Column:
    """The first failed rule of a decoded click, else ``valid``."""
    return (F.when(is_blank("event_id") | is_blank("ad_id"), "blank_id")
            .when(lag_ms(arrival) < F.lit(-max_ahead_ms), "future_time")
            .otherwise("valid"))


def validation_reason(topic: str = CLICK_TOPIC, max_ahead_ms: int = MAX_AHEAD_MS) -> F.Column:
    """The first failed rule of a decoded record, else ``valid``."""
    return (F.when(F.col("topic") != F.lit(topic), "wrong_topic")
            .when(F.col("payload").isNull(), "null_payload")
            .when(F.length("payload") == 0, "empty_payload")
            .when(~F.coalesce(F.col("decoded"), F.lit(False)), "undecodable")
            .otherwise(click_reason(max_ahead_ms)))


def validate_decoded(clicks: DataFrame) -> DataFrame:
    """Clicks that are decoded already, validated like those of :func:`validate_clicks`."""
    return clicks.select("kafka_partition", "kafka_offset", click_reason().alias("reason"),
                         F.col("broker_ts").alias("ingest_ts"), *CLICK_FIELDS)


def validate_clicks(records: DataFrame, topic: str = CLICK_TOPIC,
                    max_ahead_ms: int = MAX_AHEAD_MS) -> DataFrame:
    """One row per record with its reason, arrival time and decoded fields."""
    dec = with_decoded(records)
    return dec.select(
        "kafka_partition", "kafka_offset",
        validation_reason(topic, max_ahead_ms).alias("reason"),
        F.col("broker_ts").alias("ingest_ts"), *CLICK_FIELDS)


def valid_clicks(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason") == "valid").drop("reason")


def quarantine(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason") != "valid")
