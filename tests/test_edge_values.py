"""Extreme click times, strict feeds, client times, and repeated store writes."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clicktally.functions.avro import decode_datum, encode_click
from clicktally.functions.timecols import parse_iso_instant
from clicktally.operators.lateness import flag_late
from clicktally.schemas import CLICK_FIELDS
from clicktally.sources import feeds, wire
from clicktally.streaming import jobs as stream_jobs
from clicktally.streaming import pipelines as P
from clicktally.streaming.sources import folder_stream

TIMES = [-2 ** 63, 2 ** 63 - 1, -2 ** 62 - 1, 2 ** 62, 1_767_225_600_000_000_000, 1_767_225_600_000_000, 0, -1]


def test_any_click_time_passes_every_step(spark):
    rows = [(f"e{i}", "ad", t, "u", "ip", "DE", 0, i) for i, t in enumerate(TIMES)]
    clicks = spark.createDataFrame(rows, "event_id string, ad_id string, click_ts long, user_id string, ip string, "
                                         "country string, kafka_partition int, kafka_offset long")
    records = clicks.select("kafka_partition", "kafka_offset", F.lit("click-events").alias("topic"),
                            F.lit(dt.datetime(2026, 3, 3)).alias("broker_ts"), F.lit(None).cast("binary").alias("msg_key"),
                            encode_click(*CLICK_FIELDS).alias("payload"))
    assert [decode_datum(bytes(r.payload))[2] for r in records.orderBy("kafka_offset").collect()] == TIMES
    valid = {r.click_ts: r.reason for r in wire.validate_clicks(records).collect()}
    late = 1_772_496_000_000 + 300_000
    assert valid == {t: "future_time" if t > late else "valid" for t in TIMES}
    assert wire.decode_clicks(records).count() == len(TIMES)
    lags = {r.click_ts: r.lag_ms for r in flag_late(wire.validate_clicks(records)).select("click_ts", "lag_ms").collect()}
    assert lags[-2 ** 63] == 2 ** 63 - 1 and lags[0] == 1_772_496_000_000
    for run, table, schema in ((P.archive_stream, "archive", stream_jobs._ARCHIVED),
                               (P.aggregate_stream, "kept", P.KEPT.format("kafka_partition", "kafka_offset"))):
        work = tempfile.mkdtemp(prefix="extreme-")
        records.coalesce(1).write.parquet(work + "/landing/f")
        run(folder_stream(spark, work + "/landing/*", records.schema), work, work + "/ck")
        found = {r.click_ts for r in stream_jobs.batches(spark, f"{work}/{table}", schema).select("click_ts").collect()}
        assert found == {t for t in TIMES if table == "archive" or t <= late}


def test_feeds_take_one_object_with_a_utc_minute(spark):
    good = '{"adId":"a","clickMinute":"2026-03-03T00:05:00Z","count":3}'
    texts = {good: True, f" {good} ": True, good + " x": False, good + "] x": False, good + "} x": False,
             good + "," + good: False, good.replace("Z", ""): False, good.replace("Z", "+00:00"): False, good[:-1]: False}
    rows = [(0, i, None, t.encode()) for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, msg_key binary, payload binary").withColumn(
        "broker_ts", F.lit(None).cast("timestamp"))
    got = {r.kafka_offset: r.parsed for r in feeds.decode_count_feed(feed).collect()}
    assert got == dict(enumerate(texts.values()))


def test_client_times(spark):
    noon = dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc).timestamp()
    texts = {"2026-03-03T12:00": noon, "2026-03-03 15:00:00+0300": noon, "2026-03-03T15:00:00+03": noon,
             "2026-03-03T08:30:00-03:30": noon, "2026-03-03T12:00:00.1234567891Z": noon + 0.123456,
             "2026-03-03T12:00:00.5": noon + 0.5, "2026-03-03T12:00:00.": None, "2026-03-03T12:00:00+3": None, "now": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_iso_instant("t").alias("at"))
    got = {r.t: r.us for r in df.select("t", F.unix_micros("at").alias("us")).collect()}
    assert got == {t: None if s is None else round(s * 1e6) for t, s in texts.items()}
