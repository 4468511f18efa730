"""Avro and JSON codecs: fixed bytes, round trips and malformed input."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktally.functions.avro import decode_data, decode_datum, encode_click
from clicktally.schemas import CLICK_FIELDS, CLICK_SCHEMA
from clicktally.sources import feeds as Feeds
from clicktally.sources import wire as Wire

# 2024-01-01T00:00:00Z in epoch milliseconds.
B = 1704067200000
KNOWN_HEX = "0465310861642d3180d08fa598630c757365722d311031302e302e302e31045553"


def test_encode_matches_known_bytes(spark):
    df = spark.createDataFrame([("e1", "ad-1", B, "user-1", "10.0.0.1", "US")], CLICK_SCHEMA)
    out = df.select(F.hex(encode_click(*CLICK_FIELDS)).alias("h")).first()["h"]
    assert out.lower() == KNOWN_HEX


def test_round_trip_with_odd_values(spark):
    # Made-up clicks: non-ASCII text, negative and large times, empty strings.
    rows = [("é-ß-中", "ad-2", -5, "", "::1", "de "),
            ("x" * 300, "ad-10", 9_000_000_000_000, "u", "1.2.3.4", ""),
            ("e3", "ad-3", 0, "user", "ip", "ZZ")]
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    enc = df.select(encode_click(*CLICK_FIELDS).alias("payload"))
    back = [decode_datum(bytes(r["payload"])) for r in enc.collect()]
    assert [tuple(b) for b in back] == rows


def test_decode_rejects_bad_payloads():
    good = bytes.fromhex(KNOWN_HEX)
    assert decode_datum(good)[0] == "e1"
    assert decode_datum(good + b"\x00trailing") == decode_datum(good)
    assert decode_datum(good[:-3]) is None            # ends early
    assert decode_datum(b"\x01") is None              # negative length
    assert decode_datum(b"\x02\xff" + good[2:]) is None  # invalid UTF-8
    assert decode_datum(b'{"event_id": "e1"}') is None


def test_batches_decode_as_single_payloads_do():
    good = bytes.fromhex(KNOWN_HEX)
    # Made-up payloads: every cut of a good one, and every byte of it damaged in turn.
    damaged = [good[:i] + bytes([b]) + good[i + 1:] for i in range(len(good)) for b in (0, 1, 127, 128, 255)]
    payloads = [None, b"", good + b"\x00trailing", b"\xff" * 12, *(good[:i] for i in range(len(good))), *damaged]
    payloads.append("\x04é".encode() + good[3:])
    for array in (pa.array(payloads, pa.binary()), pa.array([good, *payloads], pa.binary()).slice(1)):
        rows = [decode_datum(p) for p in payloads]
        assert [r["decoded"] for r in decode_data(array).to_pylist()] == [r is not None for r in rows]
        assert [[r[c] for c in CLICK_FIELDS] for r in decode_data(array).to_pylist()] == [r or [None] * 6 for r in rows]


def _wire(spark, payloads, topic="click-events"):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, topic, ts, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, topic string, broker_ts timestamp, "
              "msg_key binary, payload binary")


def test_validation_reasons(spark):
    good = bytes.fromhex(KNOWN_HEX)
    blank = bytes.fromhex("0420200861642d31" + KNOWN_HEX[16:])      # event_id "  "
    future = bytes.fromhex(KNOWN_HEX.replace("80d08fa59863", "80f0b5ab9863"))
    payloads = [good, None, b"", good[:5], blank, future]
    out = Wire.validate_clicks(_wire(spark, payloads)).orderBy("kafka_offset").collect()
    assert [r["reason"] for r in out] == [
        "valid", "null_payload", "empty_payload", "undecodable", "blank_id", "future_time"]
    wrong = Wire.validate_clicks(_wire(spark, [good], "click-events-retry")).first()
    assert wrong["reason"] == "wrong_topic"


def test_decode_fails_by_default(spark):
    bad = _wire(spark, [bytes.fromhex(KNOWN_HEX)[:4]])
    with pytest.raises(Exception):
        Wire.decode_clicks(bad).collect()
    marked = Wire.decode_clicks(bad, on_error="mark").first()
    assert marked["decoded"] is False and marked["event_id"] is None


def _feed(spark, payloads):
    import datetime as dt
    ts = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    rows = [(0, i, ts, b"ad-1", None if p is None else p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, broker_ts timestamp, msg_key binary, payload binary")


def test_count_feed_decoding_and_latest(spark):
    payloads = [
        '{"adId":"ad-1","clickMinute":"2026-03-03T00:05:00Z","count":3}',
        '{"adId":"ad-1","clickMinute":"2026-03-03T00:05:00Z","count":5}',
        '{"adId":"ad-1","clickMinute":"2026-03-03T00:05:00Z","count":4}',   # resent lower total, newest
        None,                                                               # tombstone
        '{"adId":"ad-1","clickMinute":"2026-03-03T00:05:00Z","count":9.5}',  # not an integer
        '{"adId":7,"clickMinute":"2026-03-03T00:05:00Z","count":9}',         # id not text
        '{"adId":"ad-1","clickMin',                                          # truncated
    ]
    decoded = Feeds.decode_count_feed(_feed(spark, payloads))
    flags = [r["parsed"] for r in decoded.orderBy("kafka_offset").collect()]
    assert flags == [True, True, True, False, False, False]
    latest = Feeds.latest_feed_counts(decoded).collect()
    assert [(r["ad_id"], r["count"]) for r in latest] == [("ad-1", 4)]


def test_top_feed_entries_and_malformed(spark):
    payloads = [
        '{"clickMinute":"2026-03-03T00:05:00Z","topAds":[{"adId":"b","clickMinute":"2026-03-03T00:05:00Z","count":5},'
        '{"adId":"a","clickMinute":"2026-03-03T00:05:00Z","count":5}]}',
        '{"clickMinute":"2026-03-03T00:06:00Z","topAds":[]}',
        '{"clickMinute":"2026-03-03T00:07:00Z","topAds":[{"adId":"a"',
    ]
    rows = Feeds.decode_top_feed(_feed(spark, payloads)).orderBy("kafka_offset", "position").collect()
    assert [(r["kafka_offset"], r["position"], r["ad_id"], r["parsed"]) for r in rows] == [
        (0, 1, "b", True), (0, 2, "a", True), (2, 0, None, False)]


def test_feed_writers_round_trip(spark):
    import datetime as dt
    import json
    m = dt.datetime(2026, 3, 3, 0, 5, tzinfo=dt.timezone.utc)
    ranked = spark.createDataFrame([(m, 1, "ad-10", 7), (m, 2, "ad-2", 7)],
                                   "click_minute timestamp, rank int, ad_id string, count bigint")
    rec = Feeds.top_feed_records(ranked).first()
    assert bytes(rec["msg_key"]).decode() == "2026-03-03T00:05:00Z"
    body = json.loads(bytes(rec["payload"]).decode())
    assert body["clickMinute"] == "2026-03-03T00:05:00Z"
    assert [e["adId"] for e in body["topAds"]] == ["ad-10", "ad-2"]
    counts = Feeds.count_feed_records(ranked.select("ad_id", "click_minute", "count")).collect()
    assert json.loads(bytes(counts[0]["payload"]).decode()) == {
        "adId": "ad-10", "clickMinute": "2026-03-03T00:05:00Z", "count": 7}


def test_sql_and_arrow_decoders_agree(spark, small_dir):
    import os
    wire = spark.read.parquet(os.path.join(small_dir, "click_wire.parquet"))
    cols = ["kafka_partition", "kafka_offset", "decoded", *CLICK_FIELDS]
    arrow = Wire.with_decoded(wire, "arrow").select(cols)
    sql = Wire.with_decoded(wire, "sql").select(cols)
    assert arrow.exceptAll(sql).count() == 0 and sql.exceptAll(arrow).count() == 0


def test_newest_empty_leaderboard_replaces_older_list(spark):
    payloads = [
        '{"clickMinute":"2026-03-03T00:05:00Z","topAds":[{"adId":"a","clickMinute":"2026-03-03T00:05:00Z","count":5}]}',
        '{"clickMinute":"2026-03-03T00:05:00Z","topAds":[]}',
        '{"clickMinute":"2026-03-03T00:06:00Z","topAds":[{"adId":"b","clickMinute":"2026-03-03T00:06:00Z","count":2}]}',
        '{"clickMinute":"2026-03-03T00:06:00Z","topAds":[{"adId":"c"',   # truncated, never wins
    ]
    boards = Feeds.latest_feed_leaderboards(Feeds.parse_top_feed(_feed(spark, payloads))).collect()
    assert [(r["rank"], r["ad_id"], r["count"]) for r in boards] == [(1, "b", 2)]
