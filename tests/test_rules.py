"""Per-record rules on small hand-built clicks: dedup, time-to-live, lateness."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from clicktally.operators import counts as C
from clicktally.operators.dedup import first_arrivals, ttl_dedup
from clicktally.operators.lateness import split_late

# 2024-01-01T00:00:00Z in epoch milliseconds.
B = 1704067200000
ORDER = ["ingest_ts", "src_partition", "src_offset"]
# (seq, event_id, ad_id, click_ts offset, ingest offset): a mix of counted,
# duplicate, out-of-order, late and re-admitted clicks.
CASES = [
    (1, "e1", "ad-1", 0, 100),
    (2, "e2", "ad-2", 10000, 10100),
    (3, "e1", "ad-1", 0, 15000),
    (4, "e3", "ad-1", 59999, 60050),
    (5, "e4", "ad-2", 30000, 90000),
    (6, "e5", "ad-3", 60000, 90100),
    (7, "e6", "ad-2", 45000, 105001),
    (8, "e2", "ad-9", 70000, 105100),
    (10, "e7", "ad-3", 119999, 120000),
    (11, "e8", "ad-1", 61000, 120500),
    (12, "e1", "ad-1", 720000, 720100),
]


def _clicks(spark):
    rows = [(e, a, B + t, dt.datetime.fromtimestamp((B + i) / 1000, dt.timezone.utc), 0, s)
            for s, e, a, t, i in CASES]
    return spark.createDataFrame(
        rows, "event_id string, ad_id string, click_ts bigint, ingest_ts timestamp, "
              "src_partition int, src_offset bigint")


def _minute_counts(df):
    rows = C.minute_counts(df).collect()
    return {(r["ad_id"], (int(r["click_minute"].timestamp() * 1000) - B) // 60000): r["count"]
            for r in rows}


def test_first_arrival_dedup(spark):
    kept = first_arrivals(_clicks(spark), "event_id", ORDER)
    assert sorted(r["src_offset"] for r in kept.collect()) == [1, 2, 4, 5, 6, 7, 10, 11]


def test_ttl_dedup_readmits_expired_id(spark):
    kept = ttl_dedup(_clicks(spark), 600_000, "event_id", ORDER, "click_ts", "copy_rank")
    got = sorted((r["src_offset"], r["copy_rank"]) for r in kept.collect())
    assert got == [(1, 1), (2, 1), (4, 1), (5, 1), (6, 1), (7, 1), (10, 1), (11, 1), (12, 2)]


def test_window_closure_with_ttl(spark):
    kept = ttl_dedup(_clicks(spark), 600_000, "event_id", ORDER, "click_ts", "copy_rank")
    timed = split_late(kept.drop("copy_rank"), 0, ORDER)
    rejected = [r["src_offset"] for r in timed.where("not accepted").collect()]
    assert rejected == [7]
    assert _minute_counts(timed.where("accepted")) == {
        ("ad-1", 0): 2, ("ad-2", 0): 2, ("ad-3", 1): 2, ("ad-1", 1): 1, ("ad-1", 12): 1}
    # With late clicks accepted, ad-2 has three clicks in minute 0.
    assert _minute_counts(timed)[("ad-2", 0)] == 3


def test_grace_never_rejects_more(spark):
    kept = first_arrivals(_clicks(spark), "event_id", ORDER)
    rejected = []
    for grace in (0, 15_000, 60_000):
        timed = split_late(kept, grace, ORDER)
        rejected.append({r["src_offset"] for r in timed.where("not accepted").collect()})
    assert rejected[0] >= rejected[1] >= rejected[2]


def test_hot_id_split_over_rounds(spark):
    # One id holding most rows, re-admitted every eleven minutes of event time.
    rows = [("hot", "ad-1", B + k * 660_000 + (j % 3), dt.datetime.fromtimestamp(
        (B + k * 660_000 + j) / 1000, dt.timezone.utc), 0, k * 100 + j)
        for k in range(6) for j in range(40)]
    df = spark.createDataFrame(rows, "event_id string, ad_id string, click_ts bigint, "
                                     "ingest_ts timestamp, src_partition int, src_offset bigint")
    kept = ttl_dedup(df, 600_000, "event_id", ORDER, "click_ts", "copy_rank").collect()
    assert sorted((r["src_offset"], r["copy_rank"]) for r in kept) == [
        (k * 100, k + 1) for k in range(6)]


def test_sliding_and_rolling_agree_with_brute_force(spark):
    kept = first_arrivals(_clicks(spark), "event_id", ORDER)
    sliding = C.sliding_counts(kept, 300_000, 60_000).collect()
    clicks = [(r["ad_id"], r["click_ts"]) for r in kept.collect()]
    for r in sliding:
        s = int(r["window_start"].timestamp() * 1000)
        expect = sum(1 for a, t in clicks if a == r["ad_id"] and s <= t < s + 300_000)
        assert r["count"] == expect
    total = {(a, (t - B) // 60000) for a, t in clicks}
    assert sum(r["count"] for r in sliding) == 5 * len(clicks) and total
    rolling = C.rolling_minute_totals(C.minute_counts(kept), 10).collect()
    for r in rolling:
        m = int(r["click_minute"].timestamp() * 1000)
        expect = sum(1 for a, t in clicks if a == r["ad_id"] and m - 540_000 <= t - (t - B) % 60000 <= m)
        assert r["rolling_count"] == expect


def test_country_dimension_sums(spark):
    rows = [("e1", "ad-1", B, " us\t"), ("e2", "ad-1", B, "US"), ("e3", "ad-1", B, None),
            ("e4", "ad-1", B, ""), ("e5", "ad-1", B, "de")]
    df = spark.createDataFrame(rows, "event_id string, ad_id string, click_ts bigint, country string")
    out = {(r["country"], r["all_countries"]): r["count"]
           for r in C.minute_counts_by_country(df).collect()}
    assert out == {("US", False): 2, (None, False): 2, ("DE", False): 1, (None, True): 5}
    only_us = C.attribute_filter(df, country="us ").count()
    assert only_us == 2
    assert df.where(F.col("country").isNull()).count() == 1


def test_counts_by_two_dimensions_sum_to_totals(spark, small_dir):
    from clicktally.plans.archive_jobs import deduplicated_clicks, minute_counts
    clicks = deduplicated_clicks(spark, small_dir, ["ad_id", "click_ts", "country", "user_id"])
    by = C.minute_counts_by(clicks, ["country", "user_id"])
    parts = (by.where(~F.col("all_dims")).groupBy("ad_id", "click_minute")
             .agg(F.sum("count").alias("count")))
    totals = by.where("all_dims").select("ad_id", "click_minute", "count")
    assert parts.exceptAll(totals).count() == 0 and totals.exceptAll(parts).count() == 0
    assert totals.exceptAll(minute_counts(spark, small_dir)).count() == 0


def test_bloom_dedup_keeps_only_first_of_hot_id(spark):
    from clicktally.operators.approx import bloom_dedup
    # One id repeated across many input partitions, plus unique ids.
    rows = [("hot", "ad-1", B, dt.datetime.fromtimestamp((B + j) / 1000, dt.timezone.utc), 0, j)
            for j in range(400)]
    rows += [(f"u{j}", "ad-2", B, dt.datetime.fromtimestamp((B + j) / 1000, dt.timezone.utc), 1, j)
             for j in range(200)]
    df = spark.createDataFrame(rows, "event_id string, ad_id string, click_ts bigint, "
                                     "ingest_ts timestamp, src_partition int, src_offset bigint")
    kept = bloom_dedup(df.repartition(8), 1000, ORDER, 0.001).collect()
    hot = [r for r in kept if r["event_id"] == "hot"]
    assert [(r["src_partition"], r["src_offset"]) for r in hot] == [(0, 0)]
    assert len(kept) >= 1 + 0.99 * 200
