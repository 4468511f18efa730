"""Laws tying the feeds, leaderboards and trailing rankings together."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicktally.plans import archive_jobs, feed_jobs
from clicktally.sources import feeds as Feeds


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_count_feed_round_trip_ends_at_minute_counts(spark, small_dir):
    encoded = feed_jobs.encode_count_feed(spark, small_dir)
    feed = encoded.select(
        F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"), "msg_key", "payload")
    decoded = Feeds.decode_count_feed(feed)
    assert decoded.where(~F.col("parsed")).count() == 0
    assert decoded.where(F.col("key_ad_id") != F.col("ad_id")).count() == 0
    cols = ["ad_id", "click_minute", "count"]
    assert _set(Feeds.latest_feed_counts(decoded), cols) == \
        _set(archive_jobs.minute_counts(spark, small_dir), cols)
    assert encoded.select("seq").distinct().count() == encoded.count()


def test_top_feed_round_trip_is_the_ranking(spark, small_dir):
    encoded = feed_jobs.encode_top_feed(spark, small_dir)
    feed = encoded.select(
        F.lit(0).alias("kafka_partition"), F.lit(0).cast("bigint").alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"), "msg_key", "payload")
    boards = Feeds.latest_feed_leaderboards(Feeds.parse_top_feed(feed))
    cols = ["click_minute", "rank", "ad_id", "count"]
    assert _set(boards, cols) == _set(archive_jobs.top_ads_per_minute(spark, small_dir), cols)


def test_leaderboards_flatten_to_rank_rows(spark, small_dir):
    nested = archive_jobs.minute_leaderboards(spark, small_dir)
    flat = nested.select("click_minute", F.posexplode("top_ads").alias("p", "e")).select(
        "click_minute", (F.col("p") + 1).alias("rank"), "e.ad_id", "e.count",
        (F.col("e.click_minute") == F.col("click_minute")).alias("same"))
    assert flat.where(~F.col("same")).count() == 0
    cols = ["click_minute", "rank", "ad_id", "count"]
    assert _set(flat, cols) == _set(archive_jobs.top_ads_per_minute(spark, small_dir), cols)


def test_minute_counts_by_arrival_sums_per_ad(spark, small_dir):
    by_arrival = archive_jobs.minute_counts_by_arrival(spark, small_dir).groupBy("ad_id").agg(
        F.sum("count").alias("n"))
    by_event = archive_jobs.minute_counts(spark, small_dir).groupBy("ad_id").agg(F.sum("count").alias("n"))
    assert _set(by_arrival, ["ad_id", "n"]) == _set(by_event, ["ad_id", "n"])


def test_arrival_lag_quantiles_are_ordered(spark, small_dir):
    q = archive_jobs.arrival_lag_quantiles(spark, small_dir)
    bad = q.where(~((F.col("p50_ms") <= F.col("p90_ms")) & (F.col("p90_ms") <= F.col("p99_ms"))
                    & (F.col("p99_ms") <= F.col("max_ms"))))
    assert bad.count() == 0
    total = q.agg(F.sum("records")).first()[0]
    records = spark.read.parquet(f"{small_dir}/click_archive.parquet").select(
        "src_partition", "src_offset").distinct().count()
    assert total == records


def test_arrival_lag_quantile_ranks_within_one_percent(spark, small_dir):
    import bisect
    recs = spark.read.parquet(f"{small_dir}/click_archive.parquet").dropDuplicates(
        ["src_partition", "src_offset"])
    lags: dict = {}
    for r in recs.select("ingest_ts", "click_ts").collect():
        hour = r["ingest_ts"].replace(minute=0, second=0, microsecond=0)
        lags.setdefault(hour, []).append(int(r["ingest_ts"].timestamp() * 1000) // 1 - r["click_ts"])
    for r in archive_jobs.arrival_lag_quantiles(spark, small_dir).collect():
        values = sorted(lags[r["ingest_hour"]])
        n = len(values)
        for p, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = r[col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = p * n
            assert v in values
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
