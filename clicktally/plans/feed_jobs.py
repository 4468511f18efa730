"""Jobs over the two JSON feeds: the count changelog and the leaderboards.

Readers skip tombstones and set malformed records apart; writers build the
records the aggregator publishes.  Consistency checks compare the feeds with
the versioned store over the feeds' hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ranking as R
from ..operators import store as S
from ..operators.ordered import arrival_blocks, global_row_number
from ..schemas import TOP_N
from ..session import reliable
from ..sources import feeds as Feeds
from ..sources.tables import count_feed, store, top_feed
from .archive_jobs import encode_count_feed_rows, top_ads_per_minute
from .outputs import output_path, write_and_read

UTC = dt.timezone.utc
FEED_START = dt.datetime(2026, 3, 3, 0, 0, tzinfo=UTC)
FEED_END = dt.datetime(2026, 3, 3, 6, 0, tzinfo=UTC)


def decode_count_feed(spark: SparkSession, base_dir: str,
                      quarantine: str | None = None) -> DataFrame:
    """Count changelog records as typed rows; malformed ones also go to a quarantine."""
    decoded = Feeds.decode_count_feed(count_feed(spark, base_dir))
    path = output_path(spark, "count-feed-decoded", quarantine)
    return write_and_read(decoded, path, ["parsed"], decoded.columns)


def decode_top_feed(spark: SparkSession, base_dir: str,
                    quarantine: str | None = None) -> DataFrame:
    """Leaderboard records as entry rows; malformed ones also go to a quarantine.

    Written partitioned by ``parsed``: ``parsed=false`` is the quarantine.
    """
    decoded = Feeds.decode_top_feed(top_feed(spark, base_dir))
    path = output_path(spark, "top-feed-decoded", quarantine)
    return write_and_read(decoded, path, ["parsed"], decoded.columns)


def latest_feed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds.latest_feed_counts(Feeds.decode_count_feed(count_feed(spark, base_dir)))


def latest_feed_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds.latest_feed_leaderboards(Feeds.parse_top_feed(top_feed(spark, base_dir)))


def encode_count_feed(spark: SparkSession, base_dir: str,
                      output: str | None = None) -> DataFrame:
    """The changelog the aggregator publishes: one JSON record per revised total.

    Published as Kafka-shaped files (``seq``, ``key`` = ad id, ``value`` =
    JSON), range-partitioned and sorted by ``seq``; returned read back.
    """
    records = Feeds.count_feed_records(encode_count_feed_rows(spark, base_dir))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    published = (records.select("seq", "msg_key", "payload")
                 .repartitionByRange(n, "seq").sortWithinPartitions("seq")
                 .select("seq", F.col("msg_key").alias("key"), F.col("payload").alias("value")))
    path = output_path(spark, "count-feed", output)
    back = write_and_read(published, path)
    return back.select("seq", F.col("key").alias("msg_key"), F.col("value").alias("payload"))


def encode_top_feed(spark: SparkSession, base_dir: str,
                    output: str | None = None) -> DataFrame:
    """Each minute's final top-10 leaderboard, published as one JSON record keyed by the ISO minute."""
    records = Feeds.top_feed_records(top_ads_per_minute(spark, base_dir))
    published = records.select("click_minute", F.col("msg_key").alias("key"),
                               F.col("payload").alias("value"))
    path = output_path(spark, "top-feed", output)
    back = write_and_read(published, path)
    return back.select("click_minute", F.col("key").alias("msg_key"), F.col("value").alias("payload"))


def _feed_hours(df: DataFrame, start, end) -> DataFrame:
    return df.where((F.col("click_minute") >= F.lit(start)) & (F.col("click_minute") < F.lit(end)))


def feed_store_consistency(spark: SparkSession, base_dir: str, start: dt.datetime = FEED_START,
                           end: dt.datetime = FEED_END) -> DataFrame:
    """Keys where the newest feed total and the current stored count disagree."""
    feed = _feed_hours(latest_feed_counts(spark, base_dir), start, end)
    stored = _feed_hours(S.latest_counts(store(spark, base_dir)), start, end)
    return S.compare_counts(feed, stored, "feed_count", "store_count", fill_zero=False)


def leaderboard_feed_check(spark: SparkSession, base_dir: str, n: int = 10,
                           start: dt.datetime = FEED_START, end: dt.datetime = FEED_END) -> DataFrame:
    """Minutes whose published leaderboard differs from the store's top ``n``.

    Lists are compared as sets of (ad_id, count) pairs; sizes count each
    list's own entries.  Lists hold at most ``n`` entries, so gathering a
    minute's differences is bounded.
    """
    feed = _feed_hours(latest_feed_leaderboards(spark, base_dir), start, end) \
        .select("click_minute", "ad_id", "count")
    stored = (R.top_n_per(_feed_hours(S.latest_counts(store(spark, base_dir)), start, end),
                          ["click_minute"], n)
              .select("click_minute", "ad_id", "count"))
    sizes = (feed.groupBy("click_minute").agg(F.count(F.lit(1)).cast("int").alias("feed_size"))
             .join(stored.groupBy("click_minute")
                   .agg(F.count(F.lit(1)).cast("int").alias("store_size")),
                   "click_minute", "full_outer"))
    pairs = (feed.distinct().withColumn("_f", F.lit(True))
             .join(stored.distinct().withColumn("_s", F.lit(True)),
                   ["click_minute", "ad_id", "count"], "full_outer"))
    only_f = F.col("_f").isNotNull() & F.col("_s").isNull()
    only_s = F.col("_s").isNotNull() & F.col("_f").isNull()
    differences = (pairs.groupBy("click_minute")
                   .agg(F.array_sort(F.collect_list(F.when(only_f, F.col("ad_id")))).alias("only_in_feed"),
                        F.array_sort(F.collect_list(F.when(only_s, F.col("ad_id")))).alias("only_in_store"))
                   .where((F.size("only_in_feed") > 0) | (F.size("only_in_store") > 0)))
    return differences.join(sizes, "click_minute", "left").select(
        "click_minute", F.coalesce("feed_size", F.lit(0)).alias("feed_size"),
        F.coalesce("store_size", F.lit(0)).alias("store_size"), "only_in_feed", "only_in_store")


def _changelog(spark: SparkSession, base_dir: str, feed_path: str | None) -> DataFrame:
    """The count changelog with the corrections published at ``feed_path``, decoded."""
    feed = count_feed(spark, base_dir)
    if feed_path and S.path_exists(spark, f"{feed_path}/count_feed"):
        feed = feed.unionByName(spark.read.schema(feed.schema).parquet(f"{feed_path}/count_feed"))
    return Feeds.decode_count_feed(feed)


def _with_stored(changelog: DataFrame, versions: DataFrame) -> DataFrame:
    """Every key of changelog and store: its greatest total, stored count and whether the store ``missed`` it."""
    sent = F.max(F.struct("count", (-F.unix_seconds("broker_ts")).alias("at")))
    totals = changelog.where("parsed").groupBy(*S.KEY).agg(sent.alias("_t"))
    current = S.current_versions(versions).select(
        *S.KEY, F.col("count").alias("stored_count"), F.unix_seconds("updated_at").alias("_written"))
    missed = F.col("_written").isNull() | ((F.col("stored_count") < F.col("_t.count"))
                                           & (F.col("_written") < -F.col("_t.at")))
    return totals.join(current, S.KEY, "full").select(
        *S.KEY, "stored_count", F.col("_t.count").alias("total"), F.coalesce(missed, F.lit(False)).alias("missed"))


def restore_store_from_feed(spark: SparkSession, base_dir: str, store_path: str | None = None,
                            feed_path: str | None = None) -> DataFrame:
    """Append the changelog's totals that the store missed; returns them with the counts before.

    The aggregator's totals only grow, so a key's greatest total holds.  It is
    restored if the store has no version of the key, or a lower count written
    before that total was first sent; later versions, such as backfills, stand.
    The rows go to ``store_path``, by default a new store, whose versions count too.
    Corrections that were published at ``feed_path`` belong to the changelog.
    """
    path = output_path(spark, "restored-store", store_path)
    versions = S.with_written(spark, store(spark, base_dir), path)
    restored = reliable(_with_stored(_changelog(spark, base_dir, feed_path), versions).where("missed")
                        .select(*S.KEY, "stored_count", F.col("total").alias("count")))
    S.publish_versions(spark, path, store(spark, base_dir), restored.select(*S.KEY, "count"))
    return restored


def publish_count_corrections(spark: SparkSession, base_dir: str, start: dt.datetime = FEED_START,
                              end: dt.datetime = FEED_END, feed_path: str | None = None,
                              store_path: str | None = None, n: int = TOP_N) -> DataFrame:
    """Send the changelog's consumers the totals of ``[start, end)`` that they hold wrongly.

    A key's right count is the store's, or the total that
    :func:`restore_store_from_feed` would restore.  Corrections are appended to
    ``count_feed`` under ``feed_path``, numbered after all records of the
    changelog, and the list of every minute they touch goes to ``top_feed``.
    Returns the corrections with the counts held before; running the job again
    on the same ``feed_path`` publishes nothing.
    """
    path = output_path(spark, "count-corrections", feed_path)
    changelog = _changelog(spark, base_dir, path)
    versions = store(spark, base_dir)
    if store_path:
        versions = S.with_written(spark, versions, store_path)
    right = _feed_hours(_with_stored(changelog, versions), start, end).select(
        *S.KEY, F.when(F.col("missed"), F.col("total")).otherwise(F.col("stored_count")).alias("count"))
    held = Feeds.latest_feed_counts(changelog).withColumnRenamed("count", "held_count")
    both = reliable(right.join(held, S.KEY, "left"))
    wrong = both.where(F.coalesce("held_count", F.lit(0)) != F.col("count")).select(*S.KEY, "held_count", "count")

    minutes = wrong.select("click_minute").distinct()
    ranked = R.top_n_per(both.where("count > 0").join(minutes, "click_minute", "left_semi"), ["click_minute"], n)
    # The changelog comes last, as it tells the next run what is done.
    Feeds.top_feed_records(minutes.join(ranked, "click_minute", "left")).select("msg_key", "payload").write.mode(
        "append").parquet(f"{path}/top_feed")
    last = changelog.agg(F.max("kafka_offset")).first()[0] or 0
    numbered = global_row_number(arrival_blocks(wrong, S.KEY), S.KEY, "_n")
    Feeds.count_feed_records(numbered).select(
        F.lit(0).alias("kafka_partition"), (F.lit(last) + F.col("_n")).alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"), "msg_key", "payload").write.mode("append").parquet(f"{path}/count_feed")
    return wrong


# Jobs this module offers, by name.
JOBS = [
    "publish_count_corrections",
    "restore_store_from_feed",
    "decode_count_feed",
    "decode_top_feed",
    "latest_feed_counts",
    "latest_feed_leaderboards",
    "encode_count_feed",
    "encode_top_feed",
    "feed_store_consistency",
    "leaderboard_feed_check",
]
