"""Jobs over the raw click store (``click_archive``).

Every function takes ``(spark, base_dir)`` plus keyword settings and returns
a lazy DataFrame.  The store may hold rows written twice (equal in every
column, so equal in ``(src_partition, src_offset)``) and redelivered clicks
(the same ``event_id`` in several records).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import norm_country
from ..functions.timecols import (HOUR_US, MINUTE_MS, SECOND_US, floor_ts,
                                  minute_of_ms, minute_of_ts, utc_date, utc_date_of_ms)
from ..operators import counts as C
from ..operators import ranking as R
from ..operators.dedup import first_arrivals, ttl_dedup
from ..operators.gaps import offset_gaps
from ..operators.lateness import flag_late, lag_ms, not_too_far_ahead, split_late
from ..operators.ordered import arrival_blocks, global_row_number, running_count_by_key, \
    running_total_by_time, BLOCK
from ..schemas import ARCHIVE_ORDER, DEDUP_TTL_MS, LATE_AFTER_MS, TOP_N
from ..sources.tables import archive_records, click_archive
from .outputs import output_path, write_and_read

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 3, 2, 12, 0, tzinfo=UTC)


def deduplicated_clicks(spark: SparkSession, base_dir: str,
                        cols: list[str] | None = None) -> DataFrame:
    """Each event id's first arrival (exact text) with its columns.

    Copies of one record are equal in every column and share the arrival
    key, so the ``min_by`` also collapses rows written twice.  ``cols``
    limits the carried columns (the id and arrival key are always kept), so
    the scan reads only what the job needs.
    """
    src = click_archive(spark, base_dir)
    if cols is not None:
        src = src.select(*dict.fromkeys(["event_id", *ARCHIVE_ORDER, *cols]))
    return first_arrivals(src, "event_id", ARCHIVE_ORDER)


def dedup_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return deduplicated_clicks(spark, base_dir).select(
        "event_id", "ad_id", "click_ts", "user_id", "ip", "country",
        "ingest_ts", "src_partition", "src_offset")


def minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated clicks per ad per event-time minute, late clicks included."""
    clicks = deduplicated_clicks(spark, base_dir, ["ad_id", "click_ts"]).select("ad_id", "click_ts")
    return C.minute_counts(clicks)


def top_ads_per_minute(spark: SparkSession, base_dir: str, n: int = TOP_N) -> DataFrame:
    return R.top_ads_per_minute(minute_counts(spark, base_dir), n)


def minute_leaderboards(spark: SparkSession, base_dir: str, n: int = TOP_N) -> DataFrame:
    return R.minute_leaderboards(minute_counts(spark, base_dir), n)


def minute_counts_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = deduplicated_clicks(spark, base_dir, ["ad_id", "click_ts", "country"]).select(
        "ad_id", "click_ts", "country")
    return C.minute_counts_by_country(clicks)


def filtered_counts(spark: SparkSession, base_dir: str, country: str | None = "US",
                    user_id: str | None = None, ip: str | None = None) -> DataFrame:
    """Minute counts of deduplicated clicks matching attribute filters.

    Dedup runs first, so the kept copy's attributes decide.
    """
    clicks = deduplicated_clicks(spark, base_dir, ["ad_id", "click_ts", "country", "user_id", "ip"])
    return C.minute_counts(C.attribute_filter(clicks, country, user_id, ip))


def minute_counts_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = deduplicated_clicks(spark, base_dir, ["ad_id"]).select("ad_id", "ingest_ts")
    return C.minute_counts_by_arrival(clicks)


def sliding_counts(spark: SparkSession, base_dir: str, length_ms: int = 5 * MINUTE_MS,
                   slide_ms: int = MINUTE_MS) -> DataFrame:
    clicks = deduplicated_clicks(spark, base_dir, ["ad_id", "click_ts"]).select("ad_id", "click_ts")
    return C.sliding_counts(clicks, length_ms, slide_ms)


def rolling_minute_totals(spark: SparkSession, base_dir: str, minutes: int = 10) -> DataFrame:
    return C.rolling_minute_totals(minute_counts(spark, base_dir), minutes)


def top_table_by_country(spark: SparkSession, base_dir: str, n: int = TOP_N,
                         output: str | None = None) -> DataFrame:
    """Top ``n`` ads per minute and normalised country, as rank rows.

    The table is written as Parquet partitioned by the minute's UTC date and
    a hash of the country, as a country may be any text, and returned read
    back from there.
    """
    per_country = (minute_counts_by_country(spark, base_dir)
                   .where(~F.col("all_countries") & F.col("country").isNotNull()))
    ranked = R.top_table(per_country, n, ["country"])
    click_date = utc_date("click_minute")
    path = output_path(spark, "top-table", output)
    folders = ["click_date", "country_key"]
    placed = ranked.withColumns({"click_date": click_date, "country_key": F.md5("country")})
    return write_and_read(placed.repartition(*folders), path, folders,
                          ["click_minute", "country", "rank", "ad_id", "count"])


def dedup_clicks_ttl(spark: SparkSession, base_dir: str, ttl_ms: int = DEDUP_TTL_MS) -> DataFrame:
    records = archive_records(spark, base_dir).select(
        "event_id", "ad_id", "click_ts", *ARCHIVE_ORDER)
    kept = ttl_dedup(records, ttl_ms, "event_id", ARCHIVE_ORDER, "click_ts", "copy_rank")
    return kept.select("src_partition", "src_offset", "event_id", "ad_id", "click_ts",
                       F.col("copy_rank").cast("int"))


def minute_counts_ttl(spark: SparkSession, base_dir: str, ttl_ms: int = DEDUP_TTL_MS) -> DataFrame:
    return C.minute_counts(dedup_clicks_ttl(spark, base_dir, ttl_ms))


def _timed_clicks(spark: SparkSession, base_dir: str, keep_blocks: bool = False) -> DataFrame:
    """Deduplicated clicks without far-ahead clocks, with their stream time."""
    clicks = not_too_far_ahead(deduplicated_clicks(spark, base_dir, ["ad_id", "click_ts"]).select(
        "event_id", "ad_id", "click_ts", *ARCHIVE_ORDER))
    return split_late(clicks, 0, ARCHIVE_ORDER, keep_blocks)


def split_late_with_grace(spark: SparkSession, base_dir: str, grace_ms: int = 15_000,
                          output: str | None = None) -> DataFrame:
    """Accepted and rejected clicks when a minute stays open ``grace_ms`` after its end.

    Writes one table partitioned by ``accepted``, so accepted and rejected
    clicks land in separate folders (``accepted=true`` and
    ``accepted=false``), and returns it.
    """
    from ..operators.lateness import accept_rule
    timed = _timed_clicks(spark, base_dir).withColumn("accepted", accept_rule(F.lit(grace_ms)))
    cols = ["src_partition", "src_offset", "event_id", "ad_id", "click_ts", "stream_time",
            "grace_ms", "accepted"]
    out = timed.withColumn("grace_ms", F.lit(grace_ms).cast("bigint")).select(*cols)
    path = output_path(spark, "late-split", output)
    back = write_and_read(out, path, ["accepted"], cols)
    return back.withColumn("grace_ms", F.col("grace_ms").cast("bigint"))


def split_late_clicks(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Accepted and rejected clicks with no grace period, written apart (see above)."""
    return split_late_with_grace(spark, base_dir, 0, output).drop("grace_ms")


def late_click_impact(spark: SparkSession, base_dir: str,
                      graces_ms: tuple[int, int, int] = (0, 15_000, 60_000)) -> DataFrame:
    """Per event-time minute, the clicks each grace period would accept."""
    from ..operators.lateness import accept_rule
    timed = _timed_clicks(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("kept")]
    for g, name in zip(graces_ms, ("accepted_0s", "accepted_15s", "accepted_60s")):
        aggs.append(F.count_if(accept_rule(F.lit(g))).alias(name))
    return timed.groupBy(minute_of_ms("click_ts").alias("click_minute")).agg(*aggs)


def count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revised absolute total of an (ad, minute) after every accepted click."""
    # The accepted clicks keep the arrival blocks that stream time used.
    accepted = (_timed_clicks(spark, base_dir, keep_blocks=True).where("accepted")
                .select("ad_id", "click_ts", *ARCHIVE_ORDER, BLOCK)
                .withColumn("click_minute", minute_of_ms("click_ts")))
    counted = running_count_by_key(accepted, ["ad_id", "click_minute"], ARCHIVE_ORDER, "count")
    return counted.select("src_partition", "src_offset", "ad_id", "click_minute", "count")


def flag_late_clicks(spark: SparkSession, base_dir: str,
                     late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    records = archive_records(spark, base_dir).select(
        "src_partition", "src_offset", "event_id", "click_ts", "ingest_ts")
    return flag_late(records, late_after_ms).select(
        "src_partition", "src_offset", "event_id", "lag_ms", "is_late")


def duplicate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and removed duplicates per arrival minute.

    Every record that is not its id's first arrival is a duplicate, so per
    minute: duplicates = records - first arrivals.  Both sides are plain
    aggregations; no join on the (possibly hot) event id is needed.
    """
    records = archive_records(spark, base_dir).select("event_id", *ARCHIVE_ORDER)
    minute = minute_of_ts("ingest_ts").alias("ingest_minute")
    per_minute = records.groupBy(minute).agg(F.count(F.lit(1)).alias("records"))
    firsts = (first_arrivals(records, "event_id", ARCHIVE_ORDER)
              .groupBy(minute).agg(F.count(F.lit(1)).alias("_firsts")))
    return (per_minute.join(firsts, "ingest_minute", "left")
            .select("ingest_minute", "records",
                    (F.col("records") - F.coalesce("_firsts", F.lit(0))).alias("duplicates"))
            .withColumn("duplicate_rate", F.col("duplicates") / F.col("records")))


def late_counts(spark: SparkSession, base_dir: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    records = archive_records(spark, base_dir).select("click_ts", "ingest_ts")
    flagged = flag_late(records, late_after_ms)
    return (flagged.groupBy(minute_of_ts("ingest_ts").alias("ingest_minute"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_late").alias("late"))
            .withColumn("late_rate", F.col("late") / F.col("records")))


def ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag of each arrival minute's last record, and the largest lag."""
    records = archive_records(spark, base_dir).select("click_ts", *ARCHIVE_ORDER)
    lag = lag_ms()
    return (records.groupBy(minute_of_ts("ingest_ts").alias("ingest_minute"))
            .agg(F.max_by(lag, F.struct(*ARCHIVE_ORDER)).alias("last_lag_ms"),
                 F.max(lag).alias("max_lag_ms")))


def ingest_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per arrival second, with a running total over seconds."""
    records = archive_records(spark, base_dir).select("ingest_ts")
    per_second = (records.groupBy(floor_ts("ingest_ts", SECOND_US).alias("ingest_second"))
                  .agg(F.count(F.lit(1)).alias("records")))
    return running_total_by_time(per_second, "ingest_second", "records", "running_total",
                                 HOUR_US).select("ingest_second", "records", "running_total")


def arrival_lag_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate lag percentiles per arrival hour (rank error about 1/accuracy)."""
    records = archive_records(spark, base_dir).select("click_ts", "ingest_ts")
    lag = lag_ms()
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (records.groupBy(floor_ts("ingest_ts", HOUR_US).alias("ingest_hour"))
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max(lag).alias("max_ms"))
            .select("ingest_hour", "records", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"), "max_ms"))


def conflicting_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids whose copies disagree on ad or event time."""
    records = archive_records(spark, base_dir).select("event_id", "ad_id", "click_ts",
                                                      *ARCHIVE_ORDER)
    per_id = (records.groupBy("event_id")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_distinct("ad_id").alias("ad_ids"),
                   F.min("click_ts").alias("_lo"), F.max("click_ts").alias("_hi"),
                   F.min("ad_id").alias("_amin"), F.max("ad_id").alias("_amax"),
                   F.min_by("ad_id", F.struct(*ARCHIVE_ORDER)).alias("kept_ad_id")))
    conflict = (F.col("_lo") != F.col("_hi")) | (F.col("_amin") != F.col("_amax"))
    return (per_id.where(conflict)
            .select("event_id", "records", "ad_ids",
                    (F.col("_hi") - F.col("_lo")).alias("click_ts_span_ms"), "kept_ad_id"))


def encode_count_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every revised (ad, minute) total of the kept clicks, in arrival order.

    Columns: seq (1-based position among kept clicks), ad_id, click_minute,
    count (the new absolute total).
    """
    kept = (deduplicated_clicks(spark, base_dir, ["ad_id", "click_ts"])
            .select("ad_id", "click_ts", *ARCHIVE_ORDER)
            .withColumn("click_minute", minute_of_ms("click_ts")))
    blocked = arrival_blocks(kept, ARCHIVE_ORDER)
    numbered = global_row_number(blocked, ARCHIVE_ORDER, "seq")
    counted = running_count_by_key(numbered, ["ad_id", "click_minute"], ARCHIVE_ORDER, "count")
    return counted.drop(BLOCK)


def approx_dedup_filter(spark: SparkSession, base_dir: str, capacity: int | None = None,
                        error_rate: float = 0.005) -> DataFrame:
    """First arrivals kept by a fixed-size Bloom filter per id partition.

    Without ``capacity`` the filters are sized from an approximate count of
    distinct ids (plus a quarter), so the capacity covers the input.
    """
    from ..operators.approx import bloom_dedup
    records = archive_records(spark, base_dir).select(
        "src_partition", "src_offset", "event_id", "ad_id", "click_ts", "ingest_ts")
    if capacity is None:
        # One scalar from an aggregate: the approximate number of distinct ids.
        capacity = int(records.agg(F.approx_count_distinct("event_id", 0.02)).first()[0] * 1.25) + 1
    kept = bloom_dedup(records, capacity, ARCHIVE_ORDER, error_rate)
    return kept.select("src_partition", "src_offset", "event_id", "ad_id", "click_ts")


def daily_ad_report(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Clicks, users, countries, busiest minute and place of every ad on every UTC day.

    Late clicks count.  Empty users and countries are left out, and clicks
    whose time fits no timestamp share a null day.  The report is written
    partitioned by day and returned read back.
    """
    clicks = deduplicated_clicks(spark, base_dir, ["ad_id", "click_ts", "user_id", "country"]).select(
        "ad_id", utc_date_of_ms("click_ts").alias("click_date"), minute_of_ms("click_ts").alias("click_minute"),
        F.when(F.col("user_id") != "", F.col("user_id")).alias("user_id"), norm_country("country").alias("country"))
    key = ["click_date", "ad_id"]
    people = clicks.groupBy(*key).agg(F.count_distinct("user_id").alias("users"),
                                      F.count_distinct("country").alias("countries"))
    busiest = F.max(F.struct("n", (-F.unix_micros("click_minute")).alias("m"), "click_minute"))
    minutes = (clicks.groupBy(*key, "click_minute").agg(F.count(F.lit(1)).alias("n")).groupBy(*key)
               .agg(F.sum("n").alias("clicks"), busiest.alias("peak")))
    place = F.row_number().over(Window.partitionBy("click_date").orderBy(F.desc("clicks"), "ad_id"))
    # The day may be null, so days are matched null-safe.
    both = minutes.alias("a").join(people.alias("b"), F.col("a.click_date").eqNullSafe(F.col("b.click_date"))
                                   & (F.col("a.ad_id") == F.col("b.ad_id")))
    report = both.select("a.click_date", "a.ad_id", "clicks", "users", "countries",
                         F.col("peak.click_minute").alias("peak_minute"), F.col("peak.n").alias("peak_clicks"))
    path = output_path(spark, "daily-ad-report", output)
    return write_and_read(report.withColumn("rank", place), path, ["click_date"], [*report.columns, "rank"])


def raw_store_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source records that the raw store lacks, to be looked at before a backfill lowers counts."""
    return offset_gaps(click_archive(spark, base_dir))


# Jobs this module offers, by name.
JOBS = [
    "raw_store_gaps",
    "daily_ad_report",
    "dedup_clicks",
    "minute_counts",
    "top_ads_per_minute",
    "minute_leaderboards",
    "minute_counts_by_country",
    "filtered_counts",
    "minute_counts_by_arrival",
    "sliding_counts",
    "rolling_minute_totals",
    "top_table_by_country",
    "dedup_clicks_ttl",
    "minute_counts_ttl",
    "split_late",
    "split_late_with_grace",
    "late_click_impact",
    "count_changelog",
    "flag_late_clicks",
    "duplicate_counts",
    "late_counts",
    "ingest_lag",
    "ingest_throughput",
    "arrival_lag_quantiles",
    "conflicting_duplicates",
    "approx_dedup_filter",
]
