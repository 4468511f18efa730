"""Click counts per ad and time bucket.

All counts are plain ``groupBy().count()`` aggregations: partial counts are
taken in every task before the shuffle, so a hot ad costs one row per task
and bucket, not one row per click.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ascii_upper, norm_country, strip_space
from ..functions.timecols import (MINUTE_MS, floor_ms, minute_of_ms, minute_of_ts,
                                  minute_number_of_ms, ms_to_ts)


def minute_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per ``ad_id`` per tumbling one-minute event-time window.

    Windows are ``[start, start + 1 min)`` aligned to the epoch; the start
    labels the bucket.  Minutes without clicks have no row.
    """
    return (clicks
            .groupBy("ad_id", minute_of_ms("click_ts").alias("click_minute"))
            .agg(F.count(F.lit(1)).alias("count")))


def minute_counts_by(clicks: DataFrame, dims: list[str]) -> DataFrame:
    """Minute counts kept per dimension values, plus all-dimension totals, in one pass.

    One row per ad, minute and combination of ``dims`` values with clicks
    (``all_dims`` false; a null value forms its own group), and one row per
    ad and minute with ``all_dims`` true, the dimensions null and the total.
    Grouping sets share one scan and one shuffle.
    """
    if not dims:
        raise ValueError("give at least one dimension")
    keyed = clicks.select("ad_id", minute_of_ms("click_ts").alias("click_minute"), *dims)
    sets = [["ad_id", "click_minute", *dims], ["ad_id", "click_minute"]]
    return (keyed.groupingSets(sets, "ad_id", "click_minute", *dims)
            .agg(F.count(F.lit(1)).alias("count"),
                 F.grouping_id().alias("_g"))
            .select("ad_id", "click_minute", *dims,
                    (F.col("_g") > 0).alias("all_dims"), "count"))


def minute_counts_by_country(clicks: DataFrame) -> DataFrame:
    """Per-country and all-country minute counts in one pass.

    Country is trimmed and ASCII-upper-cased; empty or null forms the null
    group.  ``all_countries`` tells the total rows apart from that group.
    """
    normalised = clicks.withColumn("country", norm_country("country"))
    return (minute_counts_by(normalised, ["country"])
            .withColumnRenamed("all_dims", "all_countries"))


def attribute_filter(clicks: DataFrame, country: str | None = None,
                     user_id: str | None = None, ip: str | None = None) -> DataFrame:
    """Keep clicks matching every given filter.

    ``country`` is compared trimmed and ignoring ASCII case; ``user_id`` and
    ``ip`` exactly.  A null attribute never matches.
    """
    cond = F.lit(True)
    if country is not None:
        cond = cond & (ascii_upper(strip_space("country")) == ascii_upper(strip_space(F.lit(country))))
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    if ip is not None:
        cond = cond & (F.col("ip") == F.lit(ip))
    return clicks.where(F.coalesce(cond, F.lit(False)))


def minute_counts_by_arrival(clicks: DataFrame) -> DataFrame:
    """Clicks per ad per minute of arrival (``ingest_ts``), not event time."""
    return (clicks
            .groupBy("ad_id", minute_of_ts("ingest_ts").alias("ingest_minute"))
            .agg(F.count(F.lit(1)).alias("count")))


def sliding_counts(clicks: DataFrame, length_ms: int = 5 * MINUTE_MS,
                   slide_ms: int = MINUTE_MS) -> DataFrame:
    """Clicks per ad in windows ``[s, s + length)`` for every multiple ``s`` of slide.

    Clicks are counted once per step that both lengths are multiples of, and
    those counts go to the windows that hold the step.
    """
    unit = math.gcd(length_ms, slide_ms)
    steps = (clicks.groupBy("ad_id", floor_ms("click_ts", unit).alias("_step"))
             .agg(F.count(F.lit(1)).alias("_n")))
    latest = floor_ms("_step", slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(-(-length_ms // slide_ms) - 1)),
                         lambda i: latest - i * F.lit(slide_ms))
    inside = (steps.withColumn("_s", F.explode(starts))
              .where(F.col("_step") < F.col("_s") + F.lit(length_ms)))
    return (inside.groupBy("ad_id", "_s").agg(F.sum("_n").alias("count"))
            .select("ad_id", ms_to_ts("_s").alias("window_start"),
                    ms_to_ts(F.col("_s") + F.lit(length_ms)).alias("window_end"), "count"))


def rolling_minute_totals(counts: DataFrame, minutes: int = 10) -> DataFrame:
    """For each (ad, minute) bucket, the total over the last ``minutes`` buckets.

    A range frame over the minute number makes missing minutes count as 0.
    The window is partitioned by ad; a bucket-count table is small per ad.
    """
    mn = minute_number_of_ms(F.unix_millis("click_minute"))
    w = (Window.partitionBy("ad_id").orderBy("_mn")
         .rangeBetween(-(minutes - 1), Window.currentRow))
    return (counts.withColumn("_mn", mn)
            .withColumn("rolling_count", F.sum("count").over(w).cast("bigint"))
            .select("ad_id", "click_minute", "count", "rolling_count"))
