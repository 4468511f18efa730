"""A stored minute table with country that loads of clicks keep up to date.

An event id counts once, for its first arrival.  A later load may bring an
earlier copy with another ad, minute or country; the click then moves from one
key to the other.  So the store keeps each id's first arrival beside the counts,
and a load writes what it changes only:

* ``firsts``: first arrivals, one row whenever an id gets an earlier one;
* ``counts``: absolute counts per ad, minute and country as versions, by date.

A load writes its rows under a number of its own, and ``loads`` lists the loads
that are complete.  Rows of a load that failed are never read, and its number is
written anew by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_country
from ..functions.timecols import MINUTE_US, minute_of_ms, utc_date
from ..schemas import ARCHIVE_ORDER
from ..session import reliable
from ..streaming.sources import batches, write_batch
from .dedup import first_arrivals

KEY = ["ad_id", "click_minute", "country"]
FIRSTS = ("event_id string, ad_id string, click_minute timestamp, country string, "
          "ingest_ts timestamp, src_partition int, src_offset long")
COUNTS = "ad_id string, click_minute timestamp, country string, count long, click_date date"
LOADS = "clicks long, moved long"


def _complete(spark: SparkSession, path: str, table: str, schema: str, last: int) -> DataFrame:
    return batches(spark, f"{path}/{table}", schema).where(F.col("batch_id") <= last)


def last_load(spark: SparkSession, path: str) -> int:
    """Number of the newest complete load; -1 if the store is new."""
    last = batches(spark, f"{path}/loads", LOADS).agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def load_clicks(clicks: DataFrame, path: str) -> dict[str, int]:
    """Add clicks to the store at ``path``, which is created if it is missing.

    ``clicks`` has the columns of the raw store.  Records that are there already
    change nothing, so a load may be repeated.  Clicks without an id are left out.
    Returns how many ids are new and how many moved.  One load may run at a time.
    """
    spark = clicks.sparkSession
    last = last_load(spark, path)
    arrived = first_arrivals(clicks.where(F.col("event_id").isNotNull()).select(
        "event_id", "ad_id", minute_of_ms("click_ts").alias("click_minute"),
        norm_country("country").alias("country"), *ARCHIVE_ORDER))
    if last >= 0:  # read again below, to look up what the store knows
        arrived = reliable(arrived)
    known = _complete(spark, path, "firsts", FIRSTS, last).drop("batch_id")
    if last >= 0:
        # Only the load's own ids are looked up.  They are too many for a copy in every task.
        known = known.join(arrived.select("event_id").hint("merge"), "event_id", "left_semi")
    known = first_arrivals(known)  # of an id's rows the earliest holds
    before = known.select("event_id", F.struct(*KEY).alias("_key"), F.struct(*ARCHIVE_ORDER).alias("_at"))
    changed = reliable(arrived.join(before.hint("merge"), "event_id", "left").where(
        F.col("_at").isNull() | (F.struct(*ARCHIVE_ORDER) < F.col("_at"))))
    gained = changed.select(*KEY, F.lit(1).alias("n"))
    lost = changed.where(F.col("_at").isNotNull()).select("_key.*", F.lit(-1).alias("n"))
    deltas = gained.union(lost).groupBy(*KEY).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    write_batch(_revised(spark, path, deltas, last), f"{path}/counts", last + 1, ["click_date"])
    write_batch(changed.drop("_key", "_at"), f"{path}/firsts", last + 1)
    total, new = changed.agg(F.count("*"), F.count_if(F.col("_at").isNull())).first()
    if total:
        write_batch(spark.createDataFrame([(new, total - new)], LOADS), f"{path}/loads", last + 1)
    return {"new": new, "moved": total - new}


def _newest(versions: DataFrame, *more: str) -> DataFrame:
    """Current count of every key.

    A load holds a key once, so versions meet in the shuffle only: collecting
    them before it would keep all keys of an input split in memory.
    """
    key = [*KEY, *more]
    return versions.repartition(*key).groupBy(*key).agg(F.max_by("count", "batch_id").alias("count"))


def _revised(spark: SparkSession, path: str, deltas: DataFrame, last: int) -> DataFrame:
    """Absolute counts of the keys that ``deltas`` changes; only their dates are read."""
    deltas = deltas.withColumn("click_date", utc_date("click_minute"))
    stored = _complete(spark, path, "counts", COUNTS, last)
    dates = deltas.select(F.col("click_date").alias("_date")).distinct()
    stored = stored.join(dates, F.col("click_date").eqNullSafe(F.col("_date")), "left_semi")
    now = _newest(stored, "click_date").withColumnRenamed("count", "n")
    # Grouping, unlike a join, also brings null countries and minutes together.
    return (deltas.withColumn("_new", F.lit(True)).unionByName(now.withColumn("_new", F.lit(False)))
            .groupBy(*KEY, "click_date").agg(F.sum("n").alias("count"), F.max("_new").alias("_new"))
            .where("_new").drop("_new"))


def changes_since(spark: SparkSession, path: str, load: int) -> DataFrame:
    """Keys whose count changed after the load of that number."""
    return _complete(spark, path, "counts", COUNTS, last_load(spark, path)).where(F.col("batch_id") > load).select(*KEY)


def country_counts(spark: SparkSession, path: str, dates: DataFrame | None = None) -> DataFrame:
    """Current clicks per ad, minute and country; keys without clicks have no row.

    With ``dates`` only minutes of each ``click_date`` in it are read.
    """
    versions = _complete(spark, path, "counts", COUNTS, last_load(spark, path))
    if dates is not None:
        versions = versions.join(dates, "click_date", "left_semi")
    return _newest(versions).where(F.col("count") > 0)


def stored_trailing_count(spark: SparkSession, path: str, ad_id: str, minutes: int, as_of: dt.datetime,
                          country: str | None = None) -> int:
    """An ad's clicks in the last ``minutes`` minutes up to ``as_of``, from the store alone.

    ``country`` is compared trimmed and without regard to ASCII case; None
    means all countries.  Only the dates of the window are read.
    """
    if minutes < 1:
        raise ValueError("minutes must be at least 1")
    end = int(as_of.timestamp() * 1_000_000) // MINUTE_US * MINUTE_US
    first, final = (F.timestamp_micros(F.lit(us)) for us in (end - (minutes - 1) * MINUTE_US, end))
    versions = _complete(spark, path, "counts", COUNTS, last_load(spark, path)).where(
        (F.col("ad_id") == ad_id) & F.col("click_minute").between(first, final)
        & F.col("click_date").between(utc_date(first), utc_date(final)))
    if country is not None:
        versions = versions.where(F.col("country") == norm_country(F.lit(country)))
    now = versions.groupBy(*KEY).agg(F.max_by("count", "batch_id").alias("count"))
    return now.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
