"""Jobs over the versioned count store (``ad_click_aggregates``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import country_store as CS
from ..operators import store as S
from ..schemas import STORE_SCHEMA
from ..session import reliable, scratch_path
from ..sources.tables import click_archive, click_wire, store
from ..sources.wire import archived_clicks
from .archive_jobs import minute_counts
from .outputs import output_path

UTC = dt.timezone.utc
ARCHIVE_START = dt.datetime(2026, 3, 1, tzinfo=UTC)
ARCHIVE_END = dt.datetime(2026, 3, 3, tzinfo=UTC)


def latest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.latest_counts(store(spark, base_dir))


def aggregated_count(spark: SparkSession, base_dir: str, ad_id: str = "ad-1007",
                     start_minute: dt.datetime = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC),
                     end_minute: dt.datetime = dt.datetime(2026, 3, 2, 23, 59, tzinfo=UTC)) -> DataFrame:
    """One ad's per-minute series between two minutes, both inclusive."""
    versions = S.prune_days(store(spark, base_dir), start_minute, end_minute)
    return S.ad_series(S.latest_counts(versions), ad_id, start_minute, end_minute)


def popular_ads(spark: SparkSession, base_dir: str,
                minute: dt.datetime = dt.datetime(2026, 3, 2, 12, 0, tzinfo=UTC),
                limit: int = 5) -> DataFrame:
    """The most-clicked ads of one exact minute; ``limit`` must be 1 to 100."""
    versions = S.prune_days(store(spark, base_dir), minute, minute)
    return S.minute_top(S.latest_counts(versions), minute, limit)


def compact_store(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Rewrite the store with only current versions, sorted by key, to a new location."""
    out = output_path or scratch_path(spark, "compacted-store")
    S.compact(store(spark, base_dir), out)
    return spark.read.schema(STORE_SCHEMA).parquet(out)


def store_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.freshness(store(spark, base_dir))


def store_version_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.version_audit(store(spark, base_dir))


def _in_range(df: DataFrame, start, end) -> DataFrame:
    return df.where((F.col("click_minute") >= F.lit(start)) & (F.col("click_minute") < F.lit(end)))


def reconcile_counts(spark: SparkSession, base_dir: str, start: dt.datetime = ARCHIVE_START,
                     end: dt.datetime = ARCHIVE_END) -> DataFrame:
    """Served current counts against counts recomputed from the raw store."""
    served = _in_range(latest_counts(spark, base_dir), start, end)
    recomputed = recomputed_counts(spark, base_dir, start, end)
    diff = S.compare_counts(served, recomputed, "served_count", "recomputed_count", fill_zero=True)
    return diff.withColumn("diff", F.col("served_count") - F.col("recomputed_count"))


def recomputed_counts(spark: SparkSession, base_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Counts of the minutes in ``[start, end)`` from the raw store, late clicks included."""
    return _in_range(minute_counts(spark, base_dir), start, end)


def backfill_rows(spark: SparkSession, base_dir: str, versions: DataFrame, start: dt.datetime = ARCHIVE_START,
                  end: dt.datetime = ARCHIVE_END) -> DataFrame:
    """Recomputed counts for minutes in ``[start, end)``, with 0 for vanished keys.

    Every kept click counts (no lateness rule).  A key whose current count in
    ``versions`` is above 0 but that has no kept clicks gets a 0 row, which
    hides the stale count.
    """
    return S.superseding(recomputed_counts(spark, base_dir, start, end), _in_range(versions, start, end))


def backfill_minute_counts(spark: SparkSession, base_dir: str, start: dt.datetime = ARCHIVE_START,
                           end: dt.datetime = ARCHIVE_END, store_path: str | None = None) -> DataFrame:
    """Backfill ``[start, end)`` and append the rows to a store as the newest versions.

    The rows are numbered after every row of the given table and of the store, so they
    supersede it when both are read together.  They are appended at
    ``store_path`` (a new store is created when it is missing; by default
    a new folder under the checkpoint folder).  Returns the appended counts.
    """
    target = output_path(spark, "backfill-store", store_path)
    versions = S.with_written(spark, store(spark, base_dir), target)
    rows = reliable(backfill_rows(spark, base_dir, versions, start, end))
    S.publish_versions(spark, target, store(spark, base_dir), rows)
    return rows.select(*S.KEY, "count")


def country_count_store(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Load the raw store, then the click topic, into a minute table with country.

    Filtered counts then need no raw clicks, see ``stored_trailing_count``.
    Running the job again on the same ``store_path`` changes nothing.
    """
    path = output_path(spark, "country-store", store_path)
    CS.load_clicks(click_archive(spark, base_dir), path)
    CS.load_clicks(archived_clicks(click_wire(spark, base_dir)), path)
    return CS.country_counts(spark, path)


# Jobs this module offers, by name.
JOBS = [
    "latest_counts",
    "aggregated_count",
    "popular_ads",
    "compact_store",
    "store_freshness",
    "store_version_audit",
    "reconcile_counts",
    "backfill_minute_counts",
    "country_count_store",
]
