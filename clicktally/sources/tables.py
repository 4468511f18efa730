"""Readers for the pipeline's tables.

Each table lives at ``{base_dir}/{name}.parquet``.  Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ARCHIVE_RECORD_KEY, WIRE_RECORD_KEY

CLICK_ARCHIVE = "click_archive"
CLICK_WIRE = "click_wire"
STORE = "ad_click_aggregates"
COUNT_FEED = "count_feed"
TOP_FEED = "top_feed"
API_REQUESTS = "api_requests"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def one_per_record(df: DataFrame, key: list[str]) -> DataFrame:
    """Collapse rows written twice: rows equal in ``key`` are one record.

    Copies are equal in every column, so any one of them may stand for the
    record.  Partial aggregation removes most copies before the shuffle.
    """
    return df.dropDuplicates(key)


def click_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CLICK_ARCHIVE)


def archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw click store, one row per source record."""
    return one_per_record(click_archive(spark, base_dir), ARCHIVE_RECORD_KEY)


def click_wire(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CLICK_WIRE)


def wire_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_per_record(click_wire(spark, base_dir), WIRE_RECORD_KEY)


def store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STORE)


def count_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COUNT_FEED)


def top_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TOP_FEED)


def api_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_per_record(read_table(spark, base_dir, API_REQUESTS), ["request_id"])
