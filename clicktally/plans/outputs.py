"""Where jobs write their outputs, and reading a written output back.

A job that must leave a table behind (a quarantine, a published feed, a
partitioned report) writes it once and returns what it wrote, read back, so
the result is computed a single time.  Without an explicit path the output
goes to a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path


def output_path(spark: SparkSession, name: str, path: str | None) -> str:
    return path or scratch_path(spark, name)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   columns: list[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back in ``columns`` order."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The written schema, partition columns included, so folder names such
    # as a numeric-looking country keep their type.
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*(columns or df.columns))
