"""Running values in a global arrival order, without a single-task window.

A window with no ``partitionBy`` moves every row into one task.  Instead
the rows are range-partitioned on the (unique) order key into balanced,
contiguous blocks.  Each block computes its local running value with a
window partitioned by block; a table with one row per block (its size is
the block count, a bound we choose) carries the value of all earlier blocks
and is broadcast back.  The blocks are checkpointed first, so a lost
executor recomputes the same block assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable, shuffle_partitions

BLOCK = "_blk"


def arrival_blocks(df: DataFrame, order: list[str], blocks: int | None = None) -> DataFrame:
    """Tag rows with contiguous, balanced blocks of the order key.

    ``order`` must be unique per row.  The result is checkpointed.
    """
    n = blocks or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn(BLOCK, F.spark_partition_id())
    return reliable(ranged)


def _block_prefix(summary: DataFrame, value: str, how: str) -> DataFrame:
    """Per block, the aggregate of ``value`` over all earlier blocks."""
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    agg = F.max(value) if how == "max" else F.sum(value)
    return summary.select(BLOCK, agg.over(earlier).alias("_before"))


def running_max_before(blocked: DataFrame, value: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly earlier in order.

    Null for the first row.  ``blocked`` comes from :func:`arrival_blocks`.
    """
    summary = blocked.groupBy(BLOCK).agg(F.max(value).alias("_v"))
    prefix = _block_prefix(summary, "_v", "max")
    local = Window.partitionBy(BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked
            .withColumn("_local", F.max(value).over(local))
            .join(F.broadcast(prefix), BLOCK, "left")
            .withColumn(out, F.greatest("_local", "_before"))
            .drop("_local", "_before"))


def global_row_number(blocked: DataFrame, order: list[str], out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the global order."""
    summary = blocked.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    prefix = _block_prefix(summary, "_n", "sum")
    local = Window.partitionBy(BLOCK).orderBy(*order)
    return (blocked
            .withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(prefix), BLOCK, "left")
            .withColumn(out, (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("bigint"))
            .drop("_local", "_before"))


def running_count_by_key(blocked: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out``: rows of the same ``keys`` up to and including this one.

    A hot key is split across blocks: each (key, block) counts locally and
    a small per-(key, block) table adds the rows of the key's earlier blocks.
    """
    per_block = blocked.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(*keys, BLOCK, F.sum("_n").over(earlier).alias("_before"))
    local = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    return (blocked
            .withColumn("_local", F.row_number().over(local))
            .join(prefix, [*keys, BLOCK], "left")
            .withColumn(out, (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("bigint"))
            .drop("_local", "_before"))


def running_total_by_time(counts: DataFrame, time_col: str, value: str, out: str,
                          coarse_us: int = 3_600_000_000, how: str = "sum") -> DataFrame:
    """Running total (or maximum, ``how="max"``) of ``value`` ordered by a timestamp.

    ``counts`` has one row per distinct time and includes the current row.
    Rows are grouped into coarse time buckets (an hour by default), so no
    window holds more than one bucket; a per-bucket table supplies the value
    of all earlier buckets.
    """
    agg = F.sum if how == "sum" else F.max
    us = F.unix_micros(F.col(time_col))
    with_bucket = counts.withColumn("_bucket", F.floor(us / F.lit(coarse_us)))
    summary = with_bucket.groupBy("_bucket").agg(agg(value).alias("_s"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select("_bucket", agg("_s").over(earlier).alias("_before"))
    local = Window.partitionBy("_bucket").orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = with_bucket.withColumn("_local", agg(value).over(local)).join(prefix, "_bucket", "left")
    if how == "sum":
        total = (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("bigint")
    else:
        total = F.greatest("_local", "_before")
    return joined.withColumn(out, total).drop("_local", "_before", "_bucket")
