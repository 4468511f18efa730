"""Runs of source offsets that a raw store lacks.

The offsets of a partition rise by one, so two archived neighbours that lie
further apart enclose missing records.  Each partition is cut into blocks of
offsets that are compared in parallel; one row per block then tells where the
block before it ended, so a partition of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OFFSETS = 1_000_000


def offset_gaps(records: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """One row per unbroken run of missing offsets, with the arrival times around it.

    Copies of a record share its offset and leave no gap.  Nothing is reported
    before a partition's first record or after its last.
    """
    rows = records.select("src_partition", F.struct("src_offset", "ingest_ts").alias("_record"),
                          F.expr(f"src_offset div {int(block_offsets)}").alias("_block"))
    inside = Window.partitionBy("src_partition", "_block").orderBy("_record")
    near = rows.select("src_partition", F.lag("_record").over(inside).alias("_before"), F.col("_record").alias("_after"))
    blocks = rows.groupBy("src_partition", "_block").agg(F.min("_record").alias("_first"), F.max("_record").alias("_last"))
    across = Window.partitionBy("src_partition").orderBy("_block")
    far = blocks.select("src_partition", F.lag("_last").over(across), "_first")
    missing = F.col("_after.src_offset") - F.col("_before.src_offset") - 1
    return near.union(far).where(missing > 0).select(
        "src_partition", (F.col("_before.src_offset") + 1).alias("first_offset"),
        (F.col("_after.src_offset") - 1).alias("last_offset"), missing.alias("missing"),
        F.col("_before.ingest_ts").alias("before_ts"), F.col("_after.ingest_ts").alias("after_ts"))
