"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch space and read it back.

    Later jobs then read fixed rows: a lost executor costs a re-read, never a
    recomputation that could come out in another order.  ``codec`` compresses
    large tables in another way than the session does.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_in(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def running_sum(df: DataFrame, group: list[str], chunk: str, order: list[str],
                value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's earlier rows.

    Rows are ordered by ``chunk``, then ``order``.  Each (group, chunk) sums on
    its own and a table with one row per (group, chunk) adds what lies before,
    so a group that holds most rows is spread over its chunks.
    """
    before = (Window.unboundedPreceding, -1)
    totals = df.groupBy(*group, chunk).agg(F.sum(value).alias("_sum"))
    starts = totals.select(*group, chunk, F.coalesce(
        F.sum("_sum").over(Window.partitionBy(*group).orderBy(chunk).rowsBetween(*before)),
        F.lit(0)).alias("_start"))
    local = F.coalesce(F.sum(value).over(
        Window.partitionBy(*group, chunk).orderBy(*order).rowsBetween(*before)), F.lit(0))
    return (df.withColumn("_local", local)
            .join(starts, [*group, chunk])
            .withColumn(out, F.col("_local") + F.col("_start"))
            .drop("_local", "_start"))


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """Regroup a partition sorted by ``key`` so that no group spans two frames.

    Frames hold up to ``rows`` rows, or one group if that is larger.
    """
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        while len(held) > rows:
            keys = held[key].to_numpy()
            starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if not len(starts):
                break
            cut = starts[max(0, np.searchsorted(starts, rows, side="right") - 1)]
            yield held.iloc[:cut]
            held = held.iloc[cut:]
    if held is not None and len(held):
        yield held


def sliced(batches: Iterator[pa.RecordBatch], size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, which bound a worker's memory."""
    for batch in batches:
        step = max(1, len(batch) * size // max(batch.nbytes, 1))
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that models never learn from; also for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))
