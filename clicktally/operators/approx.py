"""Deduplication with a fixed-size Bloom filter instead of exact id state.

Records are hash-partitioned by ``event_id``, so all copies of an id meet in
one partition, and sorted by arrival inside it.  Each partition keeps one
Bloom filter of fixed size (its share of the configured capacity) and checks
and sets it batch by batch.  Two 64-bit hashes come from the JVM
(``xxhash64`` with two seeds); the bit arithmetic runs vectorised in numpy.

A filter never forgets an id it has set, so a later copy never passes; it
may wrongly report an unseen id as seen, dropping a first arrival.

Before the shuffle every input partition, sorted by arrival, drops the
later copies of ids it has already seen: such a copy has an earlier copy
that sets the same bits first, so it could never pass.  A hot id thus
reaches the filter once per input partition instead of once per copy.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bloom_shape(capacity: int, error_rate: float) -> tuple[int, int]:
    """Bits and hash count of a Bloom filter for ``capacity`` ids at ``error_rate``."""
    capacity = max(1, int(capacity))
    bits = int(math.ceil(-capacity * math.log(error_rate) / (math.log(2) ** 2)))
    hashes = max(1, int(round(bits / capacity * math.log(2))))
    return max(64, bits), hashes


def _filter_partition(bits: int, hashes: int, keep_cols: list[str], key: str):
    words = (bits + 63) // 64

    def run(batches):
        table = np.zeros(words, dtype=np.uint64)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            h1 = batch.column("_h1").to_numpy(zero_copy_only=False).astype(np.uint64)
            h2 = batch.column("_h2").to_numpy(zero_copy_only=False).astype(np.uint64) | np.uint64(1)
            i = np.arange(hashes, dtype=np.uint64)
            with np.errstate(over="ignore"):
                idx = (h1[:, None] + i[None, :] * h2[:, None]) % np.uint64(bits)
            word = (idx >> np.uint64(6)).astype(np.int64)
            bit = np.left_shift(np.uint64(1), idx & np.uint64(63))
            set_before = np.all((table[word] & bit) != 0, axis=1)
            # Copies inside one batch: only the first occurrence can pass.
            first_in_batch = ~batch.column(key).to_pandas().duplicated(keep="first").to_numpy()
            keep = ~set_before & first_in_batch
            np.bitwise_or.at(table, word.ravel(), bit.ravel())
            if keep.any():
                yield batch.filter(pa.array(keep)).select(keep_cols)

    return run


def _drop_batch_copies(key: str):
    """Drop later copies within each batch, which needs no memory beyond it."""
    def run(batches):
        for batch in batches:
            keep = ~batch.column(key).to_pandas().duplicated(keep="first").to_numpy()
            yield batch.filter(pa.array(keep))

    return run


def bloom_dedup(records: DataFrame, capacity: int, order: list[str],
                error_rate: float = 0.005, partitions: int | None = None,
                key: str = "event_id") -> DataFrame:
    """Keep records whose ``key`` the partition's Bloom filter has not seen.

    ``capacity`` is the number of distinct keys the filters are sized for
    (split evenly over ``partitions``); each record is checked in ``order``.
    """
    spark = records.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_part = int(math.ceil(capacity / n * 1.25)) + 16
    bits, hashes = bloom_shape(per_part, error_rate)
    cols = records.columns
    hashed = (records
              .withColumn("_h1", F.xxhash64(F.col(key)))
              .withColumn("_h2", F.xxhash64(F.col(key), F.lit("bloom-second-hash"))))
    local = (hashed.sortWithinPartitions(*order)
             .mapInArrow(_drop_batch_copies(key), hashed.schema))
    staged = local.repartition(n, key).sortWithinPartitions(*order)
    return staged.mapInArrow(_filter_partition(bits, hashes, cols, key), records.schema)
