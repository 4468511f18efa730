"""Exact top-k search by inner product, as tiled matrix products.

Candidates are dealt into shards that fit a task's memory, and every shard
gets all queries after its candidates.  So a task holds its shard as tiles and
lets the queries pass in blocks: each (block, tile) pair is one matrix product
that keeps every query's best k.  The lists are merged in the task, then in a tree,
``FAN_IN`` shards at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN_IN = 16
# Components of a shard's vectors, eight bytes each, and rows of a tile.
SHARD_VALUES = 1 << 24
TILE_ROWS = 4096
LONG = np.iinfo(np.int64)


def _matrix(vectors: pd.Series, scale: float) -> np.ndarray:
    """Rows ``floor(scale * x)``; shorter vectors are filled with zeros."""
    width = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return np.floor(out * scale)


def _products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact integer inner products; beyond a long they stay at its limits."""
    width = min(q.shape[1], c.shape[1])
    q, c = q[:, :width], c[:, :width]
    if np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * width < 2.0 ** 53:
        return (q @ c.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(np.dot(whole(q), whole(c).T), LONG.min + 1, LONG.max).astype(np.int64)


def tile_top(query_ids, q, cand_ids, c, k: int) -> pd.DataFrame:
    """The best ``k`` candidates of each query in one tile, ties to the smaller id.

    ``cand_ids`` must rise, as taking the first maximum settles ties.
    """
    scores = _products(q, c)
    own = np.searchsorted(cand_ids, query_ids)
    hit = (own < len(cand_ids)) & (cand_ids[np.minimum(own, len(cand_ids) - 1)] == query_ids)
    rows = np.arange(len(query_ids))
    scores[rows[hit], own[hit]] = LONG.min
    left = len(cand_ids) - hit
    parts = []
    for taken in range(min(k, len(cand_ids))):
        best = scores.argmax(axis=1)
        ok = left > taken
        parts.append(pd.DataFrame({"query_id": query_ids[ok], "vec_id": cand_ids[best[ok]],
                                   "score": scores[rows[ok], best[ok]]}))
        scores[rows, best] = LONG.min
    return pd.concat(parts, ignore_index=True)


def shard_top(query_ids, q, tiles: list, k: int) -> pd.DataFrame:
    """The best ``k`` candidates of each query over all tiles of a shard."""
    found = pd.concat([tile_top(query_ids, q, ids, c, k) for ids, c in tiles])
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                block_rows: int = 2048, shard_rows: int | None = None) -> DataFrame:
    """Each query's ``k`` highest inner products over all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Components count as ``floor(scale * x)``.  Returns query_id, rank (from 1),
    vec_id and score; fewer rows where fewer candidates exist.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id.  Rows that share an id count as one.  Vectors of
    unequal length compare as if the shorter ended in zeros.  An empty table
    gives no rows.
    """
    x = vectors.select(F.col("vec_id").cast("bigint"), "embedding", is_query.alias("_query"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v) < F.lit(float("inf"))))
    x = x.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows, values = x.agg(F.count(F.lit(1)), F.sum(F.size("embedding"))).first()
    # Small tables are spread over all cores, in whole tiles.
    spread = min(x.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TILE_ROWS))
    shards = max(1, math.ceil(rows / shard_rows) if shard_rows else max(spread, math.ceil((values or 0) / SHARD_VALUES)))

    cands = x.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                     F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = x.where("_query").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                     F.lit(True).alias("asks"), "vec_id", "embedding")

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles, place, last = [], None, None
        for batch in batches:
            for key, part in batch.groupby(["shard", "asks"]):
                if place is None or key[0] != place[0]:
                    tiles = []
                part = part.drop_duplicates("vec_id")
                if key == place:  # rows of one id may lie in two batches
                    part = part[part.vec_id != last]
                if part.empty:
                    continue
                place, last = key, part.vec_id.iloc[-1]
                step = block_rows if key[1] else TILE_ROWS
                for at in range(0, len(part), step):
                    some = part.iloc[at:at + step]
                    ids, matrix = some.vec_id.to_numpy(), _matrix(some.embedding, scale)
                    if not key[1]:
                        tiles.append((ids, matrix))
                    elif tiles:
                        yield shard_top(ids, matrix, tiles, k).assign(shard=key[0])

    # The order brings a shard's candidates before its queries, and rows of one id together.
    top = (cands.union(asked).repartitionById(shards, F.col("shard"))
           .sortWithinPartitions("shard", "asks", "vec_id", "embedding")
           .mapInPandas(best, "query_id long, vec_id long, score long, shard long"))
    order = [F.desc("score"), "vec_id"]
    while shards > FAN_IN:
        shards = math.ceil(shards / FAN_IN)
        top = top.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        rank = F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*order))
        top = top.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (top.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
