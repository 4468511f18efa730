"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

A fingerprint has 64 bits; documents link when theirs differ in at most
``radius`` bits.  The 64 bits are cut into ``radius + 2`` bands.  Two linked
fingerprints agree in at least two of them, so each pair of bands deals the
fingerprints into shards, and every link lies inside some shard.  A shard's
fingerprints form a BK-tree: a node's children are keyed by their Hamming
distance to it, and a search at distance d follows only the edges from
d - radius to d + radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored, whole_groups
from .components import components

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
# Larger shards are searched as pairs of tiles of about this many fingerprints.
TILE = 1024
_SLICE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of every shingle's hash; 0 for a text without words."""
    # bytes.lower and bytes.split touch ASCII letters and white space only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([digest(join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at:at + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed bigint of the same bits."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch["text"]),
                                 dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        hashed, "doc_id long, print long")


def close_pairs(prints: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``radius`` bits in the same shard, from one BK-tree each.

    ``shard`` must be sorted.  Trees grow and are searched level by level, all
    fingerprints at once.
    """
    n = len(prints)
    root = np.searchsorted(shard, shard)
    item, node = np.flatnonzero(root != np.arange(n)), root
    node = root[item]
    edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(item):
        edge = node * 65 + np.bitwise_count(prints[item] ^ prints[node])
        keys, first, which = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(keys)
        children.append(item[first])
        below = item[first][which]
        item, node = item[below != item], below[below != item]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    edge, child = edge[order], child[order]

    left, right = [], []
    query, node = np.arange(n), root
    while len(query):
        gap = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        hit = (gap <= radius) & (query < node)
        left.append(query[hit])
        right.append(node[hit])
        low = np.searchsorted(edge, node * 65 + np.maximum(gap - radius, 0))
        high = np.searchsorted(edge, node * 65 + np.minimum(gap + radius, 64), side="right")
        fan = high - low
        query = np.repeat(query, fan)
        node = child[np.repeat(low - np.cumsum(fan) + fan, fan) + np.arange(len(query))]
    return np.concatenate(left), np.concatenate(right)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` indices, the smallest one that links lead to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def print_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links a-b that connect all fingerprints within ``radius`` bits.

    ``prints`` has distinct ``print`` values and a unique number ``node`` each.
    Links found inside a shard are returned as one star per connected set, so
    their number stays below that of the fingerprints in shards.
    """
    bands = radius + 2
    cuts = [64 * i // bands for i in range(bands + 1)]
    masks = []
    for pair in combinations(range(bands), 2):
        mask = sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in pair)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    dealt = (prints.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
             .withColumn("kept", F.col("print").bitwiseAND(F.col("mask"))))
    full = (dealt.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("members"))
            .where("members > 1").withColumn("tiles", F.ceil(F.col("members") / tile)))
    # In a shard of several tiles, every two tiles meet in one tree.
    other = F.explode(F.expr("filter(sequence(0, tiles - 1), t -> t != own or tiles = 1)"))
    tiled = (dealt.join(full, ["mask", "kept"])
             .withColumn("own", F.pmod(F.xxhash64("print"), F.col("tiles")))
             .withColumn("other", other)
             .withColumn("shard", F.xxhash64("mask", "kept", F.least("own", "other"),
                                             F.greatest("own", "other"))))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "shard", 2 * tile):
            value, node = frame["print"].to_numpy().view(np.uint64), frame["node"].to_numpy()
            a, b = close_pairs(value, frame["shard"].to_numpy(), radius)
            to = smallest_linked(len(frame), a, b)
            moved = to != np.arange(len(frame))
            yield pd.DataFrame({"a": node[moved], "b": node[to[moved]]})

    return (tiled.select("shard", "print", "node").repartition("shard")
            .sortWithinPartitions("shard").mapInPandas(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    component_id is the smallest doc_id that links lead to, the document's own
    included.  Texts count whole, with repeated shingles; fewer words than a
    shingle make one shingle, and null or blank texts have fingerprint zero,
    which links like any other.  Rows without a doc_id are returned with their
    fingerprint and group, but never name one.  Other columns are ignored.
    """
    hashed = stored(with_simhash(docs, shingle_words), "simhash")
    prints = stored(hashed.groupBy("print").agg(F.min("doc_id").alias("node")), "prints")
    linked = components(print_links(prints.where("node is not null"), radius))
    group = (prints.join(linked, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return (hashed.join(group, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group.

    Of rows that share a doc_id one stays, and rows without a doc_id all do.
    """
    groups = stored(near_duplicates(docs, shingle_words, radius), "near-duplicates")
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")
    # Only the rows of repeated ids are gathered by id.
    again = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc_nulls_last("text")))
    once = kept.join(again, "doc_id", "left_semi").withColumn("_place", place).where("_place = 1").drop("_place")
    return kept.join(again, "doc_id", "left_anti").unionByName(once)
