"""Score documents with a recurrent language model learned from the same corpus.

Words are counted over all training documents.  The most frequent ones are
modelled singly; the others fall into groups by their endings, and a group's
probability is shared out by the counts of its words.  So every word of the
corpus has a probability of its own, and unseen words share what is kept for
them.

Documents are cut into words in blocks.  A block looks up each distinct word
once, so word counts are joined per block and not per occurrence, and no task
holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import recurrent
from .common import sliced, stored

WORDS = 2048
GROUPS = 32
BLOCK_BYTES = 16_000_000
# Every round of training reads a share of its own; together they are all training documents.
ROUNDS = 4
TASK_TOKENS = 400_000
# A task averages so many results at most before the last step.
AVERAGED_AT_ONCE = 64
SCORED_TOKENS = 2_000_000
# The word that ends every document.  No word of a text is empty.
END = ""

BLOCKS = "block long, doc_id long, held_out boolean, codes binary, word string, code int, n long"
ENCODED = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
           "rest double, ids binary")


@dataclass
class Vocabulary:
    """Bounded facts about the training words: totals, single words and groups."""
    tokens: int              # words and ends in all training documents
    distinct: int
    single: dict[str, int]   # word to id
    counts: np.ndarray       # training tokens per id
    kinds: np.ndarray        # distinct words per group

    @property
    def end(self) -> int:
        return self.single.get(END, WORDS)


def blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Documents as word codes, and each block's distinct words with their training counts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        block = TaskContext.get().partitionId() << 32
        for part in sliced(batches, BLOCK_BYTES):
            split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(part["text"], "")))
            flat = split.flatten()
            real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()][1:]
            coded = flat.filter(pa.array(real)).dictionary_encode()
            words = pa.concat_arrays([coded.dictionary, pa.array([END])])
            codes = np.insert(coded.indices.to_numpy(), ends, len(words) - 1).astype("<i4")
            ends += np.arange(1, len(part) + 1)
            learned = np.repeat(~part["held_out"].to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
            n = np.bincount(codes[learned], minlength=len(words))
            rows = [x.tobytes() for x in np.split(codes, ends[:-1])]
            yield batch(len(part), block=pa.array([block] * len(part)), doc_id=part["doc_id"],
                        held_out=part["held_out"], codes=pa.array(rows, pa.binary()))
            yield batch(len(words), block=pa.array([block] * len(words)), word=words,
                        code=pa.array(np.arange(len(words)), pa.int32()), n=pa.array(n, pa.int64()))
            block += 1

    kinds = {"block": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "codes": pa.binary(),
             "word": pa.string(), "code": pa.int32(), "n": pa.int64()}

    def batch(size: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [columns[k] if k in columns else pa.nulls(size, t) for k, t in kinds.items()], names=list(kinds))

    return (docs.select(F.col("doc_id").cast("bigint"), "text", held_out.alias("held_out"))
            .mapInArrow(cut, BLOCKS))


def group_of(word: Column) -> Column:
    """Group of a rarer word: its last two characters tell the language and kind of word."""
    return F.pmod(F.crc32(F.right(word, F.lit(2)).cast("binary")), F.lit(GROUPS)).cast("int")


def vocabulary(counts: DataFrame) -> Vocabulary:
    """``counts`` holds word, group and n of every training word."""
    counted = np.zeros(WORDS + GROUPS, np.int64)
    kinds = np.zeros(GROUPS, np.int64)
    for row in counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        counted[WORDS + row.group], kinds[row.group] = row.n, row.words
    tokens, distinct = int(counted.sum()), int(kinds.sum())
    top = counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    for i, row in enumerate(top):
        counted[i] = row.n
        counted[WORDS + row.group] -= row.n
        kinds[row.group] -= 1
    return Vocabulary(tokens, distinct, {row.word: i for i, row in enumerate(top)}, counted, kinds)


def encoded(found: DataFrame, counts: DataFrame, known: Vocabulary) -> DataFrame:
    """Every document as model ids, with its score by word frequencies alone.

    ``rest`` is what the words of groups add to a model's score: the log of
    their share of their group.
    """
    spark = found.sparkSession
    ids = spark.createDataFrame(list(known.single.items()), "word string, id int")
    words = (found.where(F.col("code").isNotNull()).select("block", "word", "code")
             .join(counts.select("word", F.col("n").alias("total")), "word", "left")
             .join(F.broadcast(ids), "word", "left")  # at most WORDS rows
             .select(F.col("block").alias("_block"), "code", F.coalesce("total", F.lit(0)).alias("total"),
                     F.coalesce("id", group_of(F.col("word")) + WORDS).alias("id")))
    docs = found.where(F.col("code").isNull()).select("block", "doc_id", "held_out", "codes")

    def joined(docs: pa.Table, words: pa.Table) -> pa.Table:
        at = words["code"].to_numpy()
        total, ids = np.empty(len(at), np.int64), np.empty(len(at), "<u2")
        total[at], ids[at] = words["total"].to_numpy(), words["id"].to_numpy()
        base = np.log10((total + 0.5) / (known.tokens + 0.5 * (known.distinct + 1)))
        group = np.maximum(ids.astype(int) - WORDS, 0)
        share = np.log10((total + 0.5) / (known.counts[WORDS + group] + 0.5 * (known.kinds[group] + 1)))
        share[ids < WORDS] = 0
        rows = [np.frombuffer(x, "<i4") for x in docs["codes"].to_pylist()]
        return pa.table({
            "doc_id": docs["doc_id"], "held_out": docs["held_out"],
            "n_tokens": pa.array([len(x) for x in rows], pa.int64()),
            "n_known": pa.array([int((total[x] > 0).sum()) for x in rows], pa.int64()),
            "base_score": pa.array([float(base[x].sum()) for x in rows], pa.float64()),
            "rest": pa.array([float(share[x].sum()) for x in rows], pa.float64()),
            "ids": pa.array([ids[x].tobytes() for x in rows], pa.binary())})

    return docs.groupBy("block").cogroup(words.groupBy("_block")).applyInArrow(joined, ENCODED)


def learn(coded: DataFrame, known: Vocabulary) -> recurrent.Params:
    """Train on all training documents, each of them once.

    In every round tasks train side by side, each on documents of its own and
    from the same parameters, and their results are averaged.
    """
    p = recurrent.fresh(known.counts, WORDS)
    mine = coded.where(~F.col("held_out")).withColumn("_part", F.pmod(F.xxhash64(F.lit("learn"), "doc_id"), F.lit(ROUNDS)))
    sizes = {r._part: r.n for r in mine.groupBy("_part").agg(
        F.sum("n_tokens").alias("n")).collect()}
    for part, tokens in sorted(sizes.items()):
        tasks = -(-tokens // TASK_TOKENS)
        docs = mine.where(F.col("_part") == part).select("doc_id", "ids").repartition(tasks, "doc_id")
        p = _averaged(docs.sortWithinPartitions("doc_id", "ids"), tasks, p, known.end)
    return p


def _averaged(docs: DataFrame, tasks: int, p: recurrent.Params, end: int) -> recurrent.Params:
    """Parameters after each of the ``tasks`` partitions trained from ``p``, averaged by tokens."""
    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.frombuffer(x, "<u2") for b in batches for x in b["ids"].to_pylist()]
        if rows:
            tokens = np.concatenate(rows).astype(np.int64)
            starts = np.zeros(len(tokens), bool)
            starts[np.cumsum([0, *map(len, rows[:-1])])] = True
            own = recurrent.train(p, tokens, starts, end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(own)), pa.array([len(tokens)] * len(own)),
                 pa.array([v.astype("<f4").tobytes() for v in own.values()], pa.binary())],
                names=["name", "weight", "value"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, list] = {}
        for batch in batches:
            for name, weight, value in zip(*(batch[c].to_pylist() for c in ("name", "weight", "value"))):
                held = total.setdefault(name, [0, 0.0])
                held[0] += weight
                held[1] = held[1] + weight * np.frombuffer(value, "<f4").astype(float)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), pa.array([n for n, _ in total.values()], pa.int64()),
             pa.array([(v / n).astype("<f4").tobytes() for n, v in total.values()], pa.binary())],
            names=["name", "weight", "value"])

    columns = "name string, weight long, value binary"
    results = docs.mapInArrow(trained, columns)
    if tasks > AVERAGED_AT_ONCE:
        results = results.repartition(-(-tasks // AVERAGED_AT_ONCE)).mapInArrow(summed, columns)
    means = results.repartition(len(p), "name").mapInArrow(summed, columns).collect()
    return {r.name: np.frombuffer(r.value, "<f4").reshape(p[r.name].shape).copy() for r in means}


def scored(coded: DataFrame, p: recurrent.Params, known: Vocabulary) -> DataFrame:
    """Replace ``ids`` and ``rest`` by ``score``, the log10 probability of the whole text."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, 2 * SCORED_TOKENS):
            docs = [np.frombuffer(x, "<u2") for x in part["ids"].to_pylist()]
            logs = recurrent.scores(p, docs, known.end) / np.log(10) + part["rest"].to_numpy()
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(logs)], names=[*kept, "score"])

    kept = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]
    return coded.mapInArrow(rate, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                  "base_score double, score double")


def likelihoods(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every whole document, by a model learned from the others.

    Per row of ``docs``: doc_id, held_out, n_tokens (words, and one end), n_known
    (those that training documents hold), train_tokens, base_score (by word
    frequencies alone) and score (by the model).  Words are told apart without
    regard to the case of A to Z.  Null and empty texts are an end only.
    Repeated rows stay, and count as often.  Other columns are ignored.
    Documents with ``held_out`` are scored but not learned from.
    """
    found = stored(blocks(docs, held_out), "blocks", "zstd")
    counts = stored(found.where(F.col("n") > 0).groupBy("word").agg(F.sum("n").alias("n"))
                    .withColumn("group", group_of(F.col("word"))), "counts")
    known = vocabulary(counts)
    coded = stored(encoded(found, counts, known), "encoded", "zstd")
    rated = scored(coded, learn(coded, known), known)
    return rated.select("doc_id", "held_out", "n_tokens", "n_known",
                        F.lit(known.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
