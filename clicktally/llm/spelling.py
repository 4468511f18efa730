"""Group spelling variants of a corpus's words by permuterm rotations.

A word with an end mark can be rotated to start at any place.  If one character
is left out of a word, the rest, rotated to start behind it, is a key that all
words share which differ there only: words with another character in its place
have the same key, and the word without any has it as a full rotation.  Sorted
rotations bring these words together, and one scan of each key's words finds
their neighbours.  A key holds at most one word per letter of the alphabet.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import sliced, stored

LETTERS = "[A-Za-zÀ-ÿ]"
SHORTEST = 7
FEWEST = 2
# A word is a variant of a near word that occurs this many times as often.
TIMES = 10
END = "$"
# One in SLIPS runs loses a character, see ``counted_words``.
SLIPS = 31
HELD_WORDS = 500_000


def slipped(run: str, start: int) -> str:
    """``run`` as it counts: for one hash in ``SLIPS`` without one character.

    ``start`` is the checksum of what precedes the run in its hash.
    """
    h = zlib.crc32(run.encode(), start)
    at = h % len(run)
    return run if h % SLIPS else run[:at] + run[at + 1:]


def counted_words(docs: DataFrame, slips: bool = False, shortest: int = SHORTEST,
                  fewest: int = FEWEST) -> DataFrame:
    """word and n: runs of letters in all texts, A to Z lower-cased, with their counts.

    Words shorter than ``shortest`` or rarer than ``fewest`` are left out.  With
    ``slips``, typing errors are made: a run whose CRC-32, taken of
    ``<doc_id>:<run>``, divides by ``SLIPS`` loses a character.  Null texts have
    no words; a null doc_id counts as empty.  Repeated rows count again.
    """
    runs = re.compile(f"{LETTERS}{{{shortest},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for part in sliced(batches):
            texts = pc.ascii_lower(pc.fill_null(part["text"], "")).to_pylist()
            if not slips:
                for text in texts:
                    held.update(runs.findall(text))
            else:
                for doc, text in zip(part["doc_id"].to_pylist(), texts):
                    start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                    for run, n in Counter(runs.findall(text)).items():
                        held[slipped(run, start)] += n
            if len(held) > HELD_WORDS:
                yield emitted(held)
                held.clear()
        yield emitted(held)

    def emitted(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    return (docs.select("doc_id", "text").mapInArrow(counted, "word string, n long")
            .where(F.length("word") >= shortest)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def rotations(words: DataFrame) -> DataFrame:
    """key, skipped and n of every rotation of every word.

    ``skipped`` is the character left out, which stood at the key's end; it is
    empty for full rotations.
    """
    w, at = F.col("word"), F.col("_at")
    behind = F.concat(F.substr(w, at + 1), F.lit(END))
    full = F.struct(F.concat(behind, F.substr(w, F.lit(1), at)).alias("key"), F.lit("").alias("skipped"))
    gap = F.struct(F.concat(behind, F.substr(w, F.lit(1), at - 1)).alias("key"),
                   F.substr(w, at, F.lit(1)).alias("skipped"))
    return (words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("_at"))
            .select("n", F.inline(F.when(at == 0, F.array(full)).otherwise(F.array(full, gap)))))


def scanned(keys: list[str], skipped: list[str], n: np.ndarray, group: np.ndarray) -> Iterator[tuple]:
    """(word, near word, its n, near words) for words that share keys.

    Rows come sorted by ``group``, which numbers the keys.  Every near pair is
    counted in one place only: a word that loses either of two equal characters
    is the same word, so only the first of them counts.  Per word and key the
    best near word is named.
    """
    order = np.lexsort((np.array(skipped), -n, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    for rows in np.split(order, starts[1:]):
        behind, before = keys[rows[0]].split(END)
        whole = [r for r in rows if not skipped[r]]
        gaps = [(before + skipped[r] + behind, int(n[r]), skipped[r] != before[-1:]) for r in rows if skipped[r]]
        for k, (word, _, _) in enumerate(gaps):
            if len(gaps) > 1:
                near, times, _ = gaps[0 if k else 1]
                yield word, near, times, len(gaps) - 1
        for r in whole:  # at most one
            short = before + behind
            for word, times, counts in gaps:
                yield word, short, int(n[r]), int(counts)
            if gaps:
                yield short, gaps[0][0], gaps[0][1], sum(counts for _, _, counts in gaps)


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and best (n and word of the near word that occurs most).

    Words are near if one inserted, deleted or replaced character makes them
    equal.  Among equally frequent near words the smallest is best.  Words
    without a near word have no row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            last = np.flatnonzero(changes(held))[-1]  # the last key may go on in the next batch
            yield found(held.slice(0, last))
            held = held.slice(last)
        if held is not None:
            yield found(held)

    def changes(table: pa.Table) -> np.ndarray:
        key = table["key"].combine_chunks()
        return np.append(True, pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False))

    def found(table: pa.Table) -> pa.RecordBatch:
        rows = []
        if len(table):
            group = np.cumsum(changes(table))
            shared = np.flatnonzero(np.bincount(group)[group] > 1)
            part = table.take(pa.array(shared))
            rows = list(scanned(part["key"].to_pylist(), part["skipped"].to_pylist(),
                                part["n"].to_numpy(), group[shared])) if len(shared) else []
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
            names=["word", "near", "near_n", "n_near"])

    return (rotations(words).repartition("key").sortWithinPartitions("key")
            .mapInArrow(scan, "word string, near string, near_n long, n_near long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(
                (-F.col("near_n")).alias("less"), "near")).alias("best")))


def roots(forms: DataFrame) -> DataFrame:
    """word and root: where a word's form, its form's form and so on end.

    ``forms`` has word and form, not null.  Each round doubles the steps that
    every word has taken, so a chain of 1,000 takes ten rounds.
    """
    at = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = at.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = stored(at.join(onward, "root", "left"), "roots")
        at = step.select("word", F.coalesce("_next", "root").alias("root"))
        if step.where(F.col("_next").isNotNull()).isEmpty():
            return at


def spelling_groups(words: DataFrame, times: int = TIMES) -> DataFrame:
    """The usual form of every word of ``words`` (word and n, one row per word).

    Per word: form (its most frequent near word, if that occurs at least
    ``times`` as often, else null), root (the end of the chain of forms; the
    word itself without one), n, n_near (number of near words) and form_n.
    """
    best_n = -F.col("best.less")
    usual = best_n >= times * F.col("n")
    known = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, best_n).alias("form_n")), "words")
    ends = roots(known.where(F.col("form").isNotNull()))
    return known.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``spelling_groups`` of the words of ``docs``, with typing errors made."""
    return spelling_groups(stored(counted_words(docs, slips=True), "words"))
