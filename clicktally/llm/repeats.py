"""Remove long byte strings that already occurred earlier, by suffix sorting.

A string of ``LENGTH`` bytes that starts anywhere in the corpus is found again
wherever it repeats.  Suffixes are dealt to tasks by an anchor: of all
``GRAM``-byte pieces of a string, the leftmost with the smallest hash.  Equal
strings have equal anchors, so all copies of a string reach one group; and
neighbouring strings mostly share an anchor, so they travel as one run.

1. Every run's anchor and content hash are sorted.  A run that equals an
   earlier one is a copy.  Runs that share their anchor with another text, and
   so may overlap it in part, go on to step 2.
2. Their text is cut out and sorted by suffix (the difference-cover algorithm
   of :mod:`.suffixes`) within each anchor's group, and neighbours in that
   order that agree in ``LENGTH`` bytes are the same string.
3. Documents lose every byte that some copied string covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import sliced, stored, whole_groups
from .copies import RUNS, compared, joined, sifted
from .suffixes import suffix_order

LENGTH = 100
GRAM = 24
# Runs of one anchor that are sorted together; beyond it they are cut up.
GROUP_RUNS = 1500
# Bytes whose anchors or suffixes are worked out at a time.
SLICE = 1 << 22
SORT_BYTES = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xFFFFFF)


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as an integer; zeros follow the end."""
    held = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ascontiguousarray(np.lib.stride_tricks.as_strided(held, (len(data), 8), (1, 1))).view("<u8")[:, 0]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchored_runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of each run of strings with one anchor, and the anchor's hash."""
    at, size, anchor = [], [], []
    for base in range(0, len(text) - length + 1, SLICE):
        data = np.frombuffer(text, np.uint8, min(SLICE + length - 1, len(text) - base), base)
        words, grams = words_at(data), len(data) - GRAM + 1
        hashed = np.zeros(grams, np.uint64)
        for k in range(0, GRAM, 8):
            hashed = (hashed ^ words[k:k + grams]) * _MIX
            hashed ^= hashed >> np.uint64(32)
        placed = (hashed & ~_PLACE) | np.arange(grams, dtype=np.uint64)
        least = sliding_minimum(placed, length - GRAM + 1)
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        at.append(start + base)
        size.append(np.diff(np.append(start, len(least))))
        anchor.append(hashed[(least[start] & _PLACE).astype(np.int64)])
    if not at:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(at), np.concatenate(size), np.concatenate(anchor)


def _hashed(parts: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, parts), np.uint64, len(parts)).view(np.int64)


def _all_runs(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            columns = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py().encode("utf-8", "replace")
                at, size, anchor = anchored_runs(text, length)
                ends = (at + size + length - 1).tolist()
                columns.append((anchor.view(np.int64), _hashed([text[a:b] for a, b in zip(at.tolist(), ends)]),
                                np.full(len(at), doc), at, size))
            if columns:
                frame = pd.DataFrame(dict(zip(("anchor", "content", "doc_id", "at", "size"),
                                              map(np.concatenate, zip(*columns)))))
                yield pa.RecordBatch.from_pandas(sifted(frame), preserve_index=False)
    return runs


def _cut_out(length: int, single: bool):
    """Texts and their wanted runs to rows of runs with their bytes.

    With ``single``, each string is a run of its own, known by its content.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            for doc, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"].to_pylist()):
                text = text.as_py().encode("utf-8", "replace")
                for run in runs:
                    at, size = run["at"], run["size"]
                    if single:
                        rows += [(doc, p, 1, text[p:p + length]) for p in range(at, at + size)]
                    else:
                        rows.append((doc, at, size, text[at:at + size + length - 1], run["anchor"]))
            if not rows:
                continue
            doc, at, size, part, *anchor = zip(*rows)
            if single:
                wide = [xxhash.xxh3_128_intdigest(p) for p in part]
                low, high = (np.array([w >> s & (1 << 64) - 1 for w in wide], np.uint64).view(np.int64)
                             for s in (0, 64))
                frame = pd.DataFrame({"anchor": low, "content": high, "doc_id": doc, "at": at, "size": size})
                yield pa.RecordBatch.from_pandas(sifted(frame), preserve_index=False)
            else:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[0], pa.int64()), pa.array(doc, pa.int64()), pa.array(at, pa.int64()),
                     pa.array(part, pa.binary())], names=["anchor", "doc_id", "at", "part"])
    return cut


def repeated_starts(parts: list[bytes], doc: np.ndarray, at: np.ndarray, length: int) -> tuple:
    """doc_id and start of every string in ``parts`` that also starts earlier.

    The parts are laid end to end and sorted by suffix.  Only strings that lie
    within one part count, and of equal ones the first by (doc_id, start) stays.
    """
    size = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(parts)), size)
    inside = np.arange(len(data)) - begin[owner]
    order = suffix_order(data.astype(np.int64) + 1, length)
    order = order[inside[order] <= size[owner[order]] - length]
    words = words_at(data)
    equal = np.ones(max(0, len(order) - 1), dtype=bool)
    for k in [*range(0, length - 7, 8), length - 8]:  # adjacent prefixes, eight bytes at a time
        w = words[order + k]
        equal &= w[1:] == w[:-1]
    group = np.cumsum(np.append([0], ~equal)) if len(order) else order
    docs, starts = doc[owner[order]], at[owner[order]] + inside[order]
    place = np.lexsort((starts, docs, group))
    docs, starts, group = docs[place], starts[place], group[place]
    first = np.searchsorted(group, group)
    later = (docs != docs[first]) | (starts != starts[first])
    return docs[later], starts[later]


def _suffix_sorted(length: int):
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "anchor", SORT_BYTES // (2 * length)):
            doc, at = repeated_starts(frame["part"].tolist(), frame["doc_id"].to_numpy(),
                                      frame["at"].to_numpy(), length)
            yield joined(pd.DataFrame({"doc_id": doc, "at": at, "size": 1}).drop_duplicates())
    return found


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of starts (doc_id, at, size) of strings that also start earlier."""
    spans = "doc_id long, at long, size long"
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        (F.octet_length("text") >= length) & F.col("doc_id").isNotNull())
    found = stored(compared(texts.mapInArrow(_all_runs(length), RUNS)), "runs")
    asked = found.where("anchor is not null")
    large = (asked.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"))
             .where(F.col("runs") > GROUP_RUNS).select("anchor", F.lit(True).alias("large")))
    asked = stored(asked.join(large, "anchor", "left"), "shared-runs")

    def with_text(runs: DataFrame) -> DataFrame:
        wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "size")).alias("runs"))
        return texts.join(wanted, "doc_id")

    sorted_runs = (with_text(asked.where("large is null"))
                   .mapInArrow(_cut_out(length, False), "anchor long, doc_id long, at long, part binary")
                   .repartition("anchor").sortWithinPartitions("anchor")
                   .mapInPandas(_suffix_sorted(length), spans))
    out = found.where("anchor is null").drop("anchor").unionByName(sorted_runs)
    if asked.where("large").head(1):
        single = with_text(asked.where("large")).mapInArrow(_cut_out(length, True), RUNS)
        out = out.unionByName(compared(single).where("anchor is null").drop("anchor"))
    return stored(out, "repeats")


def _remaining(length: int, as_text: bool):
    """A text without its repeats: the bytes kept, and what was removed.

    ``as_text`` gives a string instead, without characters that a cut split.
    """
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, number = [], [], []
        for text, runs in zip(texts, spans.to_pylist()):
            text = (text.as_py() or "").encode("utf-8", "replace")
            parts, end, count = [], 0, 0
            for run in sorted(runs or (), key=lambda r: r["at"]):
                if run["at"] > end or not count:
                    parts.append(text[end:run["at"]])
                    count += 1
                end = max(end, run["at"] + run["size"] + length - 1)
            parts.append(text[end:])
            rest = b"".join(parts)
            kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
            removed.append(len(text) - len(rest))
            number.append(count)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(number, pa.int64())],
            names=["kept", "n_removed", "n_spans"])
    return F.arrow_udf(cut, f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")


def without_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """``docs`` with kept (the remaining bytes, or text), n_removed and n_spans.

    A byte goes if a string of ``length`` bytes covers it that also starts
    earlier: in a document with a smaller doc_id, or before it in the same one.
    Strings are judged on the whole input and never cross documents.  Null and
    short texts are kept as they are (null as no bytes).  Rows without a doc_id
    neither lose text nor count as earlier; rows that share one count as one
    document.  Columns that ``docs`` has under the new names are replaced.
    """
    spans = (repeated_strings(docs, length).groupBy("doc_id")
             .agg(F.collect_list(F.struct("at", "size")).alias("_spans"))
             .withColumnRenamed("doc_id", "_of"))
    marked = docs.join(spans, F.col("doc_id") == F.col("_of"), "left")
    new = ["kept", "n_removed", "n_spans"]
    return (marked.withColumn("_cut", _remaining(length, as_text)("text", "_spans"))
            .select(*(c for c in docs.columns if c not in new), *(f"_cut.{c}" for c in new)))


def cleaned(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeats cut from text, and n_chars to match.

    Documents of which nothing is left go.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    rest = without_repeats(rows, length, as_text=True).where("n_removed = 0 or kept != ''")
    cut = F.col("n_removed") > 0
    new = {"text": F.when(cut, F.col("kept")).otherwise(F.col("text")),
           "n_chars": F.when(cut, F.length("kept").cast("bigint")).otherwise(F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return rest.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
