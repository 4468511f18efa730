"""Remove passages that repeat across documents, by runs of whole sentences.

Sentences of ``WORDS`` words or more are cut into pieces that count as
sentences of their own, at places that the words around them decide, so that a
copied passage is cut alike wherever it stands.  At every sentence, the fewest that make a run (``SENTENCES`` and ``WORDS`` at
least) are hashed together.  Runs are compared over the whole
corpus, and every sentence that a later copy of a run covers is removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import sliced
from .copies import RUNS, compared, sifted

# A run is several sentences with enough words not to recur by chance.
SENTENCES = 2
WORDS = 20
# A long sentence is cut before the word of the smallest hash among any so many.
CUT_AMONG = 12
# A place in a text is PLACE * characters + sentences before it; so is a length.
PLACE = 1 << 31
COUNTED = -1
_END = re.compile(r"[.!?\u0964\u061f\u06d4]+\s+|[\u3002\uff01\uff1f\uff61]+\s*|\n+")
# Thai, Lao, Burmese, Khmer, Chinese and Japanese set no blanks between words:
# each letter, with the marks after it, counts as one.  So do 32 characters of
# a longer word.
_DENSE = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fff\u3001-\ua4cf\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\s{_DENSE}]{{1,32}}\s*|[{_DENSE}][^\w\s]{{0,31}}\s*")
_SPACED_WORD = re.compile(r"\S{1,32}\s*")
_ANY_DENSE = re.compile(f"[{_DENSE}]")


@lru_cache(1 << 16)
def _mark(word: str) -> int:
    return crc32(word.rstrip().encode("utf-8", "replace")) << 32


def _pieces(text: str) -> Iterator[tuple[str, int]]:
    """Sentences and the pieces of long ones, with the number of words in each."""
    word = _WORD if _ANY_DENSE.search(text) else _SPACED_WORD
    ends = [m.end() for m in _END.finditer(text)]
    for a, b in zip([0, *ends], [*ends, len(text)]):
        if a == b:
            continue
        words = word.findall(text, a, b)
        if len(words) < WORDS:
            yield text[a:b], len(words)
            continue
        # Of equal hashes the last counts; the first word has nothing before it to cut off.
        marks = list(map(sub, map(_mark, words), range(len(words))))
        low = list(map(min, marks[1:], marks[2:], marks[3:], marks[4:]))
        cuts = sorted({-m % (1 << 32) for m in set(map(min, low, low[4:], low[CUT_AMONG - 4:]))})
        for i, j in zip([0, *cuts], cuts):
            end = text.index(words[0], a) if i == 0 else a
            end += len("".join(words[i:j]))
            yield text[a:end], j - i
            a = end
        yield text[a:b], len(words) - cuts[-1]


def sentences(text: str) -> list[str]:
    """The text cut after every full stop, exclamation or question mark, and line, and in long sentences."""
    return [piece for piece, _ in _pieces(text)]


def sentence_runs(text: str, least: int = SENTENCES, words: int = WORDS) -> list[tuple[int, int, int]]:
    """(first sentence, sentences, 128-bit hash) of every run; white space counts as one blank.

    Runs are the shortest that start at each sentence and that end at each, so
    those inside a passage cover all of its sentences.  A text with fewer than
    ``least`` sentences is one run if it has the words.
    """
    return _runs_of(list(_pieces(text)), least, words)


def _runs_of(pieces: list[tuple[str, int]], least: int, words: int) -> list[tuple[int, int, int]]:
    parts = [" ".join(piece.split()) for piece, _ in pieces]
    least = min(least, len(parts))
    upto = [0, *accumulate(n for _, n in pieces)]
    runs = {(i, max(i + least, bisect_left(upto, upto[i] + words))) for i in range(len(parts))}
    runs |= {(min(i - least, bisect_right(upto, upto[i] - words) - 1), i) for i in range(len(parts) + 1)}
    return [(a, b - a, xxhash.xxh3_128_intdigest(" ".join(parts[a:b]).encode("utf-8", "replace")))
            for a, b in sorted(runs) if a >= 0 and b <= len(parts)]


def _runs(least: int, words: int):
    """Runs of all texts, and a row at ``COUNTED`` with the number of sentences of each.

    Places hold characters and sentences in one number, see ``PLACE``.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows, counts = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                pieces = list(_pieces(text.as_py()))
                places = [0, *accumulate(PLACE * len(piece) + 1 for piece, _ in pieces)]
                rows += [(key >> 64, key & (1 << 64) - 1, doc, places[at], places[at + size] - places[at])
                         for at, size, key in _runs_of(pieces, least, words)]
                counts.append(len(pieces))
            high, low, doc, at, size = zip(*rows) if rows else [()] * 5
            frame = pd.DataFrame({"anchor": np.array(high, np.uint64).view(np.int64),
                                  "content": np.array(low, np.uint64).view(np.int64),
                                  "doc_id": np.array(doc, np.int64), "at": np.array(at, np.int64),
                                  "size": np.array(size, np.int64)})
            ids = batch["doc_id"].to_numpy()
            # Rows of negative size are returned by ``compared`` as they are.
            noted = pd.DataFrame({"anchor": ids, "content": 0, "doc_id": ids, "at": COUNTED, "size": -np.array(counts)})
            yield pa.RecordBatch.from_pandas(pd.concat([sifted(frame), noted[noted["size"] < 0]]), preserve_index=False)
    return found


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Cut the spans out of each text; overlapping ones count once."""
    kept, number, removed = [], [], []
    for text, runs in zip(texts.to_pylist(), spans.to_pylist()):
        known = {run["size"] for run in runs or () if run["at"] == COUNTED}
        # Rows without an id, and those that share one with another text, were not counted apart.
        number.append(known.pop() if len(known) == 1 else len(sentences(text or "")))
        parts, gone, upto = [], 0, 0
        for at, size in sorted((run["at"], run["size"]) for run in runs or () if run["at"] != COUNTED):
            if at > upto:
                parts.append(text[upto // PLACE:at // PLACE])
            gone += max(0, at + size - max(at, upto)) % PLACE
            upto = max(upto, at + size)
        kept.append(text if text is None else "".join([*parts, text[upto // PLACE:]]))
        removed.append(gone)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(number, pa.int64()), pa.array(removed, pa.int64())],
        names=["text", "n_sentences", "n_removed"])


def without_repeated_sentences(docs: DataFrame, least: int = SENTENCES, words: int = WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from text, and n_sentences and n_removed.

    The first copy by (doc_id, place) stays.  Null texts stay null, and texts
    with too few words for a run are kept whole.  Pieces of long sentences count
    as sentences.  Rows without a doc_id are returned as
    they are and count for no other; rows that share one count as one document.
    Columns that ``docs`` has under the new names are replaced.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null and text is not null")
    spans = (compared(texts.mapInArrow(_runs(least, words), RUNS)).where("anchor is null")
             .groupBy("doc_id").agg(F.collect_list(F.struct("at", "size")).alias("_spans"))
             .withColumnRenamed("doc_id", "_of"))
    cut = F.arrow_udf(_kept, "text string, n_sentences long, n_removed long")("text", "_spans")
    return (docs.join(spans, F.col("doc_id") == F.col("_of"), "left").withColumn("_cut", cut)
            .select(*(F.col("_cut.text") if c == "text" else F.col(c) for c in docs.columns
                      if c not in ("n_sentences", "n_removed")), "_cut.n_sentences", "_cut.n_removed"))
