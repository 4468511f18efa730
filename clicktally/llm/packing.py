"""Pack tokenised documents into training sequences along a space-filling curve.

Each document's tokens are counted into a hashed vector, which is projected to
three dimensions.  The Hilbert curve through that space gives a sort key under
which similar documents lie close together.  Documents are range-sorted by it
and laid end to end, and every ``SEQUENCE`` tokens make a sequence, so that
neighbours on the curve share sequences and no room is lost.
"""

from __future__ import annotations

import math
import os
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import sliced, stored

SEQUENCE = 2048
END = 1
TOKENIZER = "word_bpe_49k.json"
FEATURES = 64
DIMENSIONS = 3
BITS = 16
# At most so many tasks pack, however many tokens there are.
MAX_TASKS = 20_000
# Tokens that one task packs, and the words whose ids a task remembers.
TASK_TOKENS = 4_000_000
KNOWN_WORDS = 1_200_000
MARKS = ".,;:!?*#$%&"
SLICE_BYTES = 4_000_000

_MARKED = r"(?s)^(?P<stem>.*[A-Za-z])(?P<marks>[" + MARKS + "]+)$"
_workers: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    This gives the tokenizer's own ids as long as no token spans white space,
    or a letter and one of ``MARKS`` after it.  That holds for vocabularies of
    words and marks, which drop white space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pc.dictionary_encode(words.flatten())
        # Each distinct word is a stem and the marks after it, which may be none.
        cut = pc.extract_regex(coded.dictionary, _MARKED)
        stems = pc.coalesce(pc.struct_field(cut, "stem"), coded.dictionary)
        if self.folds:
            stems = pc.if_else(pc.match_substring_regex(stems, "^[A-Za-z]+$"), pc.ascii_lower(stems), stems)
        parts = pc.dictionary_encode(pa.concat_arrays([stems, pc.fill_null(pc.struct_field(cut, "marks"), "")]))
        ids = self._ids(parts.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pairs = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        flat = _gathered(np.frombuffer(b"".join(ids), np.uint32), sizes, pairs)
        sizes, which = sizes[pairs].reshape(-1, 2).sum(axis=1), coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return _gathered(flat, sizes, which), np.diff(ends[bounds])

    def _ids(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = [w for w in words if w not in known]
        for w, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[w] = array("I", e.ids).tobytes()
        return list(map(known.__getitem__, words))


def _gathered(flat: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Rows ``which`` of a ragged array that lies in ``flat``, end to end."""
    fan = sizes[which]
    shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(fan) - fan)
    at = np.repeat(shift, fan)
    at += np.arange(len(at))
    return flat[at]


def tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer for ``path``, loaded once."""
    if path not in _workers:
        _workers[path] = WordTokenizer(path)
    return _workers[path]


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole coordinates below 2^bits."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of ever smaller cubes
        low = bit - 1
        for i in range(n):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):  # Gray code across the coordinates
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where(x[n - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_keys(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hilbert key of each document, from its hashed token counts."""
    feature = ((ids.astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)).astype(np.int64)
    doc = np.repeat(np.arange(len(counts)) * FEATURES, counts)
    vectors = np.bincount(doc + feature, minlength=len(counts) * FEATURES).reshape(-1, FEATURES)
    share = np.sqrt(vectors / np.maximum(counts, 1)[:, None])
    plane = np.random.default_rng(7).normal(size=(FEATURES, DIMENSIONS))
    place = share @ (plane - plane.mean(axis=0))
    # Places are close to normal; the logistic function spreads them over (0, 1).
    spread = 1 / (1 + np.exp(-3 * place))
    return hilbert_key(np.minimum(spread * 2 ** BITS, 2 ** BITS - 1).astype(np.int64))


def tokenised(docs: DataFrame, path: str, keep_words: bool = False) -> DataFrame:
    """doc_id, curve (the sort key), tokens and ids (packed integers) per document."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(path)
        narrow = "<u2" if coder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for part in sliced(batches, SLICE_BYTES):
            ids, counts = coder.encode(part["text"])
            cuts = np.cumsum(counts)
            rows = [np.append(x, END).astype(narrow).tobytes() for x in np.split(ids, cuts[:-1])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(curve_keys(ids, counts)), pa.array(counts + 1),
                 pa.array([np.dtype(narrow).itemsize] * len(part), pa.int32()),
                 pa.array(rows, pa.binary())],
                names=["doc_id", "curve", "tokens", "width", "ids"])
        if not keep_words:  # workers live on, and other jobs need their memory
            coder.known.clear()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encoded, "doc_id long, curve long, tokens long, width int, ids binary")


def filled(docs: Iterator[tuple[int, np.ndarray]], size: int = SEQUENCE) -> Iterator[tuple]:
    """Cut documents laid end to end into sequences of ``size`` tokens.

    Yields (doc_id, start, ids, doc_tokens, sequence, offset) per piece.  What
    is left at the end makes sequences of falling powers of two, which need no
    padding.
    """
    waiting: deque = deque()
    held = sequence = 0

    def take(room: int) -> Iterator[tuple]:
        offset = 0
        while offset < room:
            doc_id, start, ids = waiting[0]
            n = min(room - offset, len(ids) - start)
            yield doc_id, start, ids[start:start + n], len(ids), sequence, offset
            offset += n
            if start + n == len(ids):
                waiting.popleft()
            else:
                waiting[0] = (doc_id, start + n, ids)

    for doc_id, ids in docs:
        waiting.append((doc_id, 0, ids))
        held += len(ids)
        while held >= size:
            yield from take(size)
            held, sequence = held - size, sequence + 1
    while held:
        room = 1 << (held.bit_length() - 1)
        yield from take(room)
        held, sequence = held - room, sequence + 1


def packed(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE,
           keep_words: bool = False, apart: bool = False) -> DataFrame:
    """Pieces of documents in sequences of ``size`` tokens.

    Per piece: doc_id, start (tokens of the document before it), length, ids
    (binary, unsigned little-endian 32-bit), doc_tokens, sequence_id and offset
    in the sequence.  A document's tokens are its text's, then ``END``; null
    and empty texts are that one token.  Every row is a document of its own,
    also when rows repeat.  Other columns are ignored.  The tokenizer file is
    read by every worker; by default it is ``TOKENIZER`` in $TOKENIZER_DIR.
    With ``keep_words`` workers remember words from task to task, which saves
    time and takes up to some 200 MB each.  With ``apart`` the curve is walked
    once for the first copies of all documents, once for the second ones and so
    on, so that a document that comes several times is spread over sequences.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    coded = stored(tokenised(docs, path, keep_words), "tokens")
    total = coded.agg(F.sum("tokens")).first()[0] or 0

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        rows = ((d, np.frombuffer(i, f"<u{w}")) for b in batches for d, w, i in zip(
            b["doc_id"].to_pylist(), b["width"].to_pylist(), b["ids"].to_pylist()))
        out: list[tuple] = []
        for doc, start, ids, tokens, sequence, offset in filled(rows, size):
            out.append((doc, start, len(ids), ids.astype("<u4").tobytes(), tokens, first + sequence, offset))
            if len(out) == 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    # A task holds few tokens at a time, so tasks grow once there are very many.
    tasks, place = min(MAX_TASKS, max(1, math.ceil(total / TASK_TOKENS))), ["curve", "doc_id"]
    if apart:
        # Rows without a doc_id are copies if their tokens are equal.
        same = Window.partitionBy("doc_id", F.xxhash64("ids")).orderBy("curve")
        coded, place = coded.withColumn("copy", F.row_number().over(same)), ["copy", *place]
    return (coded.select(*place, "width", "ids")
            .repartitionByRange(tasks, *place).sortWithinPartitions(*place)
            .mapInArrow(pieces, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)))
