"""Align the tokens that two tokenizers give one text.

Both tokenizers cut the same bytes, a blank and then the text.  Where a token
of each ends at the same byte, the text falls into groups, and the two tokens
that end there are linked.  Over a corpus, the links of a token show which
tokens of the other vocabulary stand for it.

Tokens are placed by their own bytes, which add up to the text's.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import sliced, stored

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# A worker forgets its aligned words once they hold this many characters.
KNOWN_CHARS = 4_000_000
SLICE_BYTES = 4_000_000
ENCODED_AT_ONCE = 10_000

# Neither tokenizer joins a character with a blank or line end after it, unless
# that character is white space too.  White space is as Unicode defines it.
_SPACE = "\t\n\v\f\r \x85\xa0  -     　"
_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[ \n])")
_workers: dict[tuple[str, str], Aligner] = {}

COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for their own byte; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece model (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_path)
        letters = byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(letters[c] for c in token)
        size = self.b.get_piece_size()
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(size)))]
        self.pairs = self._possible_pairs()
        self.known: dict[str, tuple | None] = {}
        self.held = 0

    def _possible_pairs(self) -> np.ndarray:
        """Every pair that can be linked, as a * (size of B) + b, in order.

        Of two tokens that end together, one's bytes end the other's, so the
        vocabularies bound the number of pairs, however large a corpus is.
        """
        size, found = len(self.bytes_b), set()
        ids_a, ids_b = {}, {}
        for ids, tokens in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            for i, token in enumerate(tokens):
                ids.setdefault(token, []).append(i)
        for token, own in ids_a.items():
            for k in range(len(token)):
                found.update(a * size + b for b in ids_b.get(token[k:], ()) for a in own)
        for token, own in ids_b.items():
            for k in range(1, len(token)):
                found.update(a * size + b for a in ids_a.get(token[k:], ()) for b in own)
        return np.array(sorted(found), np.int64)

    def _align(self, parts: list[str]) -> list[tuple | None]:
        """(groups, links, tokens of A, tokens of B, number of groups) of each part.

        None where a tokenizer's tokens don't give the part's bytes back.
        """
        lead = [part[:1] == " " for part in parts]  # B sets a blank before every text
        coded_b = self.b.encode([p[x:] for p, x in zip(parts, lead)], out_type=int, num_threads=1)
        out, keys, size = [], [], len(self.bytes_b)
        for part, x, a, b in zip(parts, lead, self.a.encode_batch(parts, add_special_tokens=False), coded_b):
            ids_a, ids_b, raw = a.ids, b if x else b[1:], part.encode("utf-8", "surrogatepass")
            tokens_a, tokens_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
            if b"".join(tokens_a) != raw or b"".join(tokens_b) != raw:
                out.append(None)
                continue
            place = {end: k for k, end in enumerate(accumulate(map(len, tokens_b)), 1)}
            groups, i, j = [], 0, 0
            for k, end in enumerate(accumulate(map(len, tokens_a)), 1):
                m = place.get(end)
                if m:
                    groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
                    keys.append(ids_a[k - 1] * size + ids_b[m - 1])
                    i, j = k, m
            out.append((";".join(groups), len(groups), len(ids_a), len(ids_b)))
        links = np.searchsorted(self.pairs, np.array(keys, np.int64)).astype("<i4").tobytes()
        at = 0
        for k, found in enumerate(out):
            if found:
                groups, n, n_a, n_b = found
                out[k] = (groups, links[at:at + 4 * n], n_a, n_b, n)
                at += 4 * n
        return out

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """(tokens of A, tokens of B, groups, their text, links) of each whole text."""
        cut = [_CUT.split(" " + t) if t else [] for t in texts]
        new = list({part for parts in cut for part in parts}.difference(self.known))
        for at in range(0, len(new), ENCODED_AT_ONCE):
            some = new[at:at + ENCODED_AT_ONCE]
            self.known.update(zip(some, self._align(some)))
        self.held += sum(map(len, new))
        for text, parts in zip(texts, cut):
            found = [self.known[part] for part in parts]
            if None in found:  # tokens may then span the cuts
                found = [x for x in self._align([" " + text]) if x]
            if not found:
                yield 0, 0, 0, "", b""
                continue
            groups, links, n_a, n_b, n = zip(*found)
            yield sum(n_a), sum(n_b), sum(n), ";".join(groups), b"".join(links)
        if self.held > KNOWN_CHARS:
            self.known.clear()
            self.held = 0


def aligner(byte_path: str, piece_path: str) -> Aligner:
    """This process's aligner for two tokenizer files, loaded once."""
    key = (byte_path, piece_path)
    if key not in _workers:
        _workers[key] = Aligner(*key)
    return _workers[key]


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES)


def aligned(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Token groups and links of every document.

    Per row: doc_id, n_a, n_b (tokens), n_groups, groups (``a1,a2|b1;a3|b2,b3``:
    ids of both tokenizers in order) and links (one 32-bit number of a token
    pair per group).  Texts that are null or empty, or that a tokenizer changes,
    have no tokens.  Repeated rows stay repeated; other columns are ignored.
    ``folder`` holds the tokenizer files on every worker, $TOKENIZER_DIR if None.
    """
    paths = tokenizer_paths(folder)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*paths)
        for part in sliced(batches, SLICE_BYTES):
            n_a, n_b, n, groups, links = zip(*own.align(part["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, pa.int64()) for c in (n_a, n_b, n)),
                 pa.array(groups, pa.string()), pa.array(links, pa.binary())],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, COLUMNS)


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a binary column in one array, and how many each row has."""
    sizes = np.array(pa.compute.fill_null(pa.compute.binary_length(column), 0)) // 4
    return np.frombuffer(b"".join(column.to_pylist()), "<i4"), sizes


def pair_counts(linked: DataFrame, pairs: int) -> np.ndarray:
    """How many links of the whole corpus hold each of the possible pairs.

    Every task counts on its own, so the shuffle carries at most one row per
    task and pair, and the result is as long as the list of possible pairs.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(pairs, np.int64)
        for batch in batches:
            total += np.bincount(_links(batch["links"])[0], minlength=pairs)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    found = (linked.select("links").mapInArrow(counted, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(pairs, np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts


def with_agreement(linked: DataFrame, folder: str | None = None) -> DataFrame:
    """Replace ``links`` by what the corpus says about them.

    n_links counts a document's links, n_best those whose pair is linked as
    often as any pair of its B token (ties included), and count_sum adds up how
    often the corpus holds each link's pair.  ``linked`` is read twice, so it
    should be a stored table.
    """
    own = aligner(*tokenizer_paths(folder))
    counts = pair_counts(linked, len(own.pairs))
    token = own.pairs % len(own.bytes_b)
    most = np.zeros(len(own.bytes_b), np.int64)
    np.maximum.at(most, token, counts)
    best = counts == most[token]

    def judged(links: pa.Array) -> pa.Array:
        pair, sizes = _links(links)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[pair])])[ends]) for x in (best, counts)]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (sizes, *sums)],
                                          names=["n_links", "n_best", "count_sum"])

    judge = F.arrow_udf(judged, "n_links long, n_best long, count_sum long")
    return (linked.withColumn("_found", judge("links"))
            .select(*[c for c in linked.columns if c != "links"], "_found.*"))


def token_agreement(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, groups_sha256 ('' without tokens),
    n_links, n_best and count_sum; see ``aligned`` and ``with_agreement``."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    linked = aligned(docs, folder).withColumn("groups_sha256", digest).drop("groups")
    return with_agreement(stored(linked, "links"), folder)
