"""Token alignment against whole texts encoded at once."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from clicktally.llm import alignment

from .conftest import SCHEMA, prose

ODD = ["<s>a</s> <unk>", "<|endoftext|> x", "tail  \n\n", " \r\n\tx\r\ny", "a\xa0\xa0\n\nb", "one▁two ▁ three", "日本語 のテキスト。 文",
       "é \U0001f600‍\U0001f525", "①②\x00③", "x　 y \nz", "ﬁ ﬂ\x85 q", "a" * 3000, " ", "\n", "don't  STOP"]


@pytest.fixture(scope="module")
def whole():
    """Function from a text to its ids of A, ids of B, groups and links, by the tokens' bytes."""
    a_path, b_path = alignment.tokenizer_paths()
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    letters = alignment.byte_letters()
    assert decoders.ByteLevel().decode(["Ġ", "Ã", "©"]) == " é" and letters["Ġ"] == 32

    def ends(tokens):
        at, out = 0, {}
        for k, token in enumerate(tokens, 1):
            at += len(token)
            out[at] = k
        return out

    def one(text):
        if not text:
            return [], [], "", []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            return [], [], "", []
        groups, links, i, j = [], [], 0, 0
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        for end in sorted(ends_a.keys() & ends_b.keys()):
            k, m = ends_a[end], ends_b[end]
            groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
            links.append((ids_a[k - 1], ids_b[m - 1]))
            i, j = k, m
        return ids_a, ids_b, ";".join(groups), links

    return one


@pytest.fixture(scope="module")
def sample(texts):
    rng = random.Random(3)
    marks = "ab Z9.,'\n\t\r\xa0é▁世　-"
    noise = ["".join(rng.choice(marks) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    return dict(enumerate([None, "", *ODD, *noise, *(t for t in texts.values() if t and len(t) < 2000), prose(rng)]))


def test_matches_whole_texts(spark, sample, whole):
    """Also with repeated rows, which count again in every total."""
    rows = [(i, t, None, None, 0, "x", "y") for i, t in [*sample.items(), (5, sample[5])]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = {i: whole(t) for i, t in sample.items()}
    pairs = Counter(p for i, *_ in rows for p in expected[i][3])
    best = Counter()
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    found = alignment.token_agreement(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        a, b, groups, links = expected[row.doc_id]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert row.asDict() == {
            "doc_id": row.doc_id, "n_a": len(a), "n_b": len(b), "n_groups": len(links), "groups_sha256": digest,
            "n_links": len(links), "n_best": sum(pairs[p] == best[p[1]] for p in links),
            "count_sum": sum(pairs[p] for p in links)}, sample[row.doc_id]


def test_groups_hold_every_token(docs):
    found = alignment.aligned(docs).where(F.col("n_a") > 0)
    tokens = F.size(F.split("groups", "[,;|]")).cast("long")
    assert found.count() > 70
    assert found.where(tokens != F.col("n_a") + F.col("n_b")).isEmpty()


def test_no_documents(none):
    assert alignment.token_agreement(none).collect() == []


def test_tokenizer_files_come_from_the_environment(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/somewhere")
    assert all(os.path.dirname(p) == "/somewhere" for p in alignment.tokenizer_paths())
