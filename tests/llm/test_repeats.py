"""Repeated strings and sentences against walks over all documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clicktally.llm import repeats, sentences
from clicktally.llm.suffixes import suffix_order


def expected(texts, length=100):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = True
            seen.add(data[p:p + length])
        runs = int(np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), int(gone.sum()), runs)
    return out


def test_suffix_order_sorts_to_the_depth():
    rng = np.random.default_rng(0)
    for _ in range(400):
        s = rng.integers(1, rng.integers(2, 5), rng.integers(1, 60))
        depth = int(rng.integers(1, 30))
        order = suffix_order(s, depth)
        assert sorted(order) == list(range(len(s)))
        parts = [tuple(s[i:i + depth]) for i in order]
        assert parts == sorted(parts)


@pytest.mark.parametrize("group_runs", [repeats.GROUP_RUNS, 1])
def test_repeated_bytes_are_removed(docs, texts, monkeypatch, group_runs):
    # A limit of one run per group sends all shared runs the way of crowded ones.
    monkeypatch.setattr(repeats, "GROUP_RUNS", group_runs)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.without_repeats(docs).collect()}
    assert got == expected(texts)


def test_cleaned_documents_keep_their_columns(docs, texts, none):
    want = {i: k.decode("utf-8", "ignore") for i, (k, n, _) in expected(texts).items() if k or not n}
    rows = repeats.cleaned(docs).collect()
    assert {r.doc_id: r.text or "" for r in rows} == want
    assert all(r.score == "mine" and r.n_chars == len(r.text or "") for r in rows)
    assert repeats.cleaned(none).columns == none.columns and repeats.cleaned(none).count() == 0


def test_repeated_sentences_are_removed(docs, texts, none):
    seen, want = set(), {}
    for i in sorted(texts):
        parts = sentences.sentences(texts[i] or "")
        gone = [False] * len(parts)
        for at, size, key in sentences.sentence_runs(texts[i] or ""):
            if key in seen:
                gone[at:at + size] = [True] * size
            seen.add(key)
        want[i] = None if texts[i] is None else "".join(p for p, g in zip(parts, gone) if not g)
    rows = sentences.without_repeated_sentences(docs).collect()
    assert {r.doc_id: r.text for r in rows} == want
    assert want[70] == "" and len(want[65]) < len(texts[65]) - 300  # a copy, and a shared passage
    assert sentences.without_repeated_sentences(none).count() == 0


def test_long_sentences_are_removed_like_several(spark):
    # Made-up texts without a sentence end inside: copies, and a passage between other words.
    rng = np.random.default_rng(1)

    def words(n):
        return " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n))

    def signs(n):
        return "".join(map(chr, rng.integers(0x4e00, 0x9000, n)))
    line, passage, chinese, shared, token = words(60), words(60), signs(80), signs(60), "".join(rng.choice(list("abcdefgh"), 900))
    short = words(19)
    texts = [line, line, f"{words(30)} {passage} {words(30)}", f"{words(7)} {passage} {words(41)}", chinese, chinese,
             signs(30) + shared + signs(30), signs(9) + shared + signs(44), token, token, short, short]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in sentences.without_repeated_sentences(docs).collect()}
    assert all(kept[i] == texts[i] for i in (0, 2, 4, 6, 8, 10, 11))
    assert kept[1] == kept[5] == kept[9] == ""
    assert len(kept[3].split()) <= 108 - 30 and set(kept[3].split()) >= set(texts[3].split()) - set(passage.split())
    assert len(kept[7]) <= 113 - 30 and set(kept[7]) >= set(texts[7]) - set(shared)


def test_sentences_match_a_walk_over_made_up_ones(spark):
    """Twelve words a sentence, so any two in a row are a run."""
    rng = random.Random(12)
    said = [" ".join("".join(rng.choice("abcdeu") for _ in range(6)) for _ in range(12)) + rng.choice([". ", "!\n"])
            for _ in range(40)]
    texts = {i: [rng.randrange(40) for _ in range(rng.choice([1, 3, 12, 30]))] for i in range(60)}
    rows = [(i, "".join(said[n] for n in ns)) for i, ns in texts.items()]
    found = sentences.without_repeated_sentences(
        spark.createDataFrame([*rows, rows[7], (None, rows[8][1])], "doc_id long, text string").repartition(4))
    seen, expected = set(), {}
    for i, ns in texts.items():
        gone = set()
        for at, run in enumerate(zip(ns, ns[1:]) if len(ns) > 1 else []):
            if run in seen:
                gone |= {at, at + 1}
            seen.add(run)
        expected[i] = ("".join(said[n] for at, n in enumerate(ns) if at not in gone), len(ns), len(gone))
    expected[None] = (rows[8][1], len(texts[8]), 0)
    found = found.collect()
    assert len(found) == 62
    for r in found:
        assert (r.text, r.n_sentences, r.n_removed) == expected[r.doc_id], r.doc_id
