"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from clicktally.llm import spelling

from .conftest import SCHEMA


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes two words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    form, out = {}, {}
    for w, n in counts.items():
        found = sorted((x for x in counts if near(w, x)), key=lambda x: (-counts[x], x))
        form[w] = found[0] if found and counts[found[0]] >= times * n else None
        out[w] = (n, len(found), form[w], counts[form[w]] if form[w] else None)
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] += (root,)
    return out


def result(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


@pytest.fixture(scope="module")
def counts():
    """Made-up words: few letters, so that many are near and have runs of one letter."""
    rng = random.Random(11)
    words = {"".join(rng.choice("aabÿ") for _ in range(rng.randint(5, 8))) for _ in range(700)}
    out = {w: rng.choice([2, 3, 30, 400, 5000]) for w in sorted(words)}
    return out | {"lonelyword": 7, "aaaaaaaaaaaa": 2, "aaaaaaaaaaa": 20, "aaaaaaaaaa": 20, "aaaaaaaaa": 200}


def test_every_near_word_is_found_once(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert result(spelling.spelling_groups(words)) == grouped(counts)


def test_long_chains_end_at_their_root(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(70)], "word string, form string")
    assert {(r.word, r.root) for r in spelling.roots(forms).collect()} == {(f"w{i}", "w70") for i in range(70)}


def test_words_of_documents(spark, docs, texts):
    """Typing errors are made by a checksum of document and run; odd texts have no words."""
    extra = {100: "Übermäßig ÜBERMÄSSIG übermäßig Ab×cd÷efg ab×CD÷efg", 101: "abcdefg" * 200 + " " + "abcdefg" * 200}
    rows = [(i, t, None, None, 0, "x", "y") for i, t in extra.items()]
    rows += [(None, "nameless nameless", None, None, 0, "x", "y")] * 2
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts: Counter = Counter()
    for doc, text in [*texts.items(), *extra.items(), *[("", "nameless nameless")] * 2]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert len(counts) > 20
    found = spelling.spelling_variants(docs.union(spark.createDataFrame(rows, SCHEMA)))
    assert result(found) == grouped(counts)


def test_no_documents(none):
    assert spelling.spelling_variants(none).collect() == []
