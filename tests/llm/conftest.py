"""Small documents that the tests make up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"
WORDS = {"en": "the of and to in that was with for which from have been would their".split(),
         "de": "der die und nicht für über schön können müssen daß haben werden auch".split()}


def prose(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    """Made-up sentences of real and random words."""
    out = []
    for i in range(words):
        out.append(rng.choice(WORDS[lang]) if rng.random() < 0.6 else
                   "".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(3, 9))))
        if i % 9 == 8:
            out[-1] += "."
    return " ".join(out)


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Ids to texts: prose, copies, near copies, shared passages, and odd cases."""
    rng = random.Random(5)
    out: dict[int, str | None] = {i: prose(rng, "de" if i % 3 == 0 else "en", rng.randint(5, 150)) for i in range(60)}
    passage = prose(rng, words=70)
    for i in range(60, 70):
        out[i] = f"{prose(rng, words=30)} {passage} {prose(rng, words=20)}"
    out |= {70: out[61], 71: out[61], 72: out[62] + " end", 73: None, 74: "", 75: " \n\t", 76: "a" * 700,
            77: "ab" * 500, 78: "12 ... 34 !!", 79: prose(rng, words=4000), 80: None, 81: "Ünï cödé ✓ " * 40}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns that clash with result names."""
    rows = [(i, t, None if i % 7 == 0 else "de" if i < 60 and i % 3 == 0 else "en",
             [None, "a", "b", "b", "b"][i % 5], len(t or ""), "mine", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    """No documents."""
    return spark.createDataFrame([], SCHEMA)
