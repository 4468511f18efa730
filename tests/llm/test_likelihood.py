"""Likelihoods against plain counts, a step-by-step model and numeric gradients."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktally.llm import likelihood, recurrent

from .conftest import SCHEMA, WORDS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None]


def check_base(rows, found):
    """``rows`` are (doc_id, text, held out), one per result row."""
    counts = Counter(t for _, text, held in rows if not held for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    expected = Counter()
    for doc, text, held in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        expected[doc, held, len(own), sum(counts[t] > 0 for t in own), n, round(base, 6)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                   for r in found) == expected
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_base_scores_of_odd_texts(spark, docs, texts):
    extra = [(90, "THE İ É the\x0bthe\xa0end", None, None, 0, "x", "y"), (90, "THE İ É the\x0bthe\xa0end", None, None, 0, "x", "y")]
    found = likelihood.likelihoods(docs.union(spark.createDataFrame(extra, SCHEMA)), F.col("doc_id") % 5 == 1)
    rows = [(i, t, i % 5 == 1) for i, t in [*texts.items(), *(r[:2] for r in extra)]]
    check_base(rows, found.collect())


def test_nothing_to_learn_from(none, docs, texts):
    assert likelihood.likelihoods(none, F.lit(False)).collect() == []
    check_base([(i, t, True) for i, t in texts.items()], likelihood.likelihoods(docs, F.lit(True)).collect())


def test_context_tells_more_than_frequency(spark):
    """Made-up texts in one of two languages: the model learns that they don't mix."""
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(WORDS["de" if i % 2 else "en"]) for _ in range(rng.randint(50, 200))),
             None, None, 0, "x", "y") for i in range(3000)]
    found = likelihood.likelihoods(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("doc_id") % 5 == 1)
    held = [r for r in found.collect() if r.held_out]
    better = sum(r.score > r.base_score for r in held)
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert better >= 0.99 * len(held) and gain > 0.2  # knowing the language gives log10(2) a word


def test_every_training_document_is_learned_from_once(spark, monkeypatch):
    read = []

    def averaged(docs, tasks, p, end):
        read.extend(r.doc_id for r in docs.select("doc_id").collect())
        return p

    monkeypatch.setattr(likelihood, "_averaged", averaged)
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('made up text ', id) AS text")
    likelihood.likelihoods(docs, F.col("doc_id") % 5 == 1)
    assert sorted(read) == [i for i in range(200) if i % 5 != 1]


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(4)
    p = recurrent.fresh(rng.integers(0, 60, 128 + 5).astype(float), 128)
    return {k: (v + rng.normal(0, 0.1, v.shape)).astype("f8") for k, v in p.items()}


def test_chances_of_all_ids_add_up_to_one(model):
    states = np.random.default_rng(5).uniform(-1, 1, (3, recurrent.HIDDEN))
    for h in states:
        logs = recurrent.log_chances(model, np.repeat(h[None], 133, axis=0), np.arange(133))
        assert np.exp(logs).sum() == pytest.approx(1)


def test_state_is_carried_through_whole_documents(model):
    rng = np.random.default_rng(6)
    docs = [rng.integers(0, 133, n) for n in (1, 2, 63, 64, 65, 700, 1, 128)]
    found = recurrent.scores(model, docs, end=7)
    for doc, total in zip(docs, found):
        h, last, logs = np.zeros((1, recurrent.HIDDEN)), 7, 0.0
        for token in doc:
            h = recurrent._step(model, model["embed"][[last]] @ model["enter"] + model["gate"], h)[0]
            logs += recurrent.log_chances(model, h, np.array([token]))[0]
            last = token
        assert total == pytest.approx(logs, rel=1e-5)


def test_gradients_match_differences(model):
    rng = np.random.default_rng(7)
    inputs, ids = rng.integers(0, 133, (2, 9, 3))
    starts, h = rng.random((9, 3)) < 0.2, np.zeros((3, recurrent.HIDDEN))
    grads, _, _ = recurrent.gradients(model, inputs, ids, starts, h)
    for name, value in model.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), value.shape)
        losses = []
        for change in (1e-4, -1e-4):
            moved = model | {name: value.copy()}
            moved[name][at] += change
            losses.append(recurrent.gradients(moved, inputs, ids, starts, h)[1])
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(grads[name][at], rel=1e-2), name


def test_number_of_classes_does_not_add_passes(model, monkeypatch):
    """Words of all classes are rated in one pass, and so are the classes."""
    passes, softmax = [], recurrent._softmax
    monkeypatch.setattr(recurrent, "_softmax", lambda *args: passes.append(1) or softmax(*args))
    h = np.random.default_rng(8).uniform(-1, 1, (133, recurrent.HIDDEN))
    recurrent.log_chances(model, h, np.arange(133), {k: np.zeros_like(v) for k, v in model.items()})
    assert len(passes) == 2


def test_training_follows_plain_adam(model):
    rng = np.random.default_rng(9)
    tokens, starts = rng.integers(0, 133, 3 * recurrent.WINDOW), rng.random(3 * recurrent.WINDOW) < 0.1
    p, h = {k: v.copy() for k, v in model.items()}, np.zeros((1, recurrent.HIDDEN))
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    before = np.concatenate([[7], tokens[:-1]])
    for n in (1, 2, 3):
        inputs, ids, begins = (x[(n - 1) * recurrent.WINDOW:n * recurrent.WINDOW, None] for x in (before, tokens, starts))
        grads, _, h = recurrent.gradients(p, inputs, ids, begins, h)
        size = math.sqrt(sum((g * g).sum() for g in grads.values()))
        for k, g in grads.items():
            g = g * min(1, 1 / size)
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            p[k] -= recurrent.RATE * (first[k] / (1 - 0.9 ** n)) / (np.sqrt(second[k] / (1 - 0.99 ** n)) + 1e-6)
    found = recurrent.train(model, tokens, starts, end=7)
    for k in p:
        assert found[k] == pytest.approx(p[k], rel=1e-4, abs=1e-6), k
