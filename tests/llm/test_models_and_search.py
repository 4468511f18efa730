"""Learned models on held-out documents, exact search, and web revisits."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktally.llm import jobs, language, quality, revisits, search

from .conftest import prose


def test_languages_of_documents_not_learned_from(spark, small_dir):
    truth = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    rows = jobs.predict_languages(spark, small_dir).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_texts_without_letters_have_no_language(docs, texts, none):
    found = {r.doc_id: r for r in language.identified(docs, language.learn(docs)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {73, 74, 75, 78, 80}
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language.with_language(docs)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {"mine"}
    assert language.with_language(none).count() == 0


def test_texts_stay_if_no_language_is_known(docs, texts):
    kept = language.with_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.doc_id for r in kept.collect()} == set(texts) - {73, 74, 75, 78, 80}


def test_quality_of_documents_not_learned_from(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet")).select("doc_id", "quality")
    rows = jobs.rate_quality(spark, base).join(labels, "doc_id").where("held_out").collect()
    for wanted in (0, 1):
        assert np.mean([r.predicted == wanted for r in rows if r.quality == wanted]) > 0.9


def test_quality_without_labels(docs, none):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    known = quality.with_statistics(docs)
    assert quality.learn(known, labels) is None
    assert {r.score for r in quality.rated(known, None).collect()} == {0.5}
    assert quality.with_statistics(none).count() == 0


@pytest.mark.parametrize("shard_rows", [1000, 3])
def test_top_matches_equal_a_full_comparison(spark, shard_rows):
    rng = random.Random(2)
    rows = {i: [rng.choice([-0.5, 0.25, 0.1, 1.0]) for _ in range(4)] for i in range(90)}
    odd = {90: None, 91: [None, 1.0, 1.0, 1.0], 92: [float("nan")] * 4, 93: [float("inf")] * 4, 95: [3e38, 1.0, 0.0, 0.0]}
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows.items(), *odd.items(), (5, rows[5])]],
                                  "vec_id long, embedding array<double>, score string")
    got = search.top_matches(table, F.col("vec_id") % 10 == 0, shard_rows=shard_rows, block_rows=4)
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in (rows | {95: odd[95]}).items()}
    limit = 2**63 - 1

    def score(a, b):
        return max(1 - 2**63, min(limit, sum(x * y for x, y in zip(whole[a], whole[b]))))
    want = {(q, n + 1, c, score(q, c)) for q in range(0, 90, 10)
            for n, c in enumerate(sorted((c for c in whole if c != q), key=lambda c: (-score(q, c), c))[:5])}
    assert {tuple(r) for r in got.collect()} == want
    assert search.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_revisits_get_the_latest_earlier_response(spark, monkeypatch):
    # Made-up captures: the same page under two spellings, and a small chunk size.
    monkeypatch.setattr(revisits, "CHUNK_ROWS", 2)
    day = dt.datetime(2026, 1, 1)
    ok, same = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nETag: {}\r\nAge: 1\r\n\r\n", "HTTP/1.1 304 Not Modified\r\n{}\r\n\r\n"
    rows = [("r1", "response", "http://A.org/x#top", 1, ok.format('"one"'), "first"),
            ("r2", "response", "https://a.org:443/x", 3, ok.format('"two"'), "second"),
            ("r3", "response", "https://a.org/x", 9, "HTTP/1.1 404 Not Found\r\n\r\n", "gone"),
            ("v0", "revisit", "http://a.org/x", 1, same.format('ETag: "one"'), None),
            ("v1", "revisit", "http://a.org/x", 2, same.format('ETag: W/"one"\r\nAge: 7\r\nContent-Type: text/plain'), None),
            ("v2", "revisit", "http://a.org/x", 10, same.format('ETag: "two"'), None),
            ("v3", "revisit", "http://a.org/x", 11, same.format('ETag: "one"'), None),
            ("v4", "revisit", "http://a.org/x", 12, same.format("Server: s"), None),
            ("v5", "revisit", "http://a.org/y", 12, None, None), (None, "revisit", None, 1, None, None)]
    table = spark.createDataFrame([(i, t, u, day + dt.timedelta(minutes=m), h, b, 0) for i, t, u, m, h, b in rows],
                                  "record_id string, type string, url string, time timestamp, head string, body string, outcome int")
    got = {r.record_id: r for r in revisits.resolved(table).collect()}
    assert {i: (r.outcome, r.source_id, r.body) for i, r in got.items()} == {
        "v0": ("no_response", None, None), "v1": ("resolved", "r1", "first"), "v2": ("resolved", "r2", "second"),
        "v3": ("changed", "r2", None), "v4": ("unconfirmed", "r2", None)}
    assert got["v1"].head == 'HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nETag: W/"one"\r\nAge: 7\r\n\r\n'
    assert revisits.resolved(table.limit(0)).count() == 0


def test_statistics_of_long_and_empty_texts():
    rows = quality.statistics([b"", prose(random.Random(1), words=200_000).encode()])
    assert np.isfinite(rows).all()
