"""The corpus pipeline over made-up documents."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import corpus_pipeline

from .conftest import SCHEMA, prose


def test_documents_become_sequences(spark):
    rng = random.Random(21)
    texts = {i: prose(rng, "de" if i % 3 == 0 else "en", rng.randint(20, 200)) for i in range(400)}
    texts |= {400: texts[7], 401: texts[8], 402: None, 403: "", 404: "12 34 !"}
    # One source is small and weighs most, so its documents are repeated.
    rows = [(i, t, "de" if i % 3 == 0 else "en", "a" if i % 20 == 0 else "b", len(t or ""), "x", "y")
            for i, t in texts.items()]
    base = tempfile.mkdtemp(prefix="pipeline-")
    docs = spark.createDataFrame(rows, SCHEMA).drop("score", "size")
    docs.write.parquet(os.path.join(base, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, base).collect()
    found = {r.doc_id for r in pieces}
    assert not found & {400, 401, 402, 403, 404}  # copies, and texts without a letter

    starts = Counter(r.doc_id for r in pieces if r.start == 0)
    assert all(starts[i] == 3 for i in range(0, 400, 20)) and max(starts.values()) == 3
    together = Counter((r.sequence_id, r.doc_id) for r in pieces if r.start == 0)
    assert max(together.values()) == 1
    lengths: Counter = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths[r.sequence_id]
        lengths[r.sequence_id] += r.length
    assert all(n == 2048 or n & (n - 1) == 0 for n in lengths.values())
