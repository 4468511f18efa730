"""Time-to-live dedup of ids that are reused very often, against a record-by-record walk."""

from __future__ import annotations

import random

from clicktally.operators import dedup


def walk(rows, ttl):
    last, rank, out = {}, {}, []
    for seq, event, ts in sorted(rows):
        if event not in last or ts > last[event] + ttl:
            last[event], rank[event] = ts, rank.get(event, 0) + 1
            out.append((seq, event, ts, rank[event]))
    return out


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rng, rows = random.Random(9), []
    for i in range(1500):  # made-up reuse: one id moves on steadily, the others jump about
        rows += [(4 * i, "steady", 20 * i + rng.randint(0, 30)), (4 * i + 1, "wild", rng.randint(-10 ** 6, 10 ** 6)),
                 (4 * i + 2, f"few-{i % 400}", rng.randint(0, 60)), (4 * i + 3, "equal", 10 * (i // 3))]
    rows += [(10 ** 6, "edge", 2 ** 63 - 5), (10 ** 6 + 1, "edge", 2 ** 63 - 1), (10 ** 6 + 2, "low", -2 ** 63),
             (10 ** 6 + 3, "low", 2 ** 63 - 1)]
    stored, reliable = [], dedup.reliable
    monkeypatch.setattr(dedup, "reliable", lambda df: stored.append(1) or reliable(df))
    df = spark.createDataFrame(rows, "seq long, event_id string, click_ts long").repartition(6)
    found = sorted(map(tuple, dedup.ttl_dedup(df, 10, order=["seq"]).select(
        "seq", "event_id", "click_ts", "copy_rank").collect()))
    assert found == walk(rows, 10)
    assert max(r[3] for r in found) > 1000 and len(stored) < 30
