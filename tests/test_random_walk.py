"""Random clicks against a record-by-record walk of the same rules.

Small id pools make hot ids with many copies; eight arrival blocks make the
running values cross block boundaries.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from clicktally.operators.dedup import first_arrivals, ttl_dedup
from clicktally.operators.lateness import split_late
from clicktally.operators.ordered import arrival_blocks, running_count_by_key

# 2024-01-01T00:00:00Z in epoch milliseconds.
B = 1704067200000
ORDER = ["ingest_ts", "src_partition", "src_offset"]

clicks = st.lists(
    st.tuples(st.integers(0, 6),               # id from a small pool
              st.integers(0, 2),               # ad
              st.integers(-200_000, 1_500_000),  # click time offset, ms
              st.integers(0, 1_800_000)),      # arrival offset, ms
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(f"e{i}", f"ad-{a}", B + t, dt.datetime.fromtimestamp((B + arr) / 1000, dt.timezone.utc),
             n % 3, n) for n, (i, a, t, arr) in enumerate(rows)]
    return spark.createDataFrame(
        data, "event_id string, ad_id string, click_ts bigint, ingest_ts timestamp, "
              "src_partition int, src_offset bigint")


def _walk(records, ttl):
    anchor: dict = {}
    stream_time = None
    kept, accepted = [], []
    for r in records:
        if r[0] in anchor and (ttl is None or not r[2] > anchor[r[0]] + ttl):
            continue
        anchor[r[0]] = r[2]
        kept.append(r)
        end = r[2] - r[2] % 60_000 + 60_000
        if stream_time is None or end > stream_time:
            accepted.append(r)
        stream_time = r[2] if stream_time is None else max(stream_time, r[2])
    return kept, accepted


def _arrival(df):
    rows = [(r["event_id"], r["ad_id"], r["click_ts"], r["ingest_ts"], r["src_partition"], r["src_offset"])
            for r in df.collect()]
    return sorted(rows, key=lambda r: (r[3], r[4], r[5]))


@settings(max_examples=12, deadline=None)
@given(clicks)
def test_ttl_dedup_and_closure_match_the_walk(spark, rows):
    df = _frame(spark, rows)
    kept, accepted = _walk(_arrival(df), 600_000)
    got_kept = ttl_dedup(df, 600_000, "event_id", ORDER, "click_ts", "copy_rank").drop("copy_rank")
    timed = split_late(got_kept, 0, ORDER)
    assert sorted(r["src_offset"] for r in got_kept.collect()) == sorted(r[5] for r in kept)
    assert sorted(r["src_offset"] for r in timed.where("accepted").collect()) == \
        sorted(r[5] for r in accepted)


@settings(max_examples=12, deadline=None)
@given(clicks)
def test_first_arrivals_and_running_counts_match_the_walk(spark, rows):
    df = _frame(spark, rows)
    kept, _ = _walk(_arrival(df), None)
    firsts = first_arrivals(df, "event_id", ORDER)
    assert sorted(r["src_offset"] for r in firsts.collect()) == sorted(r[5] for r in kept)
    expected, seen = {}, Counter()
    for r in kept:
        key = (r[1], r[2] - r[2] % 60_000)
        seen[key] += 1
        expected[r[5]] = seen[key]
    tagged = firsts.withColumn("click_minute", (firsts["click_ts"] - firsts["click_ts"] % 60_000))
    counted = running_count_by_key(arrival_blocks(tagged, ORDER, 8), ["ad_id", "click_minute"],
                                   ORDER, "count")
    assert {r["src_offset"]: r["count"] for r in counted.collect()} == expected
