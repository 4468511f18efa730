"""Live trailing lists: which ads are counted minute by minute, and that none is missed."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from clicktally.streaming.trailing import contenders, revised_lists

START = dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc)
COUNTS = "ad_id string, click_minute timestamp, count long"


def _at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("minutes,n", [(1, 2), (7, 3), (60, 2)])
def test_lists_equal_those_of_all_ads(spark, minutes, n):
    # Made-up counts: a few frequent ads, many rare ones, and quiet times.
    rng = random.Random(minutes)
    clicks = {(f"ad-{rng.choice([1, 2, 3, rng.randrange(40)])}", m): rng.randint(1, 9)
              for m in [*range(-70, 20), *range(90, 130, 3)] for _ in range(3)}
    counts = spark.createDataFrame([(ad, _at(m), c) for (ad, m), c in clicks.items()], COUNTS)
    expected = set()
    for end in {m for _, m in clicks}:
        total = Counter()
        for (ad, m), c in clicks.items():
            if end - minutes < m <= end:
                total[ad] += c
        best = sorted(total.items(), key=lambda x: (-x[1], x[0]))[:n]
        expected |= {(_at(end).timestamp(), i, ad, c) for i, (ad, c) in enumerate(best, 1)}
    lists = revised_lists(counts, counts, minutes, n).collect()
    assert {(r.click_minute.astimezone().timestamp(), r["rank"], r.ad_id, r["count"]) for r in lists} == expected


def test_ads_that_no_list_can_hold_are_not_counted(spark):
    rows = [(ad, _at(m), c) for ad, c in (("often", 50), ("also", 40), ("rare", 1)) for m in range(180)]
    counts = spark.createDataFrame(rows, COUNTS)
    held = counts.where("click_minute >= '2026-03-03 14:00:00+00:00'").select("click_minute").distinct()
    assert {r.ad_id for r in contenders(counts, held, 60, 2).select("ad_id").distinct().collect()} == {"often", "also"}
