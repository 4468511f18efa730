"""The stored minute table with country, over clicks made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicktally.operators import country_store as CS

CLICK = ("event_id string, ad_id string, click_ts long, country string, ingest_ts timestamp, "
         "src_partition int, src_offset long")
NOON = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def click(event, ad, minute, country, arrived, offset=0):
    at = NOON + dt.timedelta(minutes=minute, seconds=5)
    return event, ad, int(at.timestamp() * 1000), country, NOON + dt.timedelta(seconds=arrived), 1, offset


ROWS = [click("a", "ad-1", 0, " de ", 10), click("b", "ad-1", 0, "DE", 11), click("c", "ad-1", 0, None, 12),
        click("d", "ad-2", 1, "", 13), click("e", "ad-1", 5, "FR", 14),
        ("far", "ad-1", 2 ** 62, "FR", NOON, 1, 9)]
LATER = [click("a", "ad-1", 0, "US", 9, 20),     # an earlier copy that arrives in the later load: moves to US
         click("b", "ad-9", 3, "US", 99, 21),    # a later copy changes nothing
         click("e", "ad-3", 5, "FR", 1, 22),     # moves to another ad, whose only click it is
         click("f", "ad-1", 0, "de", 50, 23), click("g", "ad-2", 1, None, 51, 24)]


@pytest.fixture
def path():
    return os.path.join(tempfile.mkdtemp(prefix="country-store-"), "store")


def stored(spark, path):
    rows = CS.country_counts(spark, path).select(
        "ad_id", (F.unix_seconds("click_minute") - int(NOON.timestamp())) / 60, "country", "count")
    return sorted((tuple(r) for r in rows.collect()), key=repr)


def test_a_late_record_moves_a_click_to_another_country(spark, path):
    first, later = (spark.createDataFrame(rows, CLICK) for rows in (ROWS, LATER))
    assert CS.load_clicks(first.union(first), path) == {"new": 6, "moved": 0}
    assert stored(spark, path) == sorted([
        ("ad-1", 0.0, "DE", 2), ("ad-1", 0.0, None, 1), ("ad-2", 1.0, None, 1), ("ad-1", 5.0, "FR", 1),
        ("ad-1", None, "FR", 1)], key=repr)
    assert CS.load_clicks(later, path) == {"new": 2, "moved": 2}
    both = sorted([("ad-1", 0.0, "DE", 2), ("ad-1", 0.0, "US", 1), ("ad-1", 0.0, None, 1), ("ad-2", 1.0, None, 2),
                   ("ad-3", 5.0, "FR", 1), ("ad-1", None, "FR", 1)], key=repr)
    assert stored(spark, path) == both

    for again in (first, later, first.union(later)):  # repeating a load changes nothing
        assert CS.load_clicks(again, path) == {"new": 0, "moved": 0}
    assert stored(spark, path) == both and CS.last_load(spark, path) == 1
    for order in ((later, first), (first.union(later),)):  # nor does the order or number of loads
        other = os.path.join(tempfile.mkdtemp(prefix="country-store-"), "store")
        for part in order:
            CS.load_clicks(part, other)
        assert stored(spark, other) == both

    def total(minutes, **rest):
        return CS.stored_trailing_count(spark, path, "ad-1", minutes, NOON + dt.timedelta(seconds=59), **rest)
    assert (total(1), total(1, country="de"), total(1, country="us "), total(5, country="FR")) == (4, 2, 1, 0)
    with pytest.raises(ValueError):
        total(0)


def test_a_failed_load_is_never_read(spark, path, monkeypatch):
    CS.load_clicks(spark.createDataFrame(ROWS, CLICK), path)
    before, write = stored(spark, path), CS.write_batch

    def fail(df, root, *rest):
        if root.endswith("firsts"):
            raise OSError("lost")
        write(df, root, *rest)
    with monkeypatch.context() as broken:
        broken.setattr(CS, "write_batch", fail)
        with pytest.raises(OSError):
            CS.load_clicks(spark.createDataFrame(LATER, CLICK), path)
    assert stored(spark, path) == before
    assert CS.load_clicks(spark.createDataFrame(LATER[-1:], CLICK), path) == {"new": 1, "moved": 0}
    assert CS.load_clicks(spark.createDataFrame(LATER, CLICK), path) == {"new": 1, "moved": 2}


def test_versions_are_shuffled_before_they_are_gathered(spark):
    path = tempfile.mkdtemp(prefix="country-") + "/store"
    CS.load_clicks(spark.createDataFrame(ROWS, CLICK), path)
    plan = CS.country_counts(spark, path)._jdf.queryExecution().sparkPlan().toString()
    # Parents come first: no aggregate may hold the keys of a whole input split.
    assert plan.rindex("Aggregate") < plan.index("Exchange")
