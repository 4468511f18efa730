"""Jobs that must leave tables behind write them where they are told."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clicktally.plans import archive_jobs, feed_jobs, store_jobs, wire_jobs
from clicktally.operators import store as S
from clicktally.plans.oracles import sql_text
from clicktally.sources.tables import store

from .conftest import assert_same_rows, duckdb_rows, spark_rows


def _folders(path):
    return sorted(d for d in os.listdir(path) if "=" in d)


def test_split_late_writes_accepted_and_rejected_apart(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="split-") + "/out"
    result = archive_jobs.split_late_clicks(spark, tiny_dir, out)
    assert _folders(out) == ["accepted=false", "accepted=true"]
    rejected = spark.read.parquet(os.path.join(out, "accepted=false"))
    assert rejected.count() == result.where("not accepted").count() > 0


def test_validation_writes_quarantine_by_reason(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="validate-") + "/out"
    result = wire_jobs.validate_clicks(spark, tiny_dir, out)
    folders = _folders(out)
    assert "reason=valid" in folders and len(folders) > 1
    assert result.where("reason != 'valid'").count() == sum(
        spark.read.parquet(os.path.join(out, f)).count() for f in folders if f != "reason=valid")


def test_top_table_is_partitioned_by_day_and_country(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="top-") + "/out"
    result = archive_jobs.top_table_by_country(spark, tiny_dir, output=out)
    days = _folders(out)
    assert days and all(d.startswith("click_date=") for d in days)
    assert all(c.startswith("country_key=") for c in _folders(os.path.join(out, days[0])))
    assert result.count() > 0


def test_countries_may_be_any_text(spark):
    # Made-up clicks from countries that no folder could be named after.
    base = tempfile.mkdtemp(prefix="countries-")
    minute = dt.datetime(2026, 3, 1)
    names = ["X" * 300, "A/B=%"]
    spark.createDataFrame([(f"e{i}", "ad", 1_772_323_200_000, "u", "ip", c, minute, 0, i) for i, c in enumerate(names)],
                          "event_id string, ad_id string, click_ts long, user_id string, ip string, country string, "
                          "ingest_ts timestamp, src_partition int, src_offset long").write.parquet(base + "/click_archive.parquet")
    assert {r.country for r in archive_jobs.top_table_by_country(spark, base).collect()} == set(names)


def test_feeds_publish_files_and_quarantine_malformed(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="feeds-")
    published = feed_jobs.encode_count_feed(spark, tiny_dir, out + "/counts")
    assert spark.read.parquet(out + "/counts").columns == ["seq", "key", "value"]
    assert published.count() == spark.read.parquet(out + "/counts").count()
    decoded = feed_jobs.decode_count_feed(spark, tiny_dir, out + "/decoded")
    bad = decoded.where(~F.col("parsed")).count()
    folder = os.path.join(out, "decoded", "parsed=false")
    assert bad == (spark.read.parquet(folder).count() if os.path.exists(folder) else 0)


def test_backfill_appends_newer_versions(spark, tiny_dir):
    target = tempfile.mkdtemp(prefix="bf-") + "/store"
    store_jobs.backfill_minute_counts(spark, tiny_dir, store_path=target)
    appended = S.read_store(spark, target)
    existing = spark.read.parquet(os.path.join(tiny_dir, "ad_click_aggregates.parquet"))
    top = existing.agg(F.max("insert_id")).first()[0]
    assert appended.where(F.col("insert_id") <= top).count() == 0


def test_missed_totals_are_restored_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="restored-") + "/store"
    rows = feed_jobs.restore_store_from_feed(spark, small_dir, store_path=out)
    assert_same_rows(spark_rows(rows), duckdb_rows(sql_text("restore_store_from_feed"), small_dir,
                                                   ["count_feed", "ad_click_aggregates"]))
    base = tempfile.mkdtemp(prefix="after-restore-")
    both = spark.read.parquet(small_dir + "/ad_click_aggregates.parquet").unionByName(
        S.read_store(spark, out).drop("click_date"))
    both.write.parquet(base + "/ad_click_aggregates.parquet")
    spark.read.parquet(small_dir + "/count_feed.parquet").write.parquet(base + "/count_feed.parquet")
    assert rows.count() > 0 and feed_jobs.restore_store_from_feed(spark, base).count() == 0


def test_written_store_is_pruned_by_day(spark, tiny_dir):
    import datetime as dt
    target = tempfile.mkdtemp(prefix="pruned-") + "/store"
    store_jobs.backfill_minute_counts(spark, tiny_dir, store_path=target)
    versions = S.read_store(spark, target)
    minute = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    pruned = S.prune_days(versions, minute, minute)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(click_date" in plan
    full = S.minute_top(S.latest_counts(versions), minute, 100).collect()
    assert S.minute_top(S.latest_counts(pruned), minute, 100).collect() == full


def test_store_versions_over_jdbc(spark, tiny_dir):
    import uuid
    url = f"jdbc:derby:memory:store{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    counts = store_jobs.backfill_rows(spark, tiny_dir, store(spark, tiny_dir))
    rows = S.new_versions(spark.read.parquet(os.path.join(tiny_dir, "ad_click_aggregates.parquet")),
                          counts)
    S.append_versions_jdbc(rows, url, "CLICK_COUNTS", props)
    back = S.read_store_jdbc(spark, url, "CLICK_COUNTS", props)
    got = sorted((r["ad_id"], r["click_minute"], r["count"]) for r in S.latest_counts(back).collect())
    want = sorted((r["ad_id"], r["click_minute"], r["count"]) for r in counts.where("count > 0").collect())
    assert got == want
