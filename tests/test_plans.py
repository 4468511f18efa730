"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

from clicktally.plans import archive_jobs, store_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_queries_push_key_filters_into_the_scan(spark, small_dir):
    plan = _plan(store_jobs.popular_ads(spark, small_dir))
    assert "PushedFilters: [IsNotNull(click_minute), EqualTo(click_minute" in plan
    assert "TakeOrderedAndProject" in plan
    series = _plan(store_jobs.aggregated_count(spark, small_dir))
    assert "EqualTo(ad_id,ad-1007)" in series


def test_per_minute_top_n_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(archive_jobs.top_ads_per_minute(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_dedup_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(archive_jobs.minute_counts(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "user_id" not in scan and "country" not in scan and "ip," not in scan
