"""Top-N rankings over minute counts.

Ties are broken by ``ad_id`` ascending in binary order, so ``ad-10`` comes
before ``ad-2``.  ``row_number() <= n`` over a window lets Spark insert a
``WindowGroupLimit`` that trims every group to ``n`` rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import TOP_N


def rank_order():
    return [F.col("count").desc(), F.col("ad_id").asc()]


def top_n_per(counts: DataFrame, group: list[str], n: int = TOP_N,
              value: str = "count", rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` ads of every ``group`` by ``value`` then ``ad_id``."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col("ad_id").asc())
    return (counts.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_ads_per_minute(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """One row per minute and rank: the minute's top ``n`` ads."""
    return (top_n_per(counts, ["click_minute"], n)
            .select("click_minute", "rank", "ad_id", "count"))


def nest_leaderboards(ranked: DataFrame) -> DataFrame:
    """Turn rank rows into one ordered list of ``(ad_id, click_minute, count)`` per minute.

    Every list holds at most ``n`` entries, so collecting it is bounded.
    """
    entry = F.struct("rank", F.struct("ad_id", "click_minute", "count").alias("e"))
    return (ranked.groupBy("click_minute")
            .agg(F.array_sort(F.collect_list(entry)).alias("_l"))
            .select("click_minute", F.transform("_l", lambda x: x["e"]).alias("top_ads")))


def minute_leaderboards(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    return nest_leaderboards(top_n_per(counts, ["click_minute"], n))


def top_ads_overall(counts: DataFrame, n: int) -> DataFrame:
    """Rank ads by their summed ``count`` across all rows given."""
    totals = counts.groupBy("ad_id").agg(F.sum("count").cast("bigint").alias("count"))
    # A distributed top-k (TakeOrderedAndProject) first; ranks over n rows only.
    best = totals.orderBy(*rank_order()).limit(n)
    w = Window.orderBy(*rank_order())
    return best.select(F.row_number().over(w).alias("rank"), "ad_id", "count")


def top_table(counts: DataFrame, n: int = TOP_N, dims: list[str] | None = None) -> DataFrame:
    """Rank rows ``(click_minute, *dims, rank, ad_id, count)``: the top ``n`` per minute and dims."""
    dims = dims or []
    return (top_n_per(counts, ["click_minute", *dims], n)
            .select("click_minute", *dims, "rank", "ad_id", "count"))
