"""Deduplication of redelivered clicks.

``first_arrivals`` keeps the first record of every id in arrival order.  It
is an aggregation (``min_by`` over the arrival order), so copies of a hot id
collapse map-side before the shuffle.

``ttl_dedup`` adds a time-to-live: an id is remembered for ``ttl_ms`` of
event time after its last kept record.  Kept records of one id form a chain
(each more than ``ttl_ms`` after the one before).  Which record follows on a
kept one does not depend on how the chain got there, so every record that could
be kept learns its follower first, and the chain is then found by jumps that
double in length: a thousand links take ten rounds.  Most ids have no second
link and leave after the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ARCHIVE_ORDER, DEDUP_TTL_MS
from ..session import reliable


def first_arrivals(df: DataFrame, key: str = "event_id",
                   order: list[str] = ARCHIVE_ORDER) -> DataFrame:
    """One row per ``key``: its first record in ``order``, all columns kept."""
    cols = df.columns
    return (df.groupBy(key)
            .agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_first"))
            .select("_first.*"))


def ttl_dedup(df: DataFrame, ttl_ms: int = DEDUP_TTL_MS, key: str = "event_id",
              order: list[str] = ARCHIVE_ORDER, value: str = "click_ts",
              rank_col: str = "copy_rank") -> DataFrame:
    """Keep records by first arrival with a time-to-live on remembered ids.

    In ``order``, a record is kept if its ``key`` has no kept record yet or if
    its ``value`` exceeds the last kept record's ``value`` by more than
    ``ttl_ms``.  Dropped records never move that anchor.  ``rank_col`` numbers
    the kept records of each key from 1.  ``order`` must be unique per record.
    """
    cols, at = df.columns, F.struct(*order)
    # The earliest record of every id is kept; the largest value tells whether
    # the id can re-admit a later copy at all.
    firsts = reliable(df.groupBy(key).agg(F.min_by(F.struct(*cols), at).alias("_k"), F.max(value).alias("_vmax")))
    kept = firsts.select("_k.*").withColumn(rank_col, F.lit(1))
    free = F.try_add(F.col(f"_k.{value}"), F.lit(ttl_ms))
    live = firsts.where(F.col("_vmax") > free).select(
        key, F.struct(*[F.col(f"_k.{c}") for c in order]).alias("_first"), free.alias("_free"))
    if live.isEmpty():
        return kept
    later = df.join(live, key).where((at > F.col("_first")) & (F.col(value) > F.col("_free")))
    links = reliable(_followers(later, ttl_ms, key, order, value, cols))
    chain = links.groupBy(key).agg(F.min("_v").alias("_v")).withColumn(rank_col, F.lit(2))
    jumps, length = links.select(key, "_v", "_next").where(F.col("_next").isNotNull()), 1
    while True:
        new = reliable(chain.join(jumps, [key, "_v"]).select(
            key, F.col("_next").alias("_v"), (F.col(rank_col) + length).alias(rank_col)))
        if new.isEmpty():
            break
        chain, length = chain.unionByName(new), 2 * length
        onward = jumps.select(key, F.col("_v").alias("_next"), F.col("_next").alias("_far"))
        jumps = reliable(jumps.join(onward, [key, "_next"]).select(key, "_v", F.col("_far").alias("_next")))
    return kept.unionByName(links.join(chain, [key, "_v"]).select("_r.*", rank_col))


def _followers(later: DataFrame, ttl_ms: int, key: str, order: list[str], value: str,
               cols: list[str]) -> DataFrame:
    """Records that could be kept (``_r``), with their ``value`` (``_v``) and their follower's (``_next``).

    A kept record has a larger value than all before it.  Among such records,
    which rise in value as they arrive, the follower is the next one that is
    more than ``ttl_ms`` larger.  Records with equal values are reduced to the
    first before they are shuffled, so retries of a click cost nothing more.
    """
    once = later.groupBy(key, F.col(value).alias("_v")).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    larger = Window.partitionBy(key).orderBy(F.desc("_v")).rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(*[F.col(f"_r.{c}") for c in order])
    rising = (once.withColumn("_earliest", F.min(place).over(larger))
              .where(F.col("_earliest").isNull() | (place < F.col("_earliest"))).drop("_earliest"))
    # Each record also asks, at the end of its time to live, which one comes next.
    line = rising.select(key, "_v", "_r", F.explode(F.array(F.lit(False), F.lit(True))).alias("_asks"))
    line = line.withColumn("_at", F.when(F.col("_asks"), F.try_add("_v", F.lit(ttl_ms))).otherwise(F.col("_v")))
    beyond = (Window.partitionBy(key).orderBy(F.desc_nulls_first("_at"), F.desc("_asks"))
              .rowsBetween(Window.unboundedPreceding, -1))
    following = F.last(F.when(~F.col("_asks"), F.col("_v")), ignorenulls=True).over(beyond)
    return line.withColumn("_next", following).where("_asks").select(key, "_v", "_r", "_next")
