"""Live lists of the most-clicked ads of the last minutes.

Every micro-batch is loaded into a minute table that keeps each click's first
arrival (:mod:`clicktally.operators.country_store`), then the lists whose window
holds a changed minute are published anew.  A load that is repeated changes
nothing, and lists are due for all loads that have none yet, so neither restarts
nor the order of delivery change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import MINUTE_US, utc_date
from ..operators import country_store as CS
from ..operators.ranking import top_n_per
from ..schemas import TOP_N
from ..session import reliable
from ..sources import wire as Wire
from .sources import batches, run_until_caught_up, write_batch

LISTS = "click_minute timestamp, rank int, ad_id string, count long"


def _ends(minutes: int):
    """Last minutes of all windows of that length that hold ``click_minute``."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(minutes - 1)), lambda i: F.timestamp_micros(
        F.unix_micros("click_minute") + i.cast("long") * F.lit(MINUTE_US)))).alias("click_minute")


def _block(width: int):
    """Number of the block of ``width`` minutes that holds ``click_minute``."""
    return F.floor(F.unix_micros("click_minute") / F.lit(MINUTE_US * width))


def contenders(counts: DataFrame, held: DataFrame, minutes: int, n: int) -> DataFrame:
    """Clicks per ad and list minute of ``held``, for every ad that can be on a list.

    Lists of one block of minutes are judged together.  Clicks that all of their
    windows hold are sure, those that some window holds are possible.  An ad with
    fewer possible clicks than ``n`` ads have for sure is on none of the lists, so
    only the others are counted minute by minute.
    """
    width = max(1, minutes // 6)
    reach = F.explode(F.sequence(F.lit(0), F.lit((width + minutes - 2) // width))).alias("_back")
    sure = (F.col("_back") * width >= width - 1) & (F.col("_back") * width <= minutes - width)
    listed = held.select(_block(width).alias("_list")).distinct()
    bounds = (counts.groupBy("ad_id", _block(width).alias("_block")).agg(F.sum("count").alias("n"))
              .select("*", reach).withColumn("_list", F.col("_block") + F.col("_back"))
              .join(listed, "_list", "left_semi").groupBy("_list", "ad_id")
              .agg(F.sum("n").alias("possible"), F.sum(F.when(sure, F.col("n")).otherwise(0)).alias("count")))
    bounds = reliable(bounds)
    least = (top_n_per(bounds, ["_list"], n).where(F.col("rank") == n)
             .select("_list", F.col("count").alias("_least")))
    able = reliable(bounds.join(least, "_list", "left").where(
        F.col("_least").isNull() | (F.col("possible") >= F.col("_least"))).select("_list", "ad_id"))
    near = able.select("ad_id", reach, "_list").select("ad_id", (F.col("_list") - F.col("_back")).alias("_block"))
    return (counts.withColumn("_block", _block(width)).join(near.distinct(), ["ad_id", "_block"], "left_semi")
            .select("ad_id", "count", _ends(minutes)).withColumn("_list", _block(width))
            .join(able, ["_list", "ad_id"], "left_semi").join(held, "click_minute", "left_semi")
            .groupBy("click_minute", "ad_id").agg(F.sum("count").alias("count")))


def revised_lists(counts: DataFrame, changed: DataFrame, minutes: int, n: int) -> DataFrame:
    """New lists for every window that holds one of the ``changed`` minutes.

    ``counts`` has clicks per ad and minute.  A minute has a list if it holds a
    click itself; one that no longer does gets a row without a rank.
    """
    due = changed.select("click_minute").distinct().select(_ends(minutes)).distinct()
    held = due.join(counts.select("click_minute").distinct(), "click_minute", "left_semi")
    ranked = top_n_per(contenders(counts, held, minutes, n), ["click_minute"], n)
    emptied = changed.select("click_minute").distinct().join(counts, "click_minute", "left_anti")
    return ranked.select("click_minute", "rank", "ad_id", "count").unionByName(emptied, allowMissingColumns=True)


def trailing_top_stream(wire: DataFrame, out_dir: str, checkpoint: str, minutes: int = 60, n: int = TOP_N) -> None:
    """Keep the top ``n`` ads of the last ``minutes`` minutes in ``lists``, for every minute with clicks."""
    spark, store = wire.sparkSession, f"{out_dir}/clicks"

    def handle(batch: DataFrame, _: int) -> None:
        valid = Wire.valid_clicks(Wire.validate_clicks(batch))
        CS.load_clicks(valid.withColumnsRenamed(
            {"kafka_partition": "src_partition", "kafka_offset": "src_offset"}), store)
        listed = batches(spark, f"{out_dir}/lists", LISTS).agg(F.max("batch_id")).first()[0]
        loaded = CS.last_load(spark, store)
        if loaded == listed or loaded < 0:
            return
        known = F.col("click_minute").isNotNull()
        changed = CS.changes_since(spark, store, -1 if listed is None else listed).where(known)
        # Windows reach so many days beyond a changed minute at most.
        days, date = -(-minutes // 1440), utc_date("click_minute")
        dates = changed.select(F.explode(F.sequence(F.date_sub(date, days), F.date_add(date, days))).alias("click_date"))
        counts = CS.country_counts(spark, store, dates.distinct()).where(known).groupBy("ad_id", "click_minute").agg(
            F.sum("count").alias("count"))
        write_batch(revised_lists(reliable(counts), changed, minutes, n), f"{out_dir}/lists", loaded)

    run_until_caught_up(wire.writeStream.foreachBatch(handle), checkpoint)


def latest_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each minute's newest list, as rank rows."""
    rows = batches(spark, f"{out_dir}/lists", LISTS)
    last = rows.groupBy("click_minute").agg(F.max("batch_id").alias("batch_id"))
    return (rows.join(last, ["click_minute", "batch_id"]).where(F.col("rank").isNotNull())
            .select("click_minute", "rank", "ad_id", "count"))
