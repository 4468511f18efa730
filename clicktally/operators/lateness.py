"""Late clicks: the lag flag and window closure.

Two different notions, kept apart as in the aggregator:

* ``flag_late`` marks a record whose arrival lag is strictly above a
  threshold.  It is a measure only and drops nothing.
* ``split_late`` rejects a click whose one-minute window has already closed,
  i.e. whose window end plus ``grace`` is at or before the stream time (the
  largest ``click_ts`` among clicks that arrived earlier).  Disorder inside
  an open minute is accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import MINUTE_MS, epoch_ms, floor_ms
from ..schemas import ARCHIVE_ORDER, LATE_AFTER_MS, MAX_AHEAD_MS
from .ordered import BLOCK, arrival_blocks, running_max_before


def lag_ms(arrival_ts: str = "ingest_ts"):
    """Arrival minus event time, kept within a long for any ``click_ts``."""
    exact = F.try_subtract(epoch_ms(arrival_ts), F.col("click_ts"))
    return F.when(F.col("click_ts").isNotNull(), F.coalesce(exact, F.when(
        F.col("click_ts") < 0, F.lit(2 ** 63 - 1)).otherwise(F.lit(1 - 2 ** 63))))


def flag_late(records: DataFrame, late_after_ms: int = LATE_AFTER_MS,
              arrival_ts: str = "ingest_ts") -> DataFrame:
    """Add ``lag_ms`` and ``is_late = lag_ms > late_after_ms``."""
    return (records.withColumn("lag_ms", lag_ms(arrival_ts))
            .withColumn("is_late", F.col("lag_ms") > F.lit(late_after_ms)))


def not_too_far_ahead(clicks: DataFrame, max_ahead_ms: int = MAX_AHEAD_MS,
                      arrival_ts: str = "ingest_ts") -> DataFrame:
    """Drop clicks whose event time is more than ``max_ahead_ms`` after arrival.

    One device with a wrong clock would otherwise close every open minute.
    """
    return clicks.where(lag_ms(arrival_ts) >= F.lit(-max_ahead_ms))


def with_stream_time(clicks: DataFrame, order: list[str] = ARCHIVE_ORDER,
                     keep_blocks: bool = False) -> DataFrame:
    """Add ``stream_time``: the largest ``click_ts`` of clicks arrived earlier.

    Rows are tagged with checkpointed arrival blocks (see ``ordered``);
    ``keep_blocks`` keeps the tag, so later running values over any subset
    of the rows can reuse it (a subset of contiguous blocks stays contiguous).
    """
    blocked = arrival_blocks(clicks, order)
    timed = running_max_before(blocked, "click_ts", order, "stream_time")
    return timed if keep_blocks else timed.drop(BLOCK)


def accept_rule(grace_ms) -> F.Column:
    """True when the click's minute end plus grace is after the stream time."""
    # Compared by minute starts, as an end may lie past the largest long.
    opened = F.coalesce(floor_ms("click_ts", MINUTE_MS), F.col("click_ts"))
    closed = opened <= F.try_subtract(F.col("stream_time"), F.lit(MINUTE_MS) + grace_ms)
    return F.coalesce(~closed, F.lit(True))


def split_late(clicks: DataFrame, grace_ms: int = 0,
               order: list[str] = ARCHIVE_ORDER, keep_blocks: bool = False) -> DataFrame:
    """Add ``stream_time`` and ``accepted`` to deduplicated clicks."""
    timed = with_stream_time(clicks, order, keep_blocks)
    return timed.withColumn("accepted", accept_rule(F.lit(grace_ms)))
