"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled once and laid end to end, again and again,
up to the source's target, and cut into blocks of equal word counts, of which
the last may be shorter.  The mix is a row of slots, one for each block.  Slot
``n`` has the n-th point of the golden-ratio sequence in [0, 1).  In the order
of their points, slots are dealt to the sources, to each as many as it has
blocks, so every run of slots, however short, has nearly the wanted shares.  A
source's k-th slot takes its k-th block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import running_sum, stored, words_in

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# A slot holds this many words at most, and fewer where sources are small, so
# that the average source gets some hundreds of slots.
BLOCK_WORDS = 4096
SLOTS_PER_SOURCE = 500
# Slots that are matched with their sources at a time.
SPAN = 256
# Rows that one window task sorts at a time.
CHUNK_ROWS = 10_000
# 2^32 divided by the golden ratio, made odd: n * STEP mod 2^32 are its points.
STEP = 2_654_435_769


def golden_point(n: Column) -> Column:
    """The n-th golden-ratio point in [0, 1), in exact integer arithmetic."""
    low, high = n.bitwiseAND(0xFFFF), F.shiftright(n, 16).bitwiseAND(0xFFFF)
    carried = F.shiftleft((high * F.lit(STEP)).bitwiseAND(0xFFFF), 16)
    return (low * F.lit(STEP) + carried).bitwiseAND(0xFFFFFFFF) / F.lit(2.0 ** 32)


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size and target of every source of ``sizes`` (source, size).

    Sources in code-point order (null last) weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``max_repeats`` times its source's
    size; what is cut off goes to the other sources by weight.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    per = stored(per.withColumn("weight", weight)
                 .withColumn("_cap", F.col("source_size").cast("double") * max_repeats), "source-sizes")
    total = per.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight: rises until no further source reaches its cap.
    level, capped = 0.0, -1
    while True:
        full = F.col("_cap") <= F.col("weight") * F.lit(level)
        n, held, weight_left = per.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("_cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if n == capped or not weight_left:
            break
        level, capped = (total - held) / weight_left, n
    target = F.least("_cap", F.col("weight") * F.lit(level))
    return per.select("source", "source_size", target.alias("target"))


def mix_schedule(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS,
                 max_block_words: int = BLOCK_WORDS,
                 row: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix as pieces of documents; also the sizes and the targets behind it.

    Pieces have slot (the place in the mix), row, doc_id, source, pass (0 for a document's
    first use), start (words before the piece) and words.  Null texts have size
    0 and are never taken.  Documents are told apart by ``row``, a number that
    each row of the sizes gets unless ``docs`` has one; doc_ids may repeat.
    """
    row = F.monotonically_increasing_id() if row is None else row
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text"))
    sizes = stored(docs.select(row.alias("row"), "doc_id", "source", words_in(F.col("text")).alias("size"),
                               F.xxhash64(F.lit("mix"), "doc_id", unnamed).alias("_key")), "doc-sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")
    rows, = sizes.agg(F.count(F.lit(1))).first()
    chunks = max(1, math.ceil(rows / CHUNK_ROWS))

    # Every source's documents in a fixed shuffled order, end to end.
    shuffled = (sizes.where("size > 0")
                .withColumn("_chunk", F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * chunks))
                .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    laid = running_sum(shuffled, ["_source"], "_chunk", ["_key", "doc_id", "size", "row"], "size", "_at")

    # Slots by source, as many as its target has blocks.
    keyed = (targets.withColumn("_words", F.round("target").cast("bigint")).where("_words > 0")
             .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    wanted, sources = keyed.agg(F.coalesce(F.sum("_words"), F.lit(0)), F.count(F.lit(1))).first()
    block_words = min(max_block_words, max(16, int(wanted / max(sources, 1) / SLOTS_PER_SOURCE)))
    blocks = F.ceil(F.col("_words") / block_words)
    n_slots, = keyed.agg(F.coalesce(F.sum(blocks), F.lit(0))).first()
    ranges = (keyed.select("_source", blocks.alias("_blocks"))
              .withColumn("_to", F.sum("_blocks").over(Window.orderBy("_source")))
              .withColumn("_from", F.col("_to") - F.col("_blocks"))
              .withColumn("_span", F.explode(F.sequence(
                  F.floor(F.col("_from") / SPAN), F.floor((F.col("_to") - 1) / SPAN)))))
    points = (docs.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
              .withColumn("_point", golden_point(F.col("slot"))).withColumn("_one", F.lit(1))
              .withColumn("_part", F.floor(F.col("_point") * math.ceil(n_slots / CHUNK_ROWS))))
    slots = (running_sum(points, [], "_part", ["_point", "slot"], "_one", "_rank")
             .withColumn("_span", F.floor(F.col("_rank") / SPAN))
             .join(ranges, "_span").where("_rank >= _from and _rank < _to")
             .withColumn("_part", F.floor(F.col("slot") / CHUNK_ROWS)))
    slots = running_sum(slots.select("_source", "slot", "_one", "_part"),
                        ["_source"], "_part", ["slot"], "_one", "_block").drop("_one", "_part")

    # A document lies in the blocks that its words reach, once per pass.
    at = F.col("_pass") * F.col("source_size") + F.col("_at")
    placed = (laid.join(keyed.select("_source", "source_size", "_words"), "_source")
              .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("_at", at).where("_at < _words")
              .withColumn("_block", F.explode(F.sequence(
                  F.floor(F.col("_at") / block_words),
                  F.floor((F.least(F.col("_at") + F.col("size"), "_words") - 1) / block_words)))))
    start = F.greatest(F.col("_block") * block_words - F.col("_at"), F.lit(0))
    end = F.least((F.col("_block") + 1) * block_words - F.col("_at"), F.col("size"), F.col("_words") - F.col("_at"))
    pieces = (placed.join(slots, ["_source", "_block"])
              .select("slot", "row", "doc_id", "source", F.col("_pass").alias("pass"),
                      start.cast("bigint").alias("start"), (end - start).cast("bigint").alias("words")))
    return pieces, sizes, targets


def _taken(docs: DataFrame, **settings) -> DataFrame:
    pieces, sizes, targets = mix_schedule(docs, **settings)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return (sizes.join(targets, sizes.source.eqNullSafe(targets.source))
            .drop(sizes.source).drop(targets.source)
            .join(taken, "row", "left")
            .select("row", "doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))


def mixed_words(docs: DataFrame, **settings) -> DataFrame:
    """doc_id, size, source_size, target and taken: words the mix takes of each document.

    Null texts have size 0, and null is a source like any other.  Rows that
    repeat a doc_id, or have none, count as documents of their own.  Other columns are ignored.
    ``taken`` counts repeats and is at most ``max_repeats`` times the size.
    """
    return _taken(docs, **settings).drop("row")


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, up to ``max_repeats`` times.

    A document that the end of its source's share cuts is taken whole if most of
    it was, or if the source has no other in the mix; texts without words are not
    taken.
    """
    only = (F.col("taken") == F.round("target")).cast("int")
    # Stored with their numbers, so that these stay the same for both uses.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("kept")),
                  "mix-rows")
    copies = (_taken(rows.select("row", "kept.doc_id", "kept.source", "kept.text"), row=F.col("row"), **settings)
              .where("taken > 0").select("row", F.greatest(F.round(F.col("taken") / F.col("size")).cast("int"), only).alias("_copies"))
              .where("_copies > 0"))
    return (rows.join(copies, "row")
            .select("kept", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("kept.*"))
