"""Document fingerprints from the terms of a middle frequency band (I-Match).

Terms that very many or very few documents hold say little about which texts
are alike.  The rest form the lexicon.  A fingerprint has one signature for
each of several random subsets of the lexicon: the hash of the text's sorted
distinct terms in that subset.  Subsets differ in size, so that short and long
texts both have some with few of their terms.  All work is done by built-in
DataFrame functions.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import arrival_blocks, global_row_number
from .common import stored

# A lexicon term is in at least and at most this share of all documents.  The
# lower bound limits the lexicon: its size times LEAST is at most the mean
# number of distinct terms of a text, however large the corpus.
LEAST, MOST = 0.001, 0.1
BROADCAST_TERMS = 2_000_000
SUBSETS = 64


def _masks(n: int = SUBSETS) -> list[int]:
    """One bit mask per subset, which holds the terms whose hash has all its bits."""
    rng = random.Random(11)
    return [sum(1 << b for b in rng.sample(range(31), 3 + i % 8)) for i in range(n)]


def terms(text: Column) -> Column:
    """Distinct lower-case runs of letters and digits, each as a 32-bit hash."""
    found = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return F.transform(F.array_remove(found, ""), lambda t: F.hash(t))


def lexicon(docs: DataFrame, least: float = LEAST, most: float = MOST) -> DataFrame:
    """The column term: terms in at least ``least`` and at most ``most`` of all documents."""
    total = docs.count()
    return (docs.select(F.explode(terms(F.col("text"))).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
            .where(F.col("docs").between(least * total, most * total)).select("term"))


def _signatures(kept: Column, whole: Column) -> Column:
    """A 16-bit signature per subset, null where the text has no term in it.

    A text with no term in any subset is known by ``whole`` in all of them.
    """
    masks = F.array(*map(F.lit, _masks()))
    own = F.transform(masks, lambda m: F.filter(kept, lambda t: t.bitwiseAND(m) == m))
    signed = F.transform(own, lambda part: F.when(F.size(part) > 0, F.hash(part).bitwiseAND(0xFFFF)))
    return F.when(F.exists(signed, lambda s: s.isNotNull()), signed).otherwise(
        F.transform(masks, lambda m: F.hash(whole, m).bitwiseAND(0xFFFF)))


def fingerprints(texts: DataFrame, key: str, columns: list[str], words: DataFrame) -> DataFrame:
    """``texts`` with each text column replaced by its array of signatures.

    Give ``texts`` partitioned by ``key``, which must be unique; then no row moves.
    """
    small = F.broadcast(words) if words.count() <= BROADCAST_TERMS else words
    small = small.select("term", F.col("term").alias("_kept"))
    other = [c for c in texts.columns if c not in (key, *columns)]
    wholes = [F.hash(F.col(c)).alias(f"_{c}") for c in columns]
    versions = F.array(*(F.struct(F.lit(i).alias("version"), terms(F.col(c)).alias("terms"))
                         for i, c in enumerate(columns)))
    # Only narrow columns go along with each term.
    rows = (texts.select(key, *other, *wholes, F.explode(versions).alias("_v"))
            .select(key, *other, *(f"_{c}" for c in columns), F.col("_v.version").alias("_version"),
                    F.explode_outer("_v.terms").alias("term"))
            .join(small, "term", "left"))
    kept = [F.array_sort(F.collect_set(F.when(F.col("_version") == i, F.col("_kept")))).alias(c)
            for i, c in enumerate(columns)]
    grouped = rows.groupBy(key).agg(*(F.first(c).alias(c) for c in [*other, *(f"_{c}" for c in columns)]), *kept)
    return grouped.select(key, *other, *(_signatures(F.col(c), F.col(f"_{c}")).alias(c) for c in columns))


def as_text(signatures: Column) -> Column:
    """Four hex digits per signature; dashes where the text has no term."""
    return F.array_join(F.transform(signatures, lambda s: F.coalesce(
        F.lower(F.lpad(F.hex(s), 4, "0")), F.lit("----"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal signatures among those that either text has (0 to 1)."""
    same = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), F.coalesce(x == y, F.lit(False))))
    told = F.filter(same, lambda s: s.isNotNull())
    return F.coalesce(F.size(F.filter(told, lambda s: s)) / F.nullif(F.size(told), F.lit(0)), F.lit(0.0))


def following(docs: DataFrame) -> DataFrame:
    """doc_id, its length n_chars, and next_id: the next smaller doc_id, or for the smallest the largest."""
    ids = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("n_chars"))
    placed = stored(global_row_number(arrival_blocks(ids, ["doc_id"]), ["doc_id"], "place")
                    .select("doc_id", "n_chars", "place"), "places")
    last = placed.agg(F.max("place")).first()[0]
    before = placed.select(F.col("doc_id").alias("next_id"),
                           F.when(F.col("place") == last, 1).otherwise(F.col("place") + 1).alias("place"))
    return placed.join(before, "place").select("doc_id", "n_chars", "next_id")


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text, and how like it are an edited text and the next document.

    The edited text has its second half (floor of half its characters)
    replaced by the start of the next document, in falling order of doc_id.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.

    Null texts count as empty.  A text without lexicon terms is known by the
    hash of the whole.  Rows that share a doc_id give one row, and rows without
    one none.  Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = stored(lexicon(docs), "lexicon")
    order = stored(following(docs), "following")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    # Each document sends its start to the one before it.
    start = (docs.join(order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("_to"),
                                    half.alias("_half")), "doc_id")
             .select("_to", "_half", F.expr("substring(text, 1, _half)").alias("_start")))
    texts = (docs.join(start, F.col("doc_id") == F.col("_to"))
             .withColumn("n_chars", F.length("text").cast("bigint"))
             .withColumn("edited", F.expr("concat(substring(text, 1, int(n_chars) - _half), _start)"))
             .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "text", "edited"))
    prints = stored(fingerprints(texts, "doc_id", ["text", "edited"], words), "fingerprints")
    after = (order.select("doc_id", "next_id")
             .join(prints.select(F.col("doc_id").alias("next_id"), F.col("text").alias("_next")), "next_id"))
    return prints.join(after, "doc_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("text")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("_next")).alias("near_next"))
