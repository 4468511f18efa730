"""Jobs over stored tables: ``job(spark, base_dir) -> DataFrame``, one per text operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (alignment, language, lexicon, likelihood, mixing, packing, quality, repeats, search,
               sentences, simhash, spelling)
from .common import held_out


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document the weighted mix of sources takes."""
    return mixing.mixed_words(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five closest vectors to every fiftieth one, by integer inner product."""
    return search.top_matches(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by a model learned from its labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    found = language.identified(docs.select("doc_id", "text"), language.learn(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.packed(read_table(spark, base_dir, "documents"), keep_words=True)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses as long byte strings that occur earlier."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rate_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, by a model learned from the labelled ones."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    known = quality.with_statistics(docs)
    rated = quality.rated(known, quality.learn(known, labels))
    return rated.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon fingerprint of every document, compared with an edited copy and its neighbour."""
    return lexicon.compared_with_edits(read_table(spark, base_dir, "documents"))


def cut_repeated_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the sentences of passages that earlier ones hold."""
    return sentences.without_repeated_sentences(read_table(spark, base_dir, "documents"))


def align_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    found = alignment.token_agreement(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def group_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usual form of every longer word of the documents, with typing errors made in some."""
    return spelling.spelling_variants(read_table(spark, base_dir, "documents"))


def score_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document by a recurrent model; a fifth is held out from learning."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return likelihood.likelihoods(read_table(spark, base_dir, "documents"),
                                  F.coalesce(checksum % 5 == 1, F.lit(True)))
