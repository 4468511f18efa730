"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so that a later failure repeats one stage.

    spark-submit corpus_pipeline.py BASE_DIR OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from clicktally.llm import language, mixing, packing, repeats, simhash
from clicktally.llm.common import stored
from clicktally.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a recognisable language."""
    return language.with_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut long passages that an earlier document already has."""
    return repeats.cleaned(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources reach their weights."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise and pack similar documents into common sequences, copies of one into different ones."""
    return packing.packed(docs, apart=True)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", cut_repeated_passages),
    ("source-mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs


if __name__ == "__main__":
    from clicktally.session import build_session
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
