"""Prepare the ``documents`` table for training: five stages, each written and read again by the next.

1. drop documents that fail the quality rules;
2. delete repeated runs of lines;
3. keep one document of every class of near-duplicates;
4. drop documents that hold benchmark items;
5. interleave the sources at their target weights.

Every stage but the last returns the columns it was given. The last adds a
document's place in the mix, and its rows are sorted by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm import decontamination, line_dedup, mixing, quality, similar_documents
from larder.llm.common import read_corpus, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that every quality rule accepts."""
    return quality.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near-duplicates."""
    return similar_documents.keep_first(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold text of benchmark items."""
    return decontamination.without_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in an order that keeps the sources at their target weights."""
    mixed = mixing.mix_sources(docs, F.length("text"))
    return mixed.sort(*[mixed[c] for c in mixed.columns[-3:-1]])


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
