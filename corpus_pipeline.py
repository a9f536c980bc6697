"""From raw documents to model input: five stages, each over all that the one before kept.

Documents in no known language go; lines that many sites repeat go; one document of each group
of near copies stays; sources are mixed so that none is seen over twice as often as another;
the texts become sampled SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm import language, line_dedup, mixing, near_copies, pieces
from crumbline.llm.tables import read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return language.keep_known_languages(docs)


def own_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without boilerplate lines, their length brought up to date; those of nothing else go."""
    return line_dedup.drop_widespread_lines(docs, keep_emptied=False).withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document as often as its source's weight asks, at least once."""
    return mixing.mix_sources(docs, max_repeats=2.0).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sampled piece ids of each document."""
    return pieces.encode_sampled(docs, pieces.model_file())


STAGES = [
    ("known_languages", known_languages),
    ("own_lines", own_lines),
    ("distinct_documents", distinct_documents),
    ("mixed_sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again as the next one's input."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
