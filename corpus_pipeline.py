"""Prepare a corpus for training: from raw documents to token ids.

``STAGES`` are applied in order. Each takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.llm.bpe import encode_texts
from missive.llm.common import WORD, release, settle_alone, settled
from missive.llm.line_dedup import remove_repeated_lines
from missive.llm.mixing import mix_documents
from missive.llm.ngram_join import group_near_copies
from missive.llm.queries import vocabulary_path
from missive.llm.toxicity import score_toxicity
from missive.plans.common import table


def without(docs: DataFrame, find_rejected: Callable[[], DataFrame]) -> DataFrame:
    """The documents whose doc_id is not among the rejected."""
    rejected = settle_alone(docs.sparkSession, lambda: find_rejected().select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    return without(docs, lambda: score_toxicity(docs, table(spark, sf_dir, "labels")).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that repeat earlier ones go, and with them documents that consisted of nothing else."""
    mark = next(name for i in count() if (name := f"had_words_{i}") not in docs.columns)
    cleaned = remove_repeated_lines(docs.withColumn(mark, F.col("text").rlike(WORD)))
    return cleaned.where(F.col("text").rlike(WORD) | ~F.coalesce(mark, F.lit(False))).drop(mark)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the least doc_id stays."""
    return without(docs, lambda: group_near_copies(docs).where("component_id != doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out so that the sources reach their target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, vocabulary_path()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        source = docs
        docs = settle_alone(spark, lambda: stage(spark, source, sf_dir), name)
        release(spark, *{source} & set(settled))
    return docs
