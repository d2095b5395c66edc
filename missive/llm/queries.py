"""The corpus operators applied to whole tables of a folder, one function each.

All take ``(spark, tables_dir)`` and read ``documents``, ``labels``, ``pages`` or ``embeddings``.
The tokenizer's vocabulary comes from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.llm.bpe import encoding_digests
from missive.llm.fingerprints import compare_with_edits
from missive.llm.hamming_search import nearest_codes, sign_code
from missive.llm.hard_negatives import mine_hard_negatives, whole_components
from missive.llm.language import predict_language
from missive.llm.line_dedup import remove_repeated_lines
from missive.llm.mixing import mixed_words
from missive.llm.ngram_join import group_near_copies
from missive.llm.page_text import extract_pages
from missive.llm.quality_rules import judge_quality
from missive.llm.ranked_search import rank_documents
from missive.llm.secret_scan import secret_digests
from missive.llm.toxicity import score_toxicity
from missive.plans.common import table

VOCABULARY = "word_bpe_49k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the ten nearest of all by the signs of their entries."""
    codes = table(spark, tables_dir, "embeddings").where("embedding is not null").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("id % 50 = 0"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    return mixed_words(table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    return predict_language(table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the decoded text."""
    return encoding_digests(table(spark, tables_dir, "documents"), vocabulary_path())


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_with_edits(table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of passwords, keys and tokens in every document."""
    return secret_digests(table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return group_near_copies(table(spark, tables_dir, "documents"), length=3, percent=90)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document or line already has."""
    return remove_repeated_lines(table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to see which items the corpus gives away."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to train on, learned from the labelled ones."""
    return judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. Every seventh label is moved on by one of ten, to
    see how mining fares with labels that are partly wrong."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), whole_components(F.col("embedding")).alias("vector"))
    return mine_hard_negatives(rows, rows.where("id % 50 = 0"))
