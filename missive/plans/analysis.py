"""Jobs of the built-in rule backend over the stored letter texts and scanned letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.operators import analysis as ops
from missive.operators.learned import categorize_letters
from missive.plans.common import table
from missive.sources.tables import spread


def _letters(spark, tables_dir):
    return spread(table(spark, tables_dir, "letter_texts"))


def classify_complaint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.classify_complaint(_letters(spark, tables_dir))


def categorize_complaint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of every letter, learned from the stored answers."""
    return categorize_letters(_letters(spark, tables_dir), table(spark, tables_dir, "model_answers"))


def extract_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.extract_subject(_letters(spark, tables_dir))


def detect_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.detect_pii(_letters(spark, tables_dir))


def extract_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.extract_sender(_letters(spark, tables_dir))


def mask_sender_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mask_sender_pii(_letters(spark, tables_dir))


def sender_pii_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sender_pii_tokens(table(spark, tables_dir, "ocr_results"),
                                 table(spark, tables_dir, "page_images"))


def rule_backend_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the rule backend with the stored model answers, per field."""
    from missive.operators.gold import document_view

    return ops.rule_backend_agreement(_letters(spark, tables_dir),
                                      document_view(table(spark, tables_dir, "model_answers")))
