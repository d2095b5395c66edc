"""Jobs that detect and mask personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.operators import disclosure
from missive.operators import pii as ops
from missive.plans.common import publish, table
from missive.sources.tables import spread


def detect_structured_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.detect_structured_pii(spread(table(spark, tables_dir, "letter_texts")))


def redact_structured_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.redact_structured_pii(spread(table(spark, tables_dir, "letter_texts")))


def redact_documents_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spread(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ops.redact_structured_pii(docs, id_col="doc_id")


def pii_exposure_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spread(table(spark, tables_dir, "documents").select("source", "lang", "text"))
    return ops.pii_exposure_by_source(docs)


def masked_text_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.masked_text_leaks(table(spark, tables_dir, "model_answers"))


def redaction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal values that remain readable in the stored masked letters."""
    return disclosure.redaction_audit(table(spark, tables_dir, "letter_texts"), table(spark, tables_dir, "model_answers"))


def anonymize_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the letters with everyone's data masked; those that can't be shared are listed apart, in the
    partition ``withheld=true``, with a null text. Returns both."""
    masked = disclosure.anonymize_letters(spread(table(spark, tables_dir, "letter_texts")),
                                          table(spark, tables_dir, "model_answers"))
    written = publish(masked.withColumn("withheld", F.col("masked_text").isNull()), spark, "anonymized_letters",
                      ["withheld"])
    return written.select("document_id", "masked_text")
