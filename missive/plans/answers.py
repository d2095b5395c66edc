"""Jobs over the stored model answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.operators import answers as ops
from missive.operators import tracing
from missive.plans.common import publish, table
from missive.session import work_dir
from missive.sources.tables import rewrite_in_place


def latest_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_response(table(spark, tables_dir, "model_answers"))


def clean_fenced_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the answers as the silver answer table, then rewrite it with fences removed."""
    path = f"{work_dir(spark, 'answers')}/answers"
    table(spark, tables_dir, "model_answers").write.parquet(path)
    stored = spark.read.parquet(path)
    return rewrite_in_place(ops.clean_fenced_answers(stored), path)


def answer_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.answer_shape_profile(table(spark, tables_dir, "model_answers"))


def flatten_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flatten_response(table(spark, tables_dir, "model_answers"))


def select_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers of every registered document (the id set is the registry's id column)."""
    ids = table(spark, tables_dir, "doc_registry").select("document_id")
    return ops.select_documents(table(spark, tables_dir, "model_answers"), ids)


def incomplete_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.incomplete_documents(table(spark, tables_dir, "doc_registry"),
                                    table(spark, tables_dir, "model_answers"))


def rerun_loops(spark: SparkSession, tables_dir: str, min_answers: int = 5) -> DataFrame:
    return ops.rerun_loops(table(spark, tables_dir, "model_answers"), min_answers)


def route_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and write the document status table."""
    status = ops.route_outcome(table(spark, tables_dir, "doc_registry"),
                               table(spark, tables_dir, "model_answers"))
    return publish(status, spark, "document_status", ["status"]).select(
        "document_id", "answered", "status")


def trace_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every document got, and which ids don't line up across the tables."""
    names = ["doc_registry", "letter_texts", "page_images", "ocr_results", "api_replies", "model_answers"]
    return tracing.trace_documents(*[table(spark, tables_dir, name) for name in names])
