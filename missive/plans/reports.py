"""Reporting jobs over the gold tables derived from the stored answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.functions.rows import keep_rows
from missive.operators import gold, graph, reports
from missive.plans.common import table


def _view(spark, tables_dir):
    """Gold columns and sender fields of every document, from one pass over the answers."""
    return gold.document_view(table(spark, tables_dir, "model_answers"))


def _analysed(spark, tables_dir):
    return _view(spark, tables_dir).filter(F.col("in_analysis"))


def complaint_report_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.complaint_report_by_category(_analysed(spark, tables_dir))


def complaint_report_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _analysed(spark, tables_dir).withColumn(
        "state", F.when(F.col("in_senders"), F.col("state")))
    return reports.complaint_report_by_state(docs)


def monthly_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_category_trend(_analysed(spark, tables_dir),
                                          table(spark, tables_dir, "doc_registry"))


def top_complaint_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_complaint_subjects(_analysed(spark, tables_dir))


def _in_both(spark, tables_dir):
    view = _view(spark, tables_dir).select("document_id", "in_analysis", "in_senders",
                                           "is_complaint", "category", "email")
    return keep_rows(view, F.col("in_analysis") & F.col("in_senders"))


def repeat_complainers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_complainers(_in_both(spark, tables_dir))


def sender_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sender_reach_approx(_in_both(spark, tables_dir))


def link_repeat_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = _view(spark, tables_dir).select("document_id", "in_senders", "email", "phone")
    senders = keep_rows(view, F.col("in_senders"))
    return graph.link_repeat_senders(senders.select("document_id", "email", "phone"))


def document_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.document_turnaround(table(spark, tables_dir, "doc_registry"),
                                       table(spark, tables_dir, "model_answers"))


def complaint_cases(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """A sender's complaints that closely follow one another count as one case."""
    view = _view(spark, tables_dir).select("document_id", "in_analysis", "is_complaint", "category", "email")
    complaints = keep_rows(view, F.col("in_analysis") & F.col("is_complaint"))
    return reports.complaint_cases(complaints, table(spark, tables_dir, "doc_registry"), gap_days)


def verify_sender_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sender details that their own letter doesn't contain."""
    senders = gold.build_sender_analysis(table(spark, tables_dir, "model_answers"))
    return reports.unsupported_sender_values(senders, table(spark, tables_dir, "letter_texts"))
