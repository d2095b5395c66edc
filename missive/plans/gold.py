"""Jobs that resolve answers and publish the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.operators import gold as ops
from missive.operators.upsert import DocumentAnalysisStore
from missive.plans.common import publish, table
from missive.session import work_dir
from missive.sources.tables import overwrite_partitions


def resolve_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.resolve_verdict(table(spark, tables_dir, "model_answers"))


def resolve_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.resolve_category(table(spark, tables_dir, "model_answers"))


def resolve_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.resolve_subject(table(spark, tables_dir, "model_answers"))


def split_array_valued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the sender_rejects table."""
    rejects = ops.split_array_valued(table(spark, tables_dir, "model_answers"))
    return publish(rejects, spark, "sender_rejects")


def build_sender_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the sender_analysis gold table."""
    return publish(ops.build_sender_analysis(table(spark, tables_dir, "model_answers")),
                   spark, "sender_analysis")


def build_document_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the document_analysis gold table."""
    return publish(ops.build_document_analysis(table(spark, tables_dir, "model_answers")),
                   spark, "document_analysis")


def publish_gold(answers: DataFrame, root: str, batch_id: str) -> dict[str, str]:
    """Write the three gold tables for one batch; publishing a batch again replaces it."""
    outputs = ops.gold_tables(answers)
    paths = {}
    for name, df in outputs.items():
        path = f"{root.rstrip('/')}/{name}"
        overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])
        paths[name] = path
    return paths


def publish_gold_tables(spark: SparkSession, tables_dir: str, batch_id: str = "all") -> DataFrame:
    """Publish all stored answers as one gold batch and return document_analysis."""
    answers = table(spark, tables_dir, "model_answers")
    paths = publish_gold(answers, work_dir(spark, "gold"), batch_id)
    return (spark.read.parquet(paths["document_analysis"])
            .filter(F.col("batch_id") == batch_id).drop("batch_id"))


def upsert_document_analysis(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Build gold from answers before ``cutoff``, then merge the later (or undated) ones.

    By default the cutoff is the middle of the answers' time range.
    """
    answers = table(spark, tables_dir, "model_answers")
    if cutoff is None:
        bounds = answers.agg(F.min("updated_at").alias("lo"), F.max("updated_at").alias("hi")).first()
        cutoff = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2 if bounds["lo"] else None
    store = DocumentAnalysisStore(spark, work_dir(spark, "upsert"))
    before = F.col("updated_at") < F.lit(cutoff)
    store.merge(answers.filter(F.coalesce(before, F.lit(False))))
    store.merge(answers.filter(~F.coalesce(before, F.lit(False))))
    return store.gold()
