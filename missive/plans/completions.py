"""Jobs over raw model replies and chat requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.operators import completions as ops
from missive.plans.common import table
from missive.session import work_dir
from missive.sources.tables import overwrite_partitions


def unwrap_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unwrap_completion(table(spark, tables_dir, "api_replies"))


def final_completion_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.final_completion_outcome(table(spark, tables_dir, "api_replies"))


def append_answers(answers: DataFrame, table_path: str, batch_id: str) -> None:
    """Append answer rows as one batch; writing the same batch again replaces it."""
    overwrite_partitions(answers.withColumn("batch_id", F.lit(batch_id)), table_path, ["batch_id"])


def store_completions_as_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append successful replies to an answer table; the batch is written twice to show a
    replay adds nothing."""
    answers = ops.completions_as_answers(table(spark, tables_dir, "api_replies"))
    path = f"{work_dir(spark, 'answers')}/answers"
    for _ in range(2):
        append_answers(answers, path, "replies")
    return spark.read.parquet(path).select("document_id", "task", "response", "updated_at")


def api_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.api_error_summary(table(spark, tables_dir, "api_replies"))


def token_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.token_usage_report(table(spark, tables_dir, "api_replies"))


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.build_requests(table(spark, tables_dir, "letter_texts"),
                              table(spark, tables_dir, "task_prompts"))


def build_image_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.build_image_requests(table(spark, tables_dir, "inbox_files"),
                                    table(spark, tables_dir, "task_prompts"))
