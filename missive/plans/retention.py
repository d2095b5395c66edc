"""Job that deletes documents past their retention date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.operators.gold import gold_tables
from missive.operators.retention import last_activity, removal_report, without_documents
from missive.plans.common import table
from missive.session import work_dir

#: Tables that hold a document's letter, scan or model output. The registry stays as it is.
PERSONAL_TABLES = ["letter_texts", "model_answers", "api_replies", "ocr_results", "page_images"]
CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def purge_expired_documents(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF,
                            target: str | None = None) -> DataFrame:
    """Delete all personal data of documents without any activity since ``cutoff``.

    Writes to ``target`` (by default a new folder) the five tables without these documents, as well as
    document_analysis with them, since it holds nothing personal, and sender_analysis without them.
    Returns one row per expired document with its last activity and the number of rows removed.
    """
    target = (target or work_dir(spark, "retention")).rstrip("/")
    tables = {name: table(spark, tables_dir, name) for name in PERSONAL_TABLES}
    activity = last_activity(table(spark, tables_dir, "doc_registry"), tables["model_answers"], tables["api_replies"])
    expired = activity.where(F.col("last_activity") < F.lit(cutoff)).checkpoint()
    # The analysis is built from all answers, while they are still there.
    gold = gold_tables(tables["model_answers"])
    gold["document_analysis"].write.parquet(f"{target}/document_analysis.parquet")
    without_documents(gold["sender_analysis"], expired).write.parquet(f"{target}/sender_analysis.parquet")
    for name, rows in tables.items():
        without_documents(rows, expired).write.parquet(f"{target}/{name}.parquet")
    report = f"{target}/removed_documents.parquet"
    removal_report(expired, list(tables.values())).write.parquet(report)
    return spark.read.parquet(report)
