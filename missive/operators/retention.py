"""Deleting documents whose retention time is over."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_activity(registry: DataFrame, answers: DataFrame, replies: DataFrame) -> DataFrame:
    """(document_id, last_activity): the latest registration, answer or model call of each document.

    Documents without any time have no row. Only ids and times are read and shuffled.
    """
    times = [registry.select("document_id", F.col("updated_at").alias("at")),
             answers.select("document_id", F.col("updated_at").alias("at")),
             replies.select("document_id", F.col("requested_at").alias("at"))]
    return (reduce(DataFrame.union, times).where(F.col("at").isNotNull())
            .groupBy("document_id").agg(F.max("at").alias("last_activity")))


def without_documents(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows of all other documents, unchanged."""
    return rows.join(documents.select("document_id"), "document_id", "left_anti").select(rows.columns)


def removal_report(expired: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Per expired document, its last activity and how many rows it has in ``tables``.

    The rows are counted from the id columns alone, before the join, so a document that holds a large
    share of a table is one row by then.
    """
    rows = (reduce(DataFrame.union, [t.select("document_id") for t in tables])
            .groupBy("document_id").agg(F.count(F.lit(1)).alias("found")))
    return (expired.join(rows, "document_id", "left")
            .select("document_id", "last_activity", F.coalesce("found", F.lit(0)).cast("long").alias("removed_rows")))
