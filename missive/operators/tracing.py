"""How far documents got on their way from registration to answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.operators.answers import answered_tasks
from missive.operators.completions import final_completion_outcome


def has_words(pages):
    """Whether recognised pages hold any word."""
    return F.exists(pages, lambda page: F.exists(page["lines"], lambda line: F.exists(
        line["words"], lambda word: word.isNotNull())))


def trace_documents(registry: DataFrame, letters: DataFrame, images: DataFrame, ocr: DataFrame,
                    replies: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per document id found in any of the tables, with what each of them knows about it.

    Ids that only some tables have show where the tables don't line up. Every table gives short rows of
    an id and what it knows, and one aggregation brings them together without a join; texts and pixels
    are not shuffled.
    """
    known = [registry.select("document_id", F.lit(True).alias("registered")),
             letters.select("document_id", (F.col("text") != "").alias("has_text")),
             images.select("document_id", (F.col("image.height") > 0).alias("has_image")),
             ocr.select("document_id", has_words(F.col("pages")).alias("has_words")),
             final_completion_outcome(replies).select("document_id", (F.col("outcome") != "ok").alias("failed")),
             answers.select("document_id"),
             answered_tasks(answers).select("document_id", F.bit_count("mask").alias("answered"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), known)
    flags = ["registered", "has_text", "has_image", "has_words"]
    return rows.groupBy("document_id").agg(
        *[F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in flags],
        F.count_if("failed").alias("failed_calls"), F.coalesce(F.max("answered"), F.lit(0)).cast("int").alias("answered"))
