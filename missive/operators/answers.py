"""Operators over the append-only history of model answers (silver layer).

Rows are ``document_id, task, response, updated_at``. Reruns append new answers, so every
consumer first settles on one current answer per document and task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.functions.answers import (CLEANED_TASKS, FENCE, flatten_leaves, strip_code_fences,
                                       variant_kind, with_parsed)

# The six analysis tasks, in the order they are asked.
TASKS = ["classification", "pii", "sender", "category", "subject", "mask"]


def current_answer(condition: Column | None = None) -> Column:
    """Aggregate picking the current answer: non-null first, newest, then greatest text.

    The result is a struct ``(has, updated_at, response)``; ``max`` of a struct orders field
    by field with nulls lowest, which is exactly the ranking. It is an ordinary aggregate,
    so it is computed partially before the shuffle even for a document with huge history.
    """
    ranked = F.struct(F.col("response").isNotNull().alias("has"),
                      F.col("updated_at").alias("updated_at"),
                      F.col("response").alias("response"))
    if condition is not None:
        ranked = F.when(condition, ranked)
    return F.max(ranked)


def latest_response(answers: DataFrame) -> DataFrame:
    """One current answer per (document_id, task) with the number of answers stored."""
    return (answers
            .groupBy("document_id", "task")
            .agg(current_answer().alias("cur"), F.count(F.lit(1)).alias("n_answers"))
            .select("document_id", "task",
                    F.col("cur.response").alias("response"),
                    F.col("cur.updated_at").alias("updated_at"),
                    "n_answers"))


def clean_fenced_answers(answers: DataFrame) -> DataFrame:
    """Strip Markdown fences from the tasks whose answers are parsed as JSON; keep the rest raw."""
    return answers.select(
        "document_id", "task",
        F.when(F.col("task").isin(*CLEANED_TASKS), strip_code_fences(F.col("response")))
         .otherwise(F.col("response")).alias("response"),
        "updated_at")


def answer_shape_profile(answers: DataFrame) -> DataFrame:
    """Count answers per task by shape (object, array, scalar, text, null) and fencing."""
    fenced = F.coalesce(F.col("response").contains(FENCE), F.lit(False))
    shape = F.when(F.col("response").isNull(), "null").otherwise(
        F.coalesce(variant_kind(F.col("_v")), F.lit("text")))
    return (with_parsed(answers, "response", "_v")
            .select("task", shape.alias("shape"), fenced.alias("fenced"))
            .groupBy("task", "shape", "fenced")
            .agg(F.count(F.lit(1)).alias("rows")))


def flatten_response(answers: DataFrame) -> DataFrame:
    """Key-value rows for every leaf of every current answer that is a JSON object."""
    current = with_parsed(latest_response(answers), "response", "_v", written_numbers=True)
    return (current
            .select("document_id", "task", F.inline(flatten_leaves(F.col("_v"))))
            .select("document_id", "task", "path", "key", "value_type", "value"))


def select_documents(answers: DataFrame, ids) -> DataFrame:
    """All stored answers of the given documents; ``ids`` is a list or a one-column frame.

    The ids are semi-joined, so a repeated id never repeats rows and the join
    strategy (broadcast when the id set is small by statistics, shuffle otherwise) is left
    to the optimizer.
    """
    if not isinstance(ids, DataFrame):
        ids = answers.sparkSession.createDataFrame([(str(i),) for i in ids], "document_id string")
    keys = ids.select(F.col(ids.columns[0]).alias("document_id"))
    return answers.join(keys, "document_id", "left_semi").select(
        "document_id", "task", "response", "updated_at")


def _task_mask(tasks: Iterable[str]) -> Column:
    index = F.array_position(F.array(*[F.lit(t) for t in tasks]), F.col("task"))
    return F.when(index > 0, F.pow(F.lit(2), index - 1).cast("int"))


def answered_tasks(answers: DataFrame) -> DataFrame:
    """Per document: bit mask of the six tasks having a non-null answer, and whether any
    row of the six tasks exists. Aggregates partially before the shuffle."""
    return (answers
            .filter(F.col("task").isin(*TASKS))
            .groupBy("document_id")
            .agg(F.bit_or(F.when(F.col("response").isNotNull(), _task_mask(TASKS)))
                  .alias("mask")))


def _missing_from_mask(mask: Column) -> Column:
    tasks = F.array(*[F.lit(t) for t in TASKS])
    m = F.coalesce(mask, F.lit(0))
    missing = F.filter(tasks, lambda t, i: F.pmod(F.floor(m / F.pow(F.lit(2), i)), 2) == 0)
    return F.array_sort(missing)


def registered_ids(registry: DataFrame) -> DataFrame:
    return registry.select("document_id").distinct()


def incomplete_documents(registry: DataFrame, answers: DataFrame) -> DataFrame:
    """Registered documents lacking a usable answer for at least one of the six tasks."""
    done = answered_tasks(answers)
    missing = _missing_from_mask(F.col("mask"))
    return (registered_ids(registry)
            .join(done, "document_id", "left")
            .select("document_id", missing.alias("missing"))
            .filter(F.size("missing") > 0)
            .select("document_id", "missing", F.size("missing").alias("n_missing")))


def route_outcome(registry: DataFrame, answers: DataFrame) -> DataFrame:
    """Status of every registered document: unprocessed, processed or failed."""
    done = answered_tasks(answers).withColumn("seen", F.lit(True))
    answered = F.bit_count(F.coalesce(F.col("mask"), F.lit(0))).cast("int")
    status = (F.when(F.col("seen").isNull(), "unprocessed")
               .when(answered == len(TASKS), "processed")
               .otherwise("failed"))
    return (registered_ids(registry)
            .join(done, "document_id", "left")
            .select("document_id", answered.alias("answered"), status.alias("status")))


def short_identity(text: Column) -> Column:
    """A string that is equal exactly for equal texts: the text itself or, from 44 bytes on, its SHA-256 in Base64."""
    return F.when(F.octet_length(text) < 44, text).otherwise(F.base64(F.unhex(F.sha2(text, 256))))


def rerun_loops(answers: DataFrame, min_answers: int = 5) -> DataFrame:
    """(document, task) pairs answered at least ``min_answers`` times.

    Counting distinct answers shuffles every one of them, so their identities stand for the texts.
    """
    return (answers
            .groupBy("document_id", "task")
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.min("updated_at").alias("first_at"),
                 F.max("updated_at").alias("last_at"),
                 F.count_distinct(short_identity(F.col("response"))).alias("distinct_responses"))
            .filter(F.col("answers") >= min_answers))


def update_responses(answers: DataFrame, where: Column, value: Column) -> DataFrame:
    """Answers with ``response`` replaced by ``value`` on the rows matching ``where``.

    File tables have no UPDATE; write the result with
    :func:`missive.sources.tables.rewrite_in_place` to replace the stored table.
    """
    return answers.withColumn("response", F.when(where, value).otherwise(F.col("response")))
