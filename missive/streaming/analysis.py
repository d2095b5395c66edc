"""Analysing files as they arrive: from a landed file to its six answers and the gold tables.

Each micro-batch is ingested as in ``missive.streaming.ingest``. Its letters then get all six answers,
text files from a letter backend and images from a vision model; the answers go to the silver table
``responses`` and from there to the gold tables, and the status is written last. One document id, which
follows from the file's path, runs through all tables. Every write replaces what the same batch wrote
before, so a batch that is replayed after a crash between any two writes adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.operators.analysis import rule_answers
from missive.operators.answers import TASKS
from missive.plans.gold import publish_gold
from missive.sources.tables import read_or_empty, spread
from missive.streaming.ingest import TEXTS_SCHEMA, IngestWriter

ANSWERS_SCHEMA = "document_id string, task string, response string, updated_at timestamp"
ANALYSIS_SCHEMA = "document_id string, is_complaint boolean, category string, subject string"

#: Takes documents (document_id and text, or document_id, path and content) and returns their answers
#: (document_id, task and response).
Backend = Callable[[DataFrame], DataFrame]


class AnalysisWriter(IngestWriter):
    """``foreachBatch`` function that ingests the files of a batch and analyses them."""

    steps = ("register", "extract_texts", "store_answers", "publish_gold", "write_status")

    def __init__(self, root: str, tag: str, image_backend: Backend, letter_backend: Backend = rule_answers):
        super().__init__(root, tag)
        self.image_backend = image_backend
        self.letter_backend = letter_backend

    def store_answers(self, spark: SparkSession, bid: str) -> None:
        letters = self.rows_of(spark, "texts", TEXTS_SCHEMA, bid).select("document_id", "text")
        images = (self.landed(spark, bid).where("reason is null and modality = 'images'")
                  .select("document_id", "path", "content"))
        columns = ["document_id", "task", "response"]
        answers = self.letter_backend(spread(letters)).select(columns).unionByName(
            self.image_backend(images).select(columns))
        self.write(answers.where(F.col("task").isin(*TASKS)).withColumn("updated_at", F.current_timestamp()),
                   "responses", bid)

    def publish_gold(self, spark: SparkSession, bid: str) -> None:
        publish_gold(self.rows_of(spark, "responses", ANSWERS_SCHEMA, bid), self.path("gold"), bid)


def analysed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per ingested file: its analysis, or the reason why it has none."""
    status = read_or_empty(spark, f"{root}/status",
                           "document_id string, path string, modality string, status string, error string")
    analysis = read_or_empty(spark, f"{root}/gold/document_analysis", ANALYSIS_SCHEMA)
    return status.join(analysis, "document_id", "left").select(
        "document_id", "path", "modality", "status", F.col("error").alias("reason"), "is_complaint", "category", "subject")
