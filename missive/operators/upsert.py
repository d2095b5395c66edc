"""Keeping document_analysis current as answers keep arriving, without full rewrites.

Two tables live under one root, both partitioned by a hash bucket of ``document_id``:

* ``state``: the current answer per (document, task) for the three gold tasks, as the
  ranking struct of :func:`missive.operators.answers.current_answer`. The ranking is a total
  order, so merging a batch is a ``max`` and late, older or repeated rows change nothing.
* ``gold``: document_analysis rows.

A merge touches only the buckets of the documents in the batch: those partitions are
rebuilt from the old rows plus the batch and replaced with dynamic partition overwrite, so
replaying a batch gives the same table. Rows are grouped by bucket before writing, so every
bucket is one file however many tasks produced it. Optional counts per category are kept per bucket
(recomputed for the touched buckets only, replacing their partitions in place); the
counts per category are the sum over the buckets, a few rows per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.operators.answers import current_answer
from missive.operators.gold import analysis_columns
from missive.sources.tables import bucket_of, overwrite_partitions, read_or_empty, table_exists

GOLD_TASKS = ["classification", "category", "subject"]
STATE_SCHEMA = ("document_id string, task string, "
                "cur struct<has:boolean, updated_at:timestamp, response:string>, bucket int")
GOLD_SCHEMA = ("document_id string, is_complaint boolean, category string, subject string, "
               "bucket int")
COUNTS_SCHEMA = "category string, documents bigint, complaints bigint, complaint_share double"


class DocumentAnalysisStore:
    """The bucketed state and gold tables under ``root``; ``merge`` folds in a batch."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, with_counts: bool = False):
        """``buckets`` fixes the layout of a store for its lifetime; size it so that one
        bucket of the gold table is a few hundred megabytes at the expected volume."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.with_counts = with_counts

    @property
    def state_path(self):
        return f"{self.root}/state"

    @property
    def gold_path(self):
        return f"{self.root}/document_analysis"

    @property
    def bucket_counts_path(self):
        return f"{self.root}/category_counts_by_bucket"

    def state(self) -> DataFrame:
        return read_or_empty(self.spark, self.state_path, STATE_SCHEMA)

    def gold(self) -> DataFrame:
        return read_or_empty(self.spark, self.gold_path, GOLD_SCHEMA).drop("bucket")

    def counts(self) -> DataFrame:
        """Documents, complaints and complaint share per category, summed over buckets."""
        if not table_exists(self.spark, self.bucket_counts_path):
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return (self.spark.read.parquet(self.bucket_counts_path)
                .groupBy("category")
                .agg(F.sum("documents").cast("bigint").alias("documents"),
                     F.sum("complaints").cast("bigint").alias("complaints"))
                .withColumn("complaint_share", F.col("complaints") / F.col("documents")))

    def merge(self, answers: DataFrame) -> None:
        """Fold a batch of answer rows into the state and the gold table."""
        batch = (answers.filter(F.col("task").isin(*GOLD_TASKS))
                 .groupBy("document_id", "task").agg(current_answer().alias("cur"))
                 .withColumn("bucket", bucket_of(F.col("document_id"), self.buckets))
                 .checkpoint())
        if batch.isEmpty():
            return
        touched_docs = batch.select("document_id", "bucket").distinct()
        touched_buckets = touched_docs.select("bucket").distinct()

        old_state = self.state().join(touched_buckets, "bucket", "left_semi")
        new_state = (old_state.unionByName(batch)
                     .groupBy("document_id", "task", "bucket").agg(F.max("cur").alias("cur"))
                     .select("document_id", "task", "cur", "bucket")
                     .checkpoint())

        old_gold = read_or_empty(self.spark, self.gold_path, GOLD_SCHEMA).join(
            touched_buckets, "bucket", "left_semi")
        fresh = self._analysis(new_state.join(touched_docs.select("document_id"),
                                              "document_id", "left_semi"))
        kept = old_gold.join(touched_docs.select("document_id"), "document_id", "left_anti")
        new_gold = kept.unionByName(fresh).checkpoint()

        overwrite_partitions(new_state.repartition("bucket"), self.state_path, ["bucket"])
        overwrite_partitions(new_gold.repartition("bucket"), self.gold_path, ["bucket"])
        if self.with_counts:
            self._update_counts(new_gold)

    def _analysis(self, state: DataFrame) -> DataFrame:
        task = F.col("task")

        def pick(name):
            return F.max(F.when(task == name, F.col("cur")))

        per_doc = state.groupBy("document_id", "bucket").agg(
            pick("classification")["response"].alias("c"), pick("category")["response"].alias("g"),
            pick("subject")["response"].alias("s"))
        return analysis_columns(per_doc, "c", "g", "s", keep=("bucket",)).select(
            "document_id", "is_complaint", "category", "subject", "bucket")

    def _update_counts(self, touched_gold: DataFrame) -> None:
        complaint = F.coalesce(F.col("is_complaint"), F.lit(False))
        per_bucket = (touched_gold.groupBy("bucket", "category")
                      .agg(F.count(F.lit(1)).alias("documents"),
                           F.count_if(complaint).alias("complaints")))
        overwrite_partitions(per_bucket.repartition("bucket"), self.bucket_counts_path, ["bucket"])

    def exists(self) -> bool:
        return table_exists(self.spark, self.gold_path)
