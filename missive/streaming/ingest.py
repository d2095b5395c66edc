"""Incremental ingest: every landed file is handled exactly once as files keep arriving.

The landing folder (or any stream with ``path, modification_time, length, content``) is read
with Structured Streaming and a checkpoint. Each micro-batch lands bronze rows, registers new
documents, extracts the text of processed text files and writes the status table last. All
writes are dynamic overwrites of the batch's own ``batch_id`` partition, so a replayed
micro-batch (after a crash, possibly in the middle of a write) replaces what it wrote before
instead of adding rows; nothing needs a transaction spanning tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from missive.functions.files import document_id_of, file_name, last_dot_extension
from missive.sources.files import read_text_documents
from missive.sources.tables import overwrite_partitions, read_or_empty, table_exists

INBOX_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
BRONZE_SCHEMA = "document_id string, path string, modality string, length bigint, content binary, reason string"
TEXTS_SCHEMA = "document_id string, path string, text string"


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Files arriving in a landing folder, as a stream of inbox rows.

    A file counts however old it is: the source's age limit is set beyond any date.
    """
    return (spark.readStream.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", "3650000d")
            .load(folder)
            .select("path", F.col("modificationTime").alias("modification_time"), "length",
                    "content"))


class IngestWriter:
    """``foreachBatch`` function writing bronze, registry, texts and status under ``root``.

    The checked files are written once, as the bronze rows of the batch; the later ``steps`` read
    them from there. Every step replaces what it wrote for the same batch before.
    """

    steps: tuple[str, ...] = ("register", "extract_texts", "write_status")

    def __init__(self, root: str, tag: str):
        self.root = root.rstrip("/")
        self.tag = tag

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_id(self, epoch_id: int) -> str:
        return f"{self.tag}-{epoch_id:012d}"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        bid = self.batch_id(epoch_id)
        self.land(batch, bid)
        for step in self.steps:
            getattr(self, step)(batch.sparkSession, bid)

    def write(self, rows: DataFrame, name: str, bid: str) -> None:
        overwrite_partitions(rows.withColumn("batch_id", F.lit(bid)), self.path(name), ["batch_id"])

    def rows_of(self, spark: SparkSession, name: str, schema: str, bid: str) -> DataFrame:
        """What a step wrote for this batch; nothing when the batch had no rows for it."""
        return read_or_empty(spark, f"{self.path(name)}/batch_id={bid}", schema)

    def land(self, batch: DataFrame, bid: str) -> None:
        from missive.plans.files import file_checks

        self.write(file_checks(batch).withColumn("document_id", document_id_of(F.col("path"))), "bronze", bid)

    def landed(self, spark: SparkSession, bid: str) -> DataFrame:
        return self.rows_of(spark, "bronze", BRONZE_SCHEMA, bid)

    def register(self, spark: SparkSession, bid: str) -> None:
        new = self.landed(spark, bid).select("document_id", "path")
        if table_exists(spark, self.path("registry")):
            known = (spark.read.parquet(self.path("registry"))
                     .filter(F.col("batch_id") != bid)
                     .select(F.col("document_path").alias("path")))
            new = new.join(known, "path", "left_anti")
        self.write(new.select(
            "document_id", F.col("path").alias("document_path"),
            last_dot_extension(file_name(F.col("path"))).alias("document_extension"),
            F.current_timestamp().alias("updated_at")), "registry", bid)

    def extract_texts(self, spark: SparkSession, bid: str) -> None:
        readable = self.landed(spark, bid).filter(F.col("reason").isNull() & (F.col("modality") == "files"))
        self.write(read_text_documents(readable, ("document_id", "path")).drop("error"), "texts", bid)

    def write_status(self, spark: SparkSession, bid: str) -> None:
        self.write(self.landed(spark, bid).select(
            "document_id", "path", "modality",
            F.when(F.col("reason").isNull(), "processed").otherwise("failed").alias("status"),
            F.col("reason").alias("error")), "status", bid)


def run_tag(checkpoint: str) -> str:
    """Batch ids restart with a new checkpoint, so they are prefixed by a tag of it."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


def start_ingest(stream: DataFrame, root: str, checkpoint: str, writer: IngestWriter | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it drains what has arrived and stops."""
    writer = writer or IngestWriter(root, run_tag(checkpoint))
    builder = (stream.writeStream.foreachBatch(writer)
               .option("checkpointLocation", checkpoint)
               .queryName(f"ingest_{run_tag(checkpoint)}"))
    builder = builder.trigger(availableNow=True) if available_now else builder.trigger(
        processingTime="30 seconds")
    return builder.start()


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """The status table: one row per ingested file."""
    return spark.read.parquet(f"{root.rstrip('/')}/status").select("path", "modality", "status")
