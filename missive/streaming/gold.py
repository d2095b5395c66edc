"""Live gold tables maintained from a stream of model answers.

Answers arrive out of order and repeated. Each micro-batch is merged into a bucketed store
keyed by document (see ``missive.operators.upsert``): only the touched buckets are
rewritten, an older or repeated answer never replaces a newer one, and a replayed batch
produces the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from missive.operators.upsert import DocumentAnalysisStore

ANSWER_SCHEMA = "document_id string, task string, response string, updated_at timestamp"


def answer_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Answer rows as they are appended to an answer folder (Parquet files)."""
    return (spark.readStream.schema(ANSWER_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def maintain_document_analysis(stream: DataFrame, root: str, checkpoint: str,
                               with_counts: bool = False, buckets: int = 16,
                               available_now: bool = True) -> tuple[StreamingQuery, DocumentAnalysisStore]:
    """Upsert every micro-batch into document_analysis (and category counts) under ``root``."""
    store = DocumentAnalysisStore(stream.sparkSession, root, buckets=buckets,
                                  with_counts=with_counts)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        store.merge(batch)

    builder = (stream.writeStream.foreachBatch(merge)
               .option("checkpointLocation", checkpoint))
    builder = builder.trigger(availableNow=True) if available_now else builder.trigger(
        processingTime="30 seconds")
    return builder.start(), store
