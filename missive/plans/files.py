"""Jobs over landed files and the document registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.operators.images import decode_image_documents as decode_images
from missive.operators.images import image_facts
from missive.plans.common import now_utc, table
from missive.session import work_dir
from missive.sources import files as ops


def list_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.list_documents(table(spark, tables_dir, "inbox_files"))


def derive_identity(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    return ops.derive_identity(table(spark, tables_dir, "inbox_files"), run_ts or now_utc())


def find_resubmitted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.find_resubmitted_files(table(spark, tables_dir, "inbox_files"))


def daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_intake(table(spark, tables_dir, "inbox_files"))


def dedupe_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedupe_registry(table(spark, tables_dir, "doc_registry"))


def read_text_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.read_text_documents(table(spark, tables_dir, "inbox_files"))


def decode_image_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_images(table(spark, tables_dir, "inbox_files"))


def file_checks(inbox: DataFrame) -> DataFrame:
    """Per file: modality and the first reason it cannot be processed (null when it can).

    Everything is decided within the row, so no join moves the files' bytes.
    """
    mod = F.col("modality")
    text_ok = ops.utf8_text(F.col("content")).isNotNull()
    facts = image_facts(F.when(mod == "images", F.col("content")))
    checked = ops.with_modality(inbox).withColumn("image_ok", facts["ok"])
    reason = (F.when(mod == "unsupported", "unsupported_extension")
               .when(F.col("length") == 0, "empty")
               .when((mod == "files") & ~text_ok, "invalid_utf8")
               .when((mod == "images") & ~F.coalesce(F.col("image_ok"), F.lit(False)),
                     "undecodable_image"))
    return checked.select("path", "modality", "length", "content", reason.alias("reason"))


def quarantine_invalid_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write files that cannot be processed to the failed area, apart from the rest."""
    checked = file_checks(table(spark, tables_dir, "inbox_files")).checkpoint()
    root = work_dir(spark, "bronze")
    failed = checked.filter(F.col("reason").isNotNull())
    failed.write.partitionBy("reason").parquet(f"{root}/failed")
    (checked.filter(F.col("reason").isNull()).drop("reason")
     .write.partitionBy("modality").parquet(f"{root}/processed"))
    return spark.read.parquet(f"{root}/failed").select("path", "reason")


def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every file into a bronze table twice; the second run adds nothing."""
    inbox = table(spark, tables_dir, "inbox_files")
    path = f"{work_dir(spark, 'bronze')}/bronze"
    for _ in range(2):
        ops.write_bronze(ops.land_bronze(inbox), path)
    return spark.read.parquet(path).select("path", "modality", "length", "content")


def register_documents(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Register the inbox's new files; a rerun on the same inbox adds none.

    The given registry is only read; new rows are appended to a registry table of this
    run, and both count as registered. Returns the rows this run appended.
    """
    inbox = table(spark, tables_dir, "inbox_files")
    given = table(spark, tables_dir, "doc_registry")
    registry_path = f"{work_dir(spark, 'registry')}/doc_registry"
    ts = run_ts or now_utc()
    new = ops.append_registry(spark, inbox, registry_path, ts, earlier=given)
    again = ops.append_registry(spark, inbox, registry_path, ts, earlier=given)
    if again.limit(1).count():
        raise RuntimeError("registering the same inbox twice added rows")
    return new
