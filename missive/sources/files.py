"""Landed files: listing, identity, bronze landing, text reading and file checks.

A landing folder is read with Spark's ``binaryFile`` source, which yields the same columns as
the ``inbox_files`` listing (path, modification_time, length, content). Listing operators
never select ``content``, so Parquet and binaryFile scans skip the bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.functions.files import (document_id_of, file_name, last_dot_extension, modality,
                                     normalize_delimited_text, utc_date, utf8_text)
from missive.sources.tables import read_or_empty, table_exists


def read_landing_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Files under a landing folder as ``path, modification_time, length, content``.

    Spark's file source skips empty files and names starting with '_' or '.'.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", str(recursive).lower())
            .load(path)
            .select("path", F.col("modificationTime").alias("modification_time"),
                    "length", "content"))


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Decoded images of a folder (PNG, JPEG, ...) with Spark's image source.

    Rows are ``path`` and ``image`` (origin, height, width, nChannels, mode, BGR data);
    files that do not decode keep a row with height -1, so they can be routed to failed.
    """
    return (spark.read.format("image").option("dropInvalid", "false")
            .option("recursiveFileLookup", "true").load(path)
            .select(F.col("image.origin").alias("path"), "image"))


def list_documents(inbox: DataFrame) -> DataFrame:
    """Landed files with name, size and time; the content column is never read."""
    return inbox.select("path", file_name(F.col("path")).alias("file_name"),
                        "length", "modification_time")


def derive_identity(inbox: DataFrame, run_ts) -> DataFrame:
    """Stem, extension, run-stamped final name and a deterministic document id per file.

    A name has an extension only when it has a dot after its first character, so hidden
    names such as '.profile' keep their whole name as stem.
    """
    name = file_name(F.col("path"))
    has_ext = F.instr(F.substring(name, 2, 1 << 30), ".") > 0
    ext = F.when(has_ext, last_dot_extension(name))
    stem = F.when(has_ext, F.expr("substring(name, 1, length(name) - length(ext))"))
    stamp = F.date_format(F.lit(run_ts).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    return (inbox
            .select("path", "length", "modification_time", name.alias("name"), ext.alias("ext"))
            .select("path",
                    F.coalesce(stem, F.col("name")).alias("stem"),
                    F.col("ext").alias("extension"),
                    "length", "modification_time")
            .select("path", "stem", "extension",
                    F.concat(F.col("stem"), F.lit("_"), stamp,
                             F.coalesce(F.col("extension"), F.lit(""))).alias("stamped_name"),
                    document_id_of(F.col("path")).alias("document_id")))


def with_modality(inbox: DataFrame) -> DataFrame:
    return inbox.withColumn("modality", modality(F.col("path")))


def land_bronze(inbox: DataFrame) -> DataFrame:
    """Bronze rows: every landed file's bytes unchanged, with its modality."""
    return inbox.select("path", modality(F.col("path")).alias("modality"), "length", "content")


def write_bronze(bronze: DataFrame, table_path: str) -> None:
    """Append files not yet in the bronze table, partitioned by modality.

    Only the ``path`` column of the existing table is read for the anti-join, so a rerun
    over the same files adds no row and costs one narrow scan.
    """
    spark = bronze.sparkSession
    new = bronze
    if table_exists(spark, table_path):
        seen = spark.read.parquet(table_path).select("path")
        new = bronze.join(seen, "path", "left_anti")
    new.write.mode("append").partitionBy("modality").parquet(table_path)


def read_text_documents(inbox: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Text of every 'files' file as normalised comma-separated records, or an error, beside the
    inbox columns named by ``keys``."""
    files = inbox.filter(modality(F.col("path")) == "files")
    text = utf8_text(F.col("content"))
    return files.select(
        *keys,
        normalize_delimited_text(text).alias("text"),
        F.when(text.isNull(), "invalid_utf8").alias("error"))


def find_resubmitted_files(inbox: DataFrame) -> DataFrame:
    """Groups of files with byte-identical content landed under different names.

    Files are grouped by (length, SHA-256 of content) so only 40-byte keys are shuffled,
    never the bytes themselves.
    """
    keyed = (inbox.filter(F.col("length") > 0)
             .select("path", "length", F.sha2(F.col("content"), 256).alias("digest")))
    return (keyed.groupBy("length", "digest")
            .agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("first_path"),
                 F.sort_array(F.collect_list("path")).alias("paths"))
            .filter(F.col("files") >= 2)
            .select("first_path", "files", "length", "paths"))


def daily_intake(inbox: DataFrame) -> DataFrame:
    """Landed files and bytes per UTC day and modality."""
    return (inbox.select(utc_date(F.col("modification_time")).alias("day"),
                         modality(F.col("path")).alias("modality"), "length")
            .groupBy("day", "modality")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.count_if(F.col("length") == 0).alias("empty_files")))


REGISTRY_SCHEMA = ("document_id string, document_path string, document_extension string, "
                   "updated_at timestamp")


def register_documents(inbox: DataFrame, registry: DataFrame, run_ts) -> DataFrame:
    """Registry rows for files whose path is not registered yet.

    The id is derived from the path, so registering the same inbox twice yields the same
    rows, and the anti-join on path makes the second run add none.
    """
    paths = inbox.select("path").distinct()
    known = registry.select(F.col("document_path").alias("path"))
    new = paths.join(known, "path", "left_anti")
    return new.select(
        document_id_of(F.col("path")).alias("document_id"),
        F.col("path").alias("document_path"),
        last_dot_extension(file_name(F.col("path"))).alias("document_extension"),
        F.lit(run_ts).cast("timestamp").alias("updated_at"))


def append_registry(spark: SparkSession, inbox: DataFrame, registry_path: str, run_ts,
                    earlier: DataFrame | None = None) -> DataFrame:
    """Register new files into the registry table at ``registry_path``; returns new rows.

    ``earlier`` is registry rows kept elsewhere (for example a registry that this job may
    only read); paths registered there count as registered too.
    """
    registry = read_or_empty(spark, registry_path, REGISTRY_SCHEMA)
    if earlier is not None:
        registry = registry.unionByName(earlier.select(*registry.columns))
    new = register_documents(inbox, registry, run_ts).checkpoint(eager=True)
    new.write.mode("append").parquet(registry_path)
    return new


def dedupe_registry(registry: DataFrame) -> DataFrame:
    """One registry row per document id: newest, then greatest path and extension."""
    best = F.max(F.struct(F.col("updated_at"), F.col("document_path"), F.col("document_extension")))
    return (registry.groupBy("document_id")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("copies"))
            .select("document_id", F.col("b.document_path").alias("document_path"),
                    F.col("b.document_extension").alias("document_extension"),
                    F.col("b.updated_at").alias("updated_at"), "copies"))
