"""End-to-end jobs: letters to silver answers, gold tables and redacted images.

Both jobs use the built-in rule backend; ``missive.operators.inference`` runs the same
questions through a user-supplied model and produces the same answer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.functions.files import document_id_of
from missive.operators import analysis, images, ocr
from missive.plans.common import now_utc, table
from missive.plans.gold import publish_gold
from missive.session import work_dir
from missive.sources import files
from missive.sources.tables import overwrite_partitions, spread


def inbox_texts(inbox: DataFrame) -> DataFrame:
    """Text files of the inbox as (document_id, text, error); unreadable ones have an error."""
    known = inbox.withColumn("document_id", document_id_of(F.col("path")))
    return files.read_text_documents(known, ("document_id",))


def store_failures(failures: DataFrame, root: str, batch_id: str) -> None:
    """Keep (document_id, reason) of the documents that could not be analysed in this batch."""
    overwrite_partitions(failures.select("document_id", "reason", F.lit(batch_id).alias("batch_id")),
                         f"{root}/failures", ["batch_id"])


def store_answers(answers: DataFrame, root: str, batch_id: str, run_ts) -> str:
    """Append answer rows to the silver table as one batch (a replay replaces it)."""
    path = f"{root}/responses"
    rows = answers.select("document_id", "task", "response",
                          F.lit(None).cast("string").alias("error"),
                          F.lit(run_ts).cast("timestamp").alias("updated_at"),
                          F.lit(batch_id).alias("batch_id"))
    overwrite_partitions(rows, path, ["batch_id"])
    return path


def analyze_letters(spark: SparkSession, letters: DataFrame, root: str, batch_id: str,
                    run_ts) -> DataFrame:
    answers = analysis.rule_answers(spread(letters))
    silver = spark.read.parquet(store_answers(answers, root, batch_id, run_ts))
    paths = publish_gold(silver.drop("batch_id", "error"), f"{root}/gold", batch_id)
    return (spark.read.parquet(paths["document_analysis"])
            .filter(F.col("batch_id") == batch_id).drop("batch_id"))


def analyze_text_documents(spark: SparkSession, tables_dir: str, batch_id: str = "text") -> DataFrame:
    """Letters from the inbox's text files and the stored letter texts, analysed end to end.

    Inbox ids are derived from file paths and never equal stored ids, so the two sources
    are a plain union (no shuffle of the texts). Unreadable files and letters without a text are
    listed in the table ``failures``.
    """
    run_ts = now_utc()
    root = work_dir(spark, "analysis")
    letters = (inbox_texts(table(spark, tables_dir, "inbox_files"))
               .unionByName(table(spark, tables_dir, "letter_texts"), allowMissingColumns=True))
    store_failures(letters.filter(F.col("text").isNull())
                   .select("document_id", F.coalesce("error", F.lit("no_text")).alias("reason")), root, batch_id)
    return analyze_letters(spark, letters.filter(F.col("error").isNull()).drop("error"), root, batch_id, run_ts)


def analyze_image_documents(spark: SparkSession, tables_dir: str, batch_id: str = "image") -> DataFrame:
    """Scanned letters end to end: OCR text, six analyses, gold tables, blurred images.

    Landed files and pages that do not decode and scans whose recognition failed are listed in the
    table ``failures``.
    """
    run_ts = now_utc()
    root = work_dir(spark, "image-analysis")
    inbox = table(spark, tables_dir, "inbox_files")
    undecoded = images.decode_image_documents(inbox).filter(~F.col("ok")).select(
        document_id_of(F.col("path")).alias("document_id"))
    pages = table(spark, tables_dir, "page_images")
    scans = table(spark, tables_dir, "ocr_results")
    decodes = F.coalesce(F.col("image.height") > 0, F.lit(False))
    decodable = pages.filter(decodes).select("document_id")
    undecoded = undecoded.unionByName(pages.filter(~decodes).select("document_id"))
    unrecognised = scans.filter(F.col("pages").isNull()).select(
        "document_id", F.coalesce("error", F.lit("no_text")).alias("reason"))
    store_failures(undecoded.withColumn("reason", F.lit("undecodable_image")).unionByName(unrecognised),
                   root, batch_id)
    letters = (ocr.ocr_to_text(scans.join(decodable, "document_id", "left_semi"))
               .filter(F.col("text").isNotNull()).select("document_id", "text"))
    gold = analyze_letters(spark, letters, root, batch_id, run_ts)

    words = analysis.sender_pii_words(scans, pages)
    images.blur_words(pages, scans, words).write.parquet(f"{root}/redacted_images")
    return gold
