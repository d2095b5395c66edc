"""Jobs over recognised words and page images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.operators import images, ocr
from missive.plans.common import publish, table


def explode_ocr_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.explode_ocr_words(table(spark, tables_dir, "ocr_results"))


def word_rectangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.word_rectangles(table(spark, tables_dir, "ocr_results"))


def ocr_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.ocr_to_text(table(spark, tables_dir, "ocr_results"))


def match_pii_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.match_pii_words(table(spark, tables_dir, "ocr_results"),
                               table(spark, tables_dir, "api_replies"))


def match_pii_words_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr.match_pii_words_substring(table(spark, tables_dir, "ocr_results"),
                                         table(spark, tables_dir, "api_replies"))


def blur_sender_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blur the sender's words in every page image and store the redacted images."""
    blurred = images.blur_sender_regions(table(spark, tables_dir, "page_images"),
                                         table(spark, tables_dir, "ocr_results"),
                                         table(spark, tables_dir, "api_replies"))
    return publish(blurred, spark, "redacted_images")
