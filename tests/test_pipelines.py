"""End-to-end analysis accounts for every document: it is analysed or listed with a reason."""

import pytest
from pyspark.sql import functions as F

from missive.functions.files import document_id_of, modality
from missive.plans import pipelines
from missive.session import WAREHOUSE_CONF
from missive.sources.tables import read_table


@pytest.fixture
def warehouse(spark, tmp_path):
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path))
    yield tmp_path
    spark.conf.unset(WAREHOUSE_CONF)


def ids(df):
    return {r[0] for r in df.select("document_id").collect()}


def test_text_documents_are_analysed_or_listed(spark, data_root, warehouse):
    tables = f"{data_root}/odd"
    analysed = ids(pipelines.analyze_text_documents(spark, tables))
    failed = spark.read.parquet(f"{warehouse}/analysis-*/failures")
    inbox = read_table(spark, tables, "inbox_files").where(modality(F.col("path")) == "files")
    letters = read_table(spark, tables, "letter_texts")
    assert analysed | ids(failed) == (ids(inbox.select(document_id_of(F.col("path")).alias("document_id")))
                                      | ids(letters))
    assert ids(letters.where("text is null")) <= ids(failed)
    assert failed.where("reason is null").count() == 0


def test_scans_are_analysed_or_listed(spark, data_root, warehouse):
    tables = f"{data_root}/odd"
    analysed = ids(pipelines.analyze_image_documents(spark, tables))
    failed = spark.read.parquet(f"{warehouse}/image-analysis-*/failures")
    scans, pages = (read_table(spark, tables, name) for name in ("ocr_results", "page_images"))
    assert ids(scans) & ids(pages) <= analysed | ids(failed)
    assert ids(scans.where("pages is null")) <= ids(failed)
