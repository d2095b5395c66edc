"""Merging answer batches into the bucketed gold store equals a full rebuild."""

import datetime as dt

from pyspark.sql import functions as F

from missive.operators.gold import build_document_analysis
from missive.operators.reports import complaint_report_by_category
from missive.operators.upsert import DocumentAnalysisStore
from missive.session import work_dir
from missive.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_in_pieces_equals_rebuild(spark, data_root):
    answers = read_table(spark, f"{data_root}/odd", "model_answers")
    store = DocumentAnalysisStore(spark, work_dir(spark, "test-upsert"), buckets=4, with_counts=True)
    cutoff = dt.datetime(2024, 7, 1)
    early = F.coalesce(F.col("updated_at") < F.lit(cutoff), F.lit(False))
    store.merge(answers.filter(~early))
    store.merge(answers.filter(early))
    store.merge(answers.filter(early))
    want = build_document_analysis(answers)
    assert rows(store.gold()) == rows(want)
    assert rows(store.counts()) == rows(complaint_report_by_category(want))
