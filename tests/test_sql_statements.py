"""Every job with a DuckDB statement returns the same rows as the statement."""

import datetime as dt
import importlib

import duckdb
import pytest

from missive.plans.sql import statements

JOB_MODULES = ["answers", "files", "completions", "ocr", "gold", "reports", "pii", "retention"]
TABLES = ["inbox_files", "doc_registry", "letter_texts", "model_answers", "api_replies",
          "ocr_results", "page_images", "task_prompts", "documents", "customer"]


def job_named(name):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"missive.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_statement(spark, tables_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    want = canon(con.execute(statements()[name]).fetchall())
    got = canon(job_named(name)(spark, tables_dir).collect())
    assert len(got) == len(want)
    assert got == want
