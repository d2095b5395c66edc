"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from missive.sources.tables import read_rows, read_table
from missive.session import work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def publish(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table folder and return the written rows."""
    path = f"{work_dir(spark, name)}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_rows(spark, path)


def now_utc() -> dt.datetime:
    """Current time in UTC, truncated to milliseconds, as a naive datetime."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return now.replace(microsecond=(now.microsecond // 1000) * 1000)
