"""Declaring the pipeline's tables at explicit locations in the session catalog.

Tables are plain Parquet (or another file format) folders; declaring them lets SQL users
query ``document_analysis`` and the others by name while jobs keep writing by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the tables as the jobs write them. Jobs add folders per batch; which of the columns
# stand in folder names is found out when a table is read.
TABLE_SCHEMAS = {
    "bronze": "path string, modality string, length bigint, content binary, batch_id string",
    "registry": ("document_id string, document_path string, document_extension string, "
                 "updated_at timestamp, batch_id string"),
    "status": "path string, modality string, status string, error string, batch_id string",
    "texts": "path string, text string, batch_id string",
    "responses": ("document_id string, task string, response string, error string, "
                  "updated_at timestamp, batch_id string"),
    "failures": "document_id string, reason string, batch_id string",
    "document_analysis": ("document_id string, is_complaint boolean, category string, "
                          "subject string, batch_id string"),
    "sender_analysis": ("document_id string, address string, email string, name string, "
                        "phone string, state string, town string, country string, "
                        "zip_code string, batch_id string"),
    "sender_rejects": "document_id string, response string, reason string, batch_id string",
}


def create_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> list[str]:
    """``CREATE TABLE IF NOT EXISTS`` every pipeline table under ``root``; returns the names.

    A session that has read a table sees later batches after ``REFRESH TABLE``; ``scan_table``
    does that by itself.
    """
    for name, columns in TABLE_SCHEMAS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) "
                  f"USING {fmt} LOCATION '{root.rstrip('/')}/{name}'")
    return list(TABLE_SCHEMAS)


def scan_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """A stored table by catalog name, or by path when the name is not in the catalog."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        spark.catalog.refreshTable(name_or_path)
        return spark.table(name_or_path)
    return spark.read.format(fmt).load(name_or_path)
