"""Reading input tables and writing output tables safely.

Tables are Parquet folders. Writes that must be idempotent use dynamic partition overwrite:
replaying the same batch replaces exactly the partitions it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missive.session import ensure_utc


# How much of a table with pixels or file bytes a task decodes, and sends to Python, at a time.
SMALL_BATCHES = {"spark.sql.parquet.columnarReaderBatchSize": "16", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def holds_bytes(kind: T.DataType) -> bool:
    """Whether rows of this type carry binary values, at any depth of structs."""
    if isinstance(kind, T.StructType):
        return any(holds_bytes(field.dataType) for field in kind)
    return isinstance(kind, T.BinaryType)


def session_for_bytes(spark: SparkSession) -> SparkSession:
    """A session with the same settings but small batches. The usual 4,096 rows of decoded images take
    hundreds of megabytes in every task."""
    session = spark.newSession()
    kept = {key: value for key, value in spark.conf.getAll.items()
            if spark.conf.isModifiable(key) or not key.startswith("spark.")}
    for key, value in (kept | SMALL_BATCHES).items():
        session.conf.set(key, value)
    return session


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder, in small batches if it holds pixels or file bytes."""
    rows = spark.read.parquet(path)
    return session_for_bytes(spark).read.schema(rows.schema).parquet(path) if holds_bytes(rows.schema) else rows


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    ensure_utc(spark)
    return read_rows(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table, or an empty frame of ``schema`` when it was never written."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def rewrite_in_place(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` even when ``df`` reads that table.

    The new rows are first written to the reliable checkpoint folder, which cuts the
    lineage to the old files; if the overwrite fails, the checkpoint still holds them.
    """
    staged = df.checkpoint(eager=True)
    staged.write.mode("overwrite").parquet(path)
    return staged.sparkSession.read.parquet(path)


def bucket_of(key, buckets: int):
    """Stable hash bucket of a key, used to partition tables that are merged by key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when a table has fewer files than the cluster has cores.

    A Parquet file written as one row group is read by one task however large it is; text
    work (regular expressions over whole letters) then runs on one core. At scale there are many
    files and this adds no shuffle. The files are known to the plan, so no job runs here.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < target:
        return df.repartition(target)
    return df
