"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from missive.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 512


#: Where ``settle`` wrote the tables that are still in use.
settled: dict[DataFrame, str] = {}


def settle(frame: DataFrame, name: str = "step") -> DataFrame:
    """Write the rows to the cluster's shared folder and read them back, so that later steps
    neither repeat the work before them nor lose it with an executor."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    settled[table] = path
    return table


def release(spark: SparkSession, *tables: DataFrame) -> None:
    """Delete tables that ``settle`` wrote and that nothing reads any more. Collecting garbage lets Spark
    also remove the shuffle files of the steps that are done."""
    jvm = spark.sparkContext._jvm
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(settled.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    gc.collect()
    jvm.java.lang.System.gc()


def settle_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Settle what ``make`` returns and delete the tables that were written on the way to it."""
    earlier = set(settled)
    table = settle(make(), name)
    release(spark, *set(settled) - earlier - {table})
    return table


def in_training_part(doc_id: Column) -> Column:
    """True for the four fifths of documents whose labels may be learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def hashed_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Up to ``most`` rows, those with the least hashes of a column of distinct values. Few more than these
    pass the bound on the hash, so that the amount sent to the Spark driver doesn't grow with the rows."""
    share = min((1.2 * most + 100) / max(rows.count(), 1), 1.0)
    place = F.xxhash64(key)
    return (rows.where(place <= min(int(share * 2.0 ** 64) - (1 << 63), (1 << 63) - 1))
            .orderBy(place, key).limit(most))


def map_rows(frame: DataFrame, make: Callable[[], Callable[[dict], dict]],
             schema: str | StructType) -> DataFrame:
    """Apply a function of column lists to slices of every partition.

    ``make`` runs once per task and returns the function, so that tables and models are
    built once and not per batch. Slices keep the memory of a task small when texts are long.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    out = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = work(batch.slice(start, SLICE_ROWS).to_pydict())
                yield pa.RecordBatch.from_pydict(rows, schema=out)

    return frame.mapInArrow(run, schema)
