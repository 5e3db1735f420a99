"""Intermediate tables in the session's shared folder, and Arrow stages over DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamtally.session import new_work_dir, ship_package


def store(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Cuts the lineage: a lost executor costs no more than the tasks it ran.
    Tables with rows of several MB need a limit of ``rows_per_file``: Parquet
    is written and read by numbers of rows, whatever their size.
    """
    return _written(df, new_work_dir(df.sparkSession, name) + "/rows", rows_per_file)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A :func:`store` whose tables are removed at the end of the ``with`` block; only results outlive it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(new_work_dir(spark, "passing"))
    try:
        yield lambda df, name: _written(df, f"{folder.toString()}/{name}")
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``function`` over every Arrow batch of ``df``, on the executors."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)
        pa.default_memory_pool().release_unused()  # the worker lives on beside those of later stages

    return df.mapInArrow(run, schema)
