"""Durable tables: plain writes and batch-keyed merges.

:func:`write_table` writes a DataFrame as Parquet.  The merge functions keep a
table that is updated batch by batch without ever double counting:

* every batch is written to its own folder ``batch_id=<id>`` (optionally
  partitioned further, e.g. by day), replacing any earlier write of the same
  batch, so a retried or replayed batch changes nothing;
* reading resolves the batches per key: ``"replace"`` keeps the row of the
  latest batch (upserts, running totals of an update-mode stream), ``"add"``
  sums the value columns over batches (partial counts of disjoint batches).

Writes cost only the batch, never a rewrite of the whole table; the merge
is a partial aggregation by key when the table is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, with an explicit schema when given.

    Partition columns are read with the types of ``schema``, so a key such as
    ``day = '20260303'`` stays text instead of being inferred as a number.
    """
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def merge_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch of a batch-keyed table, replacing an earlier write of it."""
    target = os.path.join(path, f"batch_id={int(batch_id)}")
    write_table(df, target, partition_by=partition_by, mode="overwrite")


def read_merged(spark: SparkSession, path: str, schema: StructType, key_cols: list[str],
                how: str = "replace", value_cols: list[str] | None = None) -> DataFrame:
    """The table's current content: one row per key, merged over batches.

    ``schema`` lists the stored columns (partition columns included, without
    ``batch_id``).  ``how="replace"`` keeps each key's row from its latest
    batch; ``how="add"`` sums ``value_cols`` over batches.
    """
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    rows = read_stored(spark, path, full)
    others = [f.name for f in schema.fields if f.name not in key_cols]
    if how == "add":
        values = value_cols or []
        rest = [c for c in others if c not in values]
        aggs = [F.sum(c).cast(schema[c].dataType).alias(c) for c in values]
        aggs += [F.max_by(c, "batch_id").alias(c) for c in rest]
        merged = rows.groupBy(*key_cols).agg(*aggs)
    elif how == "replace":
        latest = F.max_by(F.struct(*[F.col(c) for c in others]), "batch_id").alias("_row") if others else None
        merged = rows.groupBy(*key_cols).agg(latest) if latest is not None else rows.select(*key_cols).distinct()
        if others:
            merged = merged.select(*key_cols, *[F.col("_row")[c].alias(c) for c in others])
    else:
        raise ValueError(f"unknown merge {how!r}")
    return merged.select(*[f.name for f in schema.fields])
