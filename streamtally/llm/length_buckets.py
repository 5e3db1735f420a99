"""Batches of a token budget, with as little padding as a number of buckets allows.

A global histogram of lengths goes to a dynamic program that chooses the
bucket boundaries; within a bucket, every batch but the last is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamtally.llm.tables import map_batches
from streamtally.llm.words import NOT_SPACE, slices, text_bytes, word_spans

FINE = 128
SLICE_ROWS = 50_000


def with_word_counts(docs: DataFrame, name: str = "n_words") -> DataFrame:
    """``docs`` and the number of words of each whole ``text``, 0 if it is null, in place of any column of that name."""
    docs = docs.drop(name)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text"):
            _, _, bounds = word_spans(*text_bytes(part.column("text")), NOT_SPACE)
            yield part.append_column(name, pa.array(np.diff(bounds)))

    return map_batches(docs, run, StructType([*docs.schema.fields, StructField(name, LongType())]))


def grid_length(length: Column) -> Column:
    """``length`` rounded up by less than 1 part in ``FINE``, exact up to twice that.

    Keeps the histogram small (``FINE`` values for each doubling) whatever the lengths.
    """
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - int(np.log2(FINE))))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds that minimise the padding of ``counts`` texts of ``lengths`` (ascending)."""
    size = np.array(lengths, float)
    number = np.concatenate(([0.0], np.cumsum(np.array(counts, float))))
    best = np.concatenate(([0.0], np.full(len(size), np.inf)))
    starts = []
    for _ in range(min(buckets, len(size))):
        # padded[i, j]: the first i lengths in earlier buckets, the others up to j padded to lengths[j]
        padded = best[:-1, None] + (number[None, 1:] - number[:-1, None]) * size[None, :]
        padded[np.tril_indices(len(size), -1)] = np.inf
        starts.append(padded.argmin(axis=0))
        best = np.concatenate(([0.0], padded.min(axis=0)))
    bounds, end = [], len(size)
    for start in reversed(starts):
        if end:
            bounds.append(lengths[end - 1])
            end = int(start[end - 1])
    return bounds[::-1]


def pack(docs: DataFrame, length: str, budget: int = 16_384, buckets: int = 16) -> DataFrame:
    """A batch for every row of ``docs``, by the whole number in its column ``length``.

    Adds padded_length (the bucket's boundary), batch (numbered from 0 in
    each bucket) and slot (place in the batch, from 0).  A batch holds
    budget // padded_length rows, or one row that is longer than the budget;
    nothing is cut or left out.  A null length counts as 0.  Rows keep their
    other columns, and repeated rows are each packed.  Columns of ``docs``
    with the names of the new ones are replaced.
    """
    docs = docs.drop("padded_length", "batch", "slot")
    own = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0))
    histogram = docs.groupBy(grid_length(own).alias("padded")).count().orderBy("padded").collect()
    if not histogram:
        return docs.selectExpr("*", "0L AS padded_length", "0L AS batch", "0 AS slot")
    bounds = best_boundaries([r.padded for r in histogram], [r["count"] for r in histogram], buckets)
    edges = F.array(*(F.lit(b).cast("long") for b in bounds))
    bucketed = docs.withColumn("padded_length", F.get(F.filter(edges, lambda b: b >= own), F.lit(0)))
    # A bucket may hold most rows: number them in slices, then add the rows of the slices before.
    slices = -(-sum(r["count"] for r in histogram) // SLICE_ROWS)
    order = F.xxhash64(*(f"`{c}`" for c in docs.columns))
    sliced = bucketed.withColumn("__order", order).withColumn("__slice", F.pmod("__order", F.lit(slices)))
    before = Window.partitionBy("padded_length").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("padded_length", "__slice").agg(F.count("*").alias("__rows")).withColumn(
        "__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows")
    place = F.row_number().over(Window.partitionBy("padded_length", "__slice").orderBy("__order")) - 1
    capacity = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))))
    return (sliced.withColumn("__place", place).join(offsets, ["padded_length", "__slice"])
            .withColumn("__place", F.col("__place") + F.col("__before"))
            .select(*(f"`{c}`" for c in docs.columns), "padded_length", F.floor(F.col("__place") / capacity).alias("batch"),
                    F.pmod("__place", capacity).cast("int").alias("slot")))
