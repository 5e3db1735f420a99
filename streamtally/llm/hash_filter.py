"""A filter of constant size that spares rows without a partner from a join's shuffle.

With very many values it lets more rows pass, never fewer; the join that
follows decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import map_batches

FILTER_BITS = 1 << 24
PART_BITS = 1 << 15  # of one bitmap in Spark


def occurring(values: DataFrame) -> np.ndarray:
    """For each of ``FILTER_BITS`` remainders, whether the only column of ``values`` (long, no nulls) has it."""
    place = F.pmod(F.col(f"`{values.columns[0]}`"), F.lit(FILTER_BITS)) + 1
    maps = values.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).groupBy("part").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    found = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in maps.collect():
        found[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return np.unpackbits(found, bitorder="little").astype(bool)


def shared_filter(values: DataFrame) -> Broadcast:
    """The remainders that :func:`occurring` finds, for :func:`may_occur` on the executors.

    A bit each: the driver and every executor keep a broadcast on disk, often until the session ends.
    """
    return values.sparkSession.sparkContext.broadcast(np.packbits(occurring(values), bitorder="little"))


def may_occur(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` (unsigned) may be one of those behind a :func:`shared_filter`."""
    place = values % np.uint64(FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def split_by_likely_partner(df: DataFrame, name: str, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``name`` (an integer) may occur in ``values``, and all others, nulls included."""
    wanted = shared_filter(values)

    def rows(likely: bool) -> DataFrame:
        def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            column = batch.column(name)
            numbers = column.fill_null(0).cast(pa.int64()).to_numpy(zero_copy_only=False).view(np.uint64)
            found = may_occur(wanted.value, numbers) & column.is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(found == likely))

        return map_batches(df, run, df.schema)

    return rows(True), rows(False)


def with_likely_partner(df: DataFrame, name: str, values: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``name`` (an integer) may occur in ``values``; those with a null go."""
    return split_by_likely_partner(df.where(df[name].isNotNull()), name, values)[0]
