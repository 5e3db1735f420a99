"""Integer sources: a finite range and an unbounded counter stream.

``range_source`` emits 0 .. n-1 as ``id`` (the default size is 100), spread
over the cluster.  ``counter_stream`` emits 0, 1, 2, ... as a stream with a
fixed number of values per micro-batch (Spark's ``rate-micro-batch`` source),
so runs are repeatable; ``rows_per_second`` switches to the wall-clock
``rate`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINITE_SIZE = 100


def range_source(spark: SparkSession, n: int = FINITE_SIZE, partitions: int | None = None) -> DataFrame:
    """Integers 0 to n-1 as column ``id``."""
    return spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)


def counter_stream(spark: SparkSession, rows_per_batch: int = 1000, rows_per_second: int | None = None,
                   partitions: int | None = None) -> DataFrame:
    """An unbounded stream of 0, 1, 2, ... as ``id``, with the emission time as ``emitted_at``."""
    if rows_per_second:
        r = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    else:
        r = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    if partitions:
        r = r.option("numPartitions", partitions)
    return r.load().select(F.col("value").alias("id"), F.col("timestamp").alias("emitted_at"))
