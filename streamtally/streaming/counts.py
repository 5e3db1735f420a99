"""Streaming counts stored durably, exactly once, last group included.

The count is Spark's stateful streaming aggregation in update mode: every
micro-batch emits the new running totals of the groups it touched, open
groups included, so results are stored as they are produced and the last
group is delivered when input ends (append mode would hold it back until a
watermark passes it).  Each micro-batch is written under its batch id
(:func:`streamtally.sinks.tables.merge_batch`), so a batch replayed after a
failure rewrites, never adds; reading keeps each group's latest total.

Progress and state live in the query's checkpoint, so a stopped query
restarts where it left off.  Without a watermark every group stays in state;
groups are minutes or (type, minute) pairs, so state grows with time, not
with data volume.  With a watermark, rows older than it are dropped and
state for closed windows is evicted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from streamtally.functions.timekeys import MINUTE_TEXT, as_instant, clock_digits
from streamtally.sinks.tables import merge_batch, read_merged


def start_counts(stream: DataFrame, keys: list[Column], result_path: str, checkpoint: str,
                 trigger_available_now: bool = True, query_name: str | None = None,
                 extra_aggs: list[Column] | None = None) -> StreamingQuery:
    """Start counting ``stream`` rows per ``keys`` into the batch-keyed table at ``result_path``.

    ``extra_aggs`` adds running aggregates (such as the group's first time)
    before the count.
    """
    counts = stream.groupBy(*keys).agg(*(extra_aggs or []), F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, result_path, batch_id)

    w = (counts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    if query_name:
        w = w.queryName(query_name)
    if trigger_available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_counts(spark: SparkSession, result_path: str, key_schema: StructType) -> DataFrame:
    """Stored counts: each group's latest running total."""
    schema = StructType(list(key_schema.fields) + [StructField("n", LongType())])
    return read_merged(spark, result_path, schema, [f.name for f in key_schema.fields], how="replace")


def start_watermarked_minute_counts(stream: DataFrame, time_col: str, delay: str, result_path: str,
                                    checkpoint: str, extra_keys: list[str] | None = None) -> StreamingQuery:
    """Minute counts that drop rows later than the watermark ``delay`` allows.

    Groups on ``window(time, '1 minute')``, which lets Spark evict a minute's
    state once the watermark passes its end.
    """
    timed = stream.withColumn("_event_time", as_instant(stream, time_col)).withWatermark("_event_time", delay)
    keys = [F.col(k) for k in (extra_keys or [])] + [F.window("_event_time", "1 minute").alias("_w")]
    counts = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(*(extra_keys or []),
                        clock_digits(F.convert_timezone(None, F.lit("UTC"), F.col("_w.start")),
                                     MINUTE_TEXT).alias("minute_key"), "n")

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, result_path, batch_id)

    return (out.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
