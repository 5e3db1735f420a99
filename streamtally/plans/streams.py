"""Streaming jobs: ingest, hand-over, counting and merging, with checkpoints.

Every job reads a folder where files land (raw line listings, or records as
a consumer read them), runs as a Structured Streaming query with its own
checkpoint, and stores results durably so that restarts and replayed
micro-batches neither lose nor double count.  Functions take the folders they
use as arguments and return either a running query or the stored result as
a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamtally.functions.timekeys import minute_key
from streamtally.functions.tsv import EVENT_FIELDS, parse_events
from streamtally.functions.json_codec import parse_variant, string_member
from streamtally.operators.layout import spread
from streamtally.sinks.callback import callback_sink
from streamtally.sinks.console import console_sink
from streamtally.sinks.tables import merge_batch, read_merged
from streamtally.sources.keyed_stream import keyed_stream
from streamtally.streaming.channel import channel_stream, landing_stream, start_channel_writer
from streamtally.streaming.counts import read_counts, start_counts, start_watermarked_minute_counts
from streamtally.streaming.runner import await_backlog, finish
from streamtally.streaming.timed_groups import read_timed_groups, start_timed_group_count

MINUTE_KEY_SCHEMA = StructType([StructField("minute_key", StringType())])
TYPE_MINUTE_SCHEMA = StructType([StructField("event_type", StringType()), StructField("minute_key", StringType())])
STREAM_MINUTE_SCHEMA = StructType([StructField("stream_name", StringType()), StructField("minute_key", StringType())])
WORKER_MINUTE_SCHEMA = StructType([StructField("stream_name", StringType()), StructField("shard_id", StringType()),
                                   StructField("minute_key", StringType())])


def parsed_line_events(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Raw line rows (batch or stream) as 17-field events after ``keep`` columns."""
    return parse_events(lines, keep=keep)


# -- hand-over through a channel ---------------------------------------------

def start_lines_to_channel(spark: SparkSession, landing: str, line_schema: StructType, channel: str,
                           checkpoint: str, keep: list[str] | None = None,
                           max_files_per_trigger: int = 1) -> StreamingQuery:
    """Producer: parse landing line files and write the events into ``channel``."""
    lines = landing_stream(spark, landing, line_schema, max_files_per_trigger)
    events = parsed_line_events(lines, keep or ["file_name", "line_no"])
    return start_channel_writer(events, channel, checkpoint)


def event_schema(keep: list[StructField]) -> StructType:
    """Schema of parsed events: the ``keep`` fields, then the 17 text fields."""
    return StructType(keep + [StructField(n, StringType()) for n in EVENT_FIELDS])


def start_channel_consumer(spark: SparkSession, channel: str, schema: StructType, table: str,
                           checkpoint: str) -> StreamingQuery:
    """Consumer: copy every event of ``channel`` into the Parquet table ``table``, exactly once."""
    events = channel_stream(spark, channel, schema)
    return (events.writeStream.format("parquet").option("path", table)
            .option("checkpointLocation", checkpoint).trigger(processingTime="500 milliseconds").start())


def hand_over(spark: SparkSession, landing: str, line_schema: StructType, channel: str, table: str,
              checkpoints: str, keep: list[StructField], consumer_first: bool = True) -> DataFrame:
    """Run producer and consumer as two concurrent queries; return what the consumer stored.

    The consumer runs on a processing-time trigger and stops when it has
    consumed all that the finished producer wrote.
    """
    schema = event_schema(keep)
    consumer = None
    if consumer_first:
        consumer = start_channel_consumer(spark, channel, schema, table, f"{checkpoints}/consumer")
    producer = start_lines_to_channel(spark, landing, line_schema, channel, f"{checkpoints}/producer",
                                      keep=[f.name for f in keep])
    await_backlog(producer)
    if consumer is None:
        consumer = start_channel_consumer(spark, channel, schema, table, f"{checkpoints}/consumer")
    finish(consumer)
    return spark.read.schema(schema).parquet(table)


def start_channel_minute_counts(spark: SparkSession, channel: str, schema: StructType, time_col: str,
                                result: str, checkpoint: str) -> StreamingQuery:
    """Consumer: count channel events per minute of ``time_col``, stored as produced."""
    events = channel_stream(spark, channel, schema)
    return (events.groupBy(minute_key(events, time_col).alias("minute_key")).agg(F.count(F.lit(1)).alias("n"))
            .writeStream.outputMode("update")
            .foreachBatch(lambda b, bid: merge_batch(b, result, bid))
            .option("checkpointLocation", checkpoint).trigger(processingTime="500 milliseconds").start())


def end_to_end_minute_counts(spark: SparkSession, landing: str, line_schema: StructType, work: str,
                             time_col: str = "file_modified_at") -> DataFrame:
    """Lines -> events -> channel -> a concurrently running consumer -> minute counts.

    The producer keeps the receipt time with each event; the consumer counts
    per minute of it and stores running totals per micro-batch.  When the
    producer has finished and the consumer has counted the whole channel, it
    stops and the stored counts, last minute included, are returned.
    """
    keep = [StructField("file_name", StringType()), StructField("line_no", LongType()),
            StructField(time_col, line_schema[time_col].dataType)]
    schema = event_schema(keep)
    channel = f"{work}/channel"
    consumer = start_channel_minute_counts(spark, channel, schema, time_col, f"{work}/counts", f"{work}/cp/consumer")
    producer = start_lines_to_channel(spark, landing, line_schema, channel, f"{work}/cp/producer",
                                      keep=[f.name for f in keep])
    await_backlog(producer)
    finish(consumer)
    return read_counts(spark, f"{work}/counts", MINUTE_KEY_SCHEMA)


def round_trip(spark: SparkSession, landing: str, schema: StructType, work: str) -> DataFrame:
    """Write landed rows into a channel and read them back as a stream into a table."""
    producer = start_channel_writer(landing_stream(spark, landing, schema), f"{work}/channel", f"{work}/cp/writer")
    await_backlog(producer)
    reader = (channel_stream(spark, f"{work}/channel", schema).writeStream.format("parquet")
              .option("path", f"{work}/received").option("checkpointLocation", f"{work}/cp/reader")
              .trigger(availableNow=True).start())
    await_backlog(reader)
    return spark.read.schema(schema).parquet(f"{work}/received")


# -- counting streams ---------------------------------------------------------

def stream_minute_counts(spark: SparkSession, landing: str, schema: StructType, time_col: str, work: str,
                         extra_keys: list[str] | None = None,
                         type_from_payload: str | None = None) -> StreamingQuery:
    """Start counting landed rows per (extra keys, minute of ``time_col``); results in ``work``.

    With ``type_from_payload``, the first key is the payload's member Target
    (NULL unless a JSON string).  Starting again with the same ``work``
    resumes from its checkpoint.
    """
    rows = landing_stream(spark, landing, schema)
    keys = [F.col(k) for k in (extra_keys or [])]
    if type_from_payload:
        rows = rows.withColumn("_v", parse_variant(F.col(type_from_payload)))
        keys = [string_member(F.col("_v"), "Target").alias("event_type")] + keys
    keys.append(minute_key(rows, time_col).alias("minute_key"))
    return start_counts(rows, keys, f"{work}/counts", f"{work}/cp")


def stream_minute_groups(spark: SparkSession, landing: str, schema: StructType, time_col: str,
                         work: str) -> StreamingQuery:
    """Start the minute groups of landed rows: per UTC minute, its first time and rows, stored as produced.

    A minute is shorter than a group's 64 s, so each minute is one timed
    group opened at its earliest row; update mode stores every touched
    minute's running (first time, count), the open last minute included.
    """
    rows = landing_stream(spark, landing, schema)
    return start_counts(rows, [minute_key(rows, time_col).alias("minute_key")], f"{work}/counts", f"{work}/cp",
                        extra_aggs=[F.min(time_col).alias("opened_at")])


def stored_minute_groups(spark: SparkSession, work: str, time_type) -> DataFrame:
    """Minute groups stored by :func:`stream_minute_groups` in ``work``."""
    schema = StructType([StructField("minute_key", StringType()), StructField("opened_at", time_type),
                         StructField("n", LongType())])
    return read_merged(spark, f"{work}/counts", schema, ["minute_key"], how="replace")


def start_shard_minute_counts(spark: SparkSession, client_factory: Callable, stream: str, work: str,
                              by_worker: bool = False) -> StreamingQuery:
    """Consume every shard of ``stream`` and count reads per minute of the consumer's clock.

    Reads through the user's client (:func:`~streamtally.sources.keyed_stream.keyed_stream`).
    Each micro-batch is stamped with the processing time and its running
    counts are stored per batch.  With ``by_worker`` the counts are also split
    per shard.
    """
    records = keyed_stream(spark, client_factory, stream).withColumn("_read_at", F.current_timestamp())
    keys = [F.col("stream_name"), F.col("shard_id")] if by_worker else []
    keys.append(minute_key(records, "_read_at").alias("minute_key"))
    return start_counts(records, keys, f"{work}/counts", f"{work}/cp", trigger_available_now=False)


def print_stream(spark: SparkSession, landing: str, schema: StructType, builder, work: str) -> DataFrame:
    """Print every event built from landed rows, micro-batch by micro-batch; return what was printed.

    Each micro-batch is built, printed in full on the executors and recorded
    under its batch id, so the returned rows are exactly the printed ones,
    once each even if a batch is replayed.
    """
    rows = landing_stream(spark, landing, schema)

    def each(batch: DataFrame, batch_id: int) -> None:
        built = builder(spread(batch)).persist()  # a landed file may be a single split
        console_sink(built)
        merge_batch(built, f"{work}/printed", batch_id)
        built.unpersist()

    await_backlog(rows.writeStream.foreachBatch(each).option("checkpointLocation", f"{work}/cp")
                  .trigger(availableNow=True).start())
    try:
        return spark.read.parquet(f"{work}/printed").drop("batch_id")
    except AnalysisException:
        # Nothing landed, so nothing was printed.
        return builder(spark.createDataFrame([], schema))


def stored_counts(spark: SparkSession, work: str, key_schema: StructType) -> DataFrame:
    """Counts stored by :func:`stream_minute_counts` in ``work``."""
    return read_counts(spark, f"{work}/counts", key_schema)


def watermark_minute_counts(spark: SparkSession, landing: str, schema: StructType, time_col: str, delay: str,
                            work: str) -> DataFrame:
    """Minute counts of landed rows, dropping rows later than the watermark allows."""
    rows = landing_stream(spark, landing, schema)
    await_backlog(start_watermarked_minute_counts(rows, time_col, delay, f"{work}/counts", f"{work}/cp"))
    return read_counts(spark, f"{work}/counts", MINUTE_KEY_SCHEMA)


def wall_clock_minute_counts(spark: SparkSession, landing: str, schema: StructType, work: str) -> DataFrame:
    """Rows per minute of the consumer's own clock when each micro-batch is processed."""
    rows = landing_stream(spark, landing, schema).withColumn("_processed_at", F.current_timestamp())
    await_backlog(start_counts(rows, [minute_key(rows, "_processed_at").alias("minute_key")],
                               f"{work}/counts", f"{work}/cp"))
    return read_counts(spark, f"{work}/counts", MINUTE_KEY_SCHEMA)


def streaming_timed_groups(spark: SparkSession, landing: str, schema: StructType, key: str, time_col: str,
                           work: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Start the 64-second timed group count over landed rows."""
    rows = landing_stream(spark, landing, schema, max_files_per_trigger)
    return start_timed_group_count(rows, key, time_col, f"{work}/groups", f"{work}/cp")


def stored_timed_groups(spark: SparkSession, work: str) -> DataFrame:
    """Groups stored by :func:`streaming_timed_groups` in ``work``."""
    return read_timed_groups(spark, f"{work}/groups")


def upsert_stream_minute_counts(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch's per-stream read-minute counts into the keyed result table.

    The batch's own counts are stored under its batch id, so applying the
    same batch twice rewrites the same rows and changes nothing.
    """
    counts = batch.groupBy("stream_name", minute_key(batch, "read_at").alias("minute_key")).agg(
        F.count(F.lit(1)).alias("n"))
    merge_batch(counts, table, batch_id)


def read_upserted_counts(spark: SparkSession, table: str) -> DataFrame:
    """The keyed per-stream minute count table: each key's counts summed over batches."""
    schema = StructType(list(STREAM_MINUTE_SCHEMA.fields) + [StructField("n", LongType())])
    return read_merged(spark, table, schema, ["stream_name", "minute_key"], how="add", value_cols=["n"])


def start_upsert_counts(spark: SparkSession, landing: str, schema: StructType, table: str,
                        checkpoint: str) -> StreamingQuery:
    """Stream landed records into the keyed per-stream minute count table."""
    rows = landing_stream(spark, landing, schema)
    return (rows.writeStream.foreachBatch(lambda b, bid: upsert_stream_minute_counts(b, bid, table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_incremental_ingest(spark: SparkSession, landing: str, line_schema: StructType, table: str,
                             checkpoint: str, max_files_per_trigger: int = 2) -> StreamingQuery:
    """Take landed line files oldest first, a bounded number per batch, and append parsed events."""
    lines = landing_stream(spark, landing, line_schema, max_files_per_trigger)
    events = parsed_line_events(lines, ["file_name", "line_no", "file_modified_at"])
    return (events.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def deliver_to_callback(spark: SparkSession, landing: str, schema: StructType, callback,
                        checkpoint: str) -> StreamingQuery:
    """Call ``callback`` for every landed row, passing each row's batch id."""
    rows = landing_stream(spark, landing, schema)
    return callback_sink(rows, callback, checkpoint=checkpoint, available_now=True)
