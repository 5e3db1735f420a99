"""Channels: hand events from one streaming job to another through a folder.

A channel is a folder written by Spark's file sink.  The sink commits each
micro-batch in the folder's ``_spark_metadata`` log, and readers of the folder
(batch or streaming) see only committed files, so a writer restarted from its
checkpoint neither repeats nor loses an event.  A consumer reads the channel
as a stream with its own checkpoint and may start before or after the
writer: :func:`open_channel` creates the commit log up front, so a consumer
that starts first already reads through it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def open_channel(path: str) -> str:
    """Create the channel folder and its commit log if they do not exist."""
    if "://" not in path:
        os.makedirs(os.path.join(path, "_spark_metadata"), exist_ok=True)
    return path


def start_channel_writer(events: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                         max_records_per_file: int | None = None) -> StreamingQuery:
    """Write a streaming DataFrame into the channel at ``path``."""
    open_channel(path)
    w = (events.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def channel_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The channel at ``path`` as a streaming DataFrame."""
    open_channel(path)
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def read_channel(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything committed to the channel so far, as a batch DataFrame."""
    return spark.read.schema(schema).parquet(path)


def landing_stream(spark: SparkSession, folder: str, schema: StructType,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first, a bounded number per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false").parquet(folder))
