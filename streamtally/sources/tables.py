"""Reading the pipeline's tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reads are lazy and column-pruned by Catalyst, so a query that needs two
columns scans two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

NEWS_LINES = "news_lines"
PUBLISH_LOG = "publish_log"
STREAM_RECORDS = "stream_records"
STREAM_SHARDS = "stream_shards"
CONSUMER_READS = "consumer_reads"
COUNTER_TICKS = "counter_ticks"
EVENTS = "events"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
