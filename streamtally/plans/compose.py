"""Composable jobs: any source, any event or key builder, any sink.

An ingest job is ``source -> event builder -> sink``; a counting job is
``source -> key builder -> timed groups -> counts -> sink``.  Builders are
either column functions (``DataFrame -> DataFrame``, kept inside whole-stage
codegen) or plain Python functions of one element, run per Arrow batch with
``mapInPandas`` / a pandas UDF.  Sources and sinks are DataFrames and
callables, so the same composition runs in batch or as a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamtally.functions.hashing import synthetic_payload
from streamtally.functions.tsv import parse_events
from streamtally.operators.keys import key_by as add_key
from streamtally.operators.timed_groups import timed_group_count
from streamtally.session import new_work_dir, ship_package
from streamtally.sinks.tables import read_stored, write_table
from streamtally.sources.tables import COUNTER_TICKS, NEWS_LINES, STREAM_RECORDS, read_table
from streamtally.streaming.timed_groups import start_timed_counts


def map_events(df: DataFrame, builder: Callable, schema: StructType | None = None,
               inputs: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Apply an event builder to every element, one output per input.

    Without ``schema`` the builder is a column function of the DataFrame.
    With ``schema`` it is a plain Python function of the ``inputs`` values
    returning a dict of ``schema``'s fields; it runs per Arrow batch on the
    executors and ``keep`` columns are passed through.
    """
    if schema is None:
        return builder(df)
    ship_package(df.sparkSession)
    inputs = inputs or []
    keep = keep or []
    out_schema = StructType([df.schema[k] for k in keep] + list(schema.fields))
    names = [f.name for f in schema.fields]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            built = [builder(*vals) for vals in zip(*[b[c] for c in inputs])]
            out = pd.DataFrame({n: [e.get(n) for e in built] for n in names}, columns=names)
            yield pd.concat([b[keep].reset_index(drop=True), out], axis=1)

    return df.select(*dict.fromkeys(keep + inputs)).mapInPandas(apply, out_schema)


def news_event(lines: DataFrame) -> DataFrame:
    """An event builder made of column functions: each file line as its 17 named fields."""
    return parse_events(lines, keep=["file_name", "line_no"])


def map_events_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw line through a user-supplied event builder, one event per line."""
    return map_events(read_table(spark, sf_dir, NEWS_LINES), news_event)


def country_of(partition_key: str | None) -> str | None:
    """A plain Python key builder: the first three characters of an actor code (its country)."""
    return None if partition_key is None else partition_key[:3]


KEY_BY_SQL = """
SELECT stream_name, shard_id, sequence_number, partition_key, substr(partition_key, 1, 3) AS key FROM stream_records
"""


def key_by_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every read tagged by a user-supplied Python key builder (the key's country prefix)."""
    records = read_table(spark, sf_dir, STREAM_RECORDS).select(
        "stream_name", "shard_id", "sequence_number", "partition_key")
    return add_key(records, country_of, inputs=["partition_key"])


def ingest(source: DataFrame, builder: Callable[[DataFrame], DataFrame], sink: Callable[[DataFrame], object]):
    """Compose an ingest job: ``sink(builder(source))``; batch or streaming alike."""
    return sink(builder(source))


def table_sink(path: str) -> Callable[[DataFrame], None]:
    """A sink writing a batch DataFrame to the Parquet table at ``path``."""
    return lambda df: write_table(df, path)


INGEST_EVENTS_SQL = """
SELECT 'news_lines' AS source, count(*) AS events FROM news_lines
UNION ALL SELECT 'counter_ticks', count(*) FROM counter_ticks
"""


def ingest_events_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two ingest jobs built from the same parts: lines to events, counter values to synthetic events.

    Returns the number of events each stored table holds.
    """
    work = new_work_dir(spark, "ingest_events")
    ingest(read_table(spark, sf_dir, NEWS_LINES),
           lambda df: map_events(df, news_event),
           table_sink(f"{work}/news_events"))
    ingest(read_table(spark, sf_dir, COUNTER_TICKS),
           lambda df: df.select("run_id", F.col("value").alias("id"), synthetic_payload(F.col("value")).alias("data")),
           table_sink(f"{work}/synthetic_events"))
    news = read_stored(spark, f"{work}/news_events").agg(F.count(F.lit(1)).alias("events"))
    synth = read_stored(spark, f"{work}/synthetic_events").agg(F.count(F.lit(1)).alias("events"))
    return (news.select(F.lit("news_lines").alias("source"), "events")
            .unionByName(synth.select(F.lit("counter_ticks").alias("source"), "events")))


def count(source: DataFrame, key_builder: Callable[[DataFrame], DataFrame], time_col: str,
          sink: Callable[[DataFrame], object], group_seconds: int = 64):
    """Compose a counting job: key every event, count it in timed groups, hand counts to ``sink``."""
    keyed = key_builder(source)
    return sink(timed_group_count(keyed, "key", time_col, group_seconds=group_seconds))


def count_stream(source: DataFrame, key_builder: Callable[[DataFrame], DataFrame], time_col: str,
                 sinks: list[Callable[[DataFrame, int], object]], work: str, available_now: bool = False) -> StreamingQuery:
    """:func:`count` for a streaming ``source``: one running query that keeps every sink up to date.

    A sink gets each micro-batch's new and changed counts with the batch id
    (see :func:`~streamtally.streaming.timed_groups.start_timed_counts`).  The
    job's own tables and checkpoint are in ``work``.
    """
    return start_timed_counts(source, key_builder, time_col, sinks, f"{work}/counts", f"{work}/checkpoint", available_now=available_now)


COUNT_EVENTS_SQL = """
WITH RECURSIVE e AS (SELECT substr(partition_key, 1, 3) AS key, arrived_at AS ts FROM stream_records),
nxt AS MATERIALIZED (
  SELECT DISTINCT key, ts, min(ts) OVER (PARTITION BY key ORDER BY ts
    RANGE BETWEEN INTERVAL 64 SECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts
  FROM e),
anchors(key, ts) AS (
  SELECT key, min(ts) FROM e GROUP BY key
  UNION ALL
  SELECT n.key, n.next_ts FROM anchors a JOIN nxt n USING (key, ts) WHERE n.next_ts IS NOT NULL)
SELECT key, opened_at, count(*) AS n FROM (
  SELECT e.key, max(a.ts) OVER (PARTITION BY e.key ORDER BY e.ts) AS opened_at
  FROM e LEFT JOIN (SELECT DISTINCT key, ts FROM anchors) a ON a.key = e.key AND a.ts = e.ts)
GROUP BY ALL
"""


def count_events_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reads keyed by their key's country prefix, counted in 64-second timed groups, stored and read back."""
    work = new_work_dir(spark, "count_events")
    records = read_table(spark, sf_dir, STREAM_RECORDS)
    count(records, lambda df: df.withColumn("key", F.substring("partition_key", 1, 3)), "arrived_at",
          table_sink(f"{work}/counts"))
    return read_stored(spark, f"{work}/counts").select("key", "opened_at", "n")
