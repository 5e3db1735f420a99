"""Timed group counts of a stream, for any sinks and however late its rows come.

A group opens at a key's first event and holds ``[opened_at, opened_at + 64 s)``
(see :mod:`streamtally.operators.timed_groups`).  An event can only change the
group that holds it and later ones of its key.  So each micro-batch

1. adds its events, as counts per (key, time), to the log of all events;
2. regroups, for the keys that it holds, the log from the group that their
   earliest new event falls into;
3. stores the groups that differ from before, and hands them to every sink.

A group that a late event did away with is handed over with a count of 0.  Log
and groups are Parquet tables in the job's folder, partitioned by day and keyed
by batch id, so a batch that runs again rewrites its own rows and nothing else.
No event is ever too late, no task holds a whole key, and the counts of groups
that are still open are there as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType, TimestampType

from streamtally.functions.timekeys import GROUP_SECONDS, as_instant, day_key
from streamtally.operators.timed_groups import timed_group_count
from streamtally.sinks.tables import merge_batch, read_merged, read_stored

Sink = Callable[[DataFrame, int], object]


def _schema(key_type: DataType, time: str) -> StructType:
    return StructType([StructField("key", key_type), StructField(time, TimestampType()), StructField("n", LongType()),
                       StructField("day", StringType())])


def start_timed_counts(stream: DataFrame, key_builder: Callable[[DataFrame], DataFrame], time_col: str, sinks: list[Sink],
                       result_path: str, checkpoint: str, group_seconds: int = GROUP_SECONDS,
                       available_now: bool = True) -> StreamingQuery:
    """Start counting ``stream`` in timed groups of the ``key`` that ``key_builder`` adds.

    Each sink is called with the changed groups (key, opened_at, n) and the
    batch id.  The latest count of a (key, opened_at) is the valid one, and 0
    means that there is no such group any more.  A batch may be delivered
    again, with the same rows and id.  :func:`read_timed_groups` reads all
    groups from ``result_path``.  Rows with a NULL time are not counted.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        count_batch(key_builder(batch), batch_id, time_col, sinks, result_path, group_seconds)

    query = stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()


def count_batch(keyed: DataFrame, batch_id: int, time_col: str, sinks: list[Sink], result_path: str,
                group_seconds: int = GROUP_SECONDS) -> None:
    """Add the events of one batch to the log, store the groups that change and hand them to ``sinks``."""
    spark, key_type = keyed.sparkSession, keyed.schema["key"].dataType
    log, groups = f"{result_path}/events", f"{result_path}/groups"
    events = keyed.select("key", as_instant(keyed, time_col).alias("event_time")).where("event_time IS NOT NULL").groupBy(
        "key", "event_time").agg(F.count(F.lit(1)).alias("n"))
    merge_batch(events.withColumn("day", day_key(events, "event_time")), log, batch_id, ["day"])
    reach = F.make_dt_interval(secs=F.lit(group_seconds))
    logged = read_stored(spark, log, _schema(key_type, "event_time").add("batch_id", LongType())).where(F.col("batch_id") <= batch_id)
    new = logged.where(F.col("batch_id") == batch_id)
    earliest = new.agg((F.min("event_time") - reach).alias("since"))
    day = earliest.select(day_key(earliest, "since")).first()[0]
    if day is None:
        return
    known = _current_groups(spark, groups, key_type, batch_id).where(F.col("day") >= day)

    # Per key, the start of the group that its earliest new event falls into, or that event itself.
    first = new.groupBy("key").agg(F.min("event_time").alias("first"))
    held = first.join(known.withColumnRenamed("key", "_key"), F.col("key").eqNullSafe(F.col("_key")) & (F.col("opened_at") <= F.col("first"))
                      & (F.col("opened_at") + reach > F.col("first")), "left")
    changed = held.groupBy(F.col("key").alias("_key")).agg(F.coalesce(F.max("opened_at"), F.min("first")).alias("_since"))

    def touched(rows: DataFrame, time: str) -> DataFrame:
        return rows.join(changed, F.col("key").eqNullSafe(F.col("_key")) & (F.col(time) >= F.col("_since"))).drop("_key", "_since")

    after = timed_group_count(touched(logged.where(F.col("day") >= day), "event_time"), "key", "event_time", group_seconds, weight="n")
    before = touched(known, "opened_at")
    differing = after.select("key", "opened_at", "n", F.lit(0).alias("old")).unionByName(
        before.select("key", "opened_at", F.lit(0).alias("n"), F.col("n").alias("old"))).groupBy("key", "opened_at").agg(
        F.sum("n").alias("n"), F.sum("old").alias("old")).where("n <> old").drop("old")
    merge_batch(differing.withColumn("day", day_key(differing, "opened_at")), groups, batch_id, ["day"])
    stored = read_stored(spark, groups, _schema(key_type, "opened_at").add("batch_id", LongType())).where(F.col("batch_id") == batch_id)
    for sink in sinks:
        sink(stored.select("key", "opened_at", "n"), batch_id)


def _current_groups(spark: SparkSession, groups: str, key_type: DataType, before: int) -> DataFrame:
    """The groups that batches up to, but without, ``before`` have stored."""
    schema = _schema(key_type, "opened_at")
    if before == 0:
        return spark.createDataFrame([], schema)
    rows = read_stored(spark, groups, StructType(schema.fields).add("batch_id", LongType())).where(F.col("batch_id") < before)
    return rows.groupBy("key", "opened_at", "day").agg(F.max_by("n", "batch_id").alias("n")).where("n > 0")


def start_timed_group_count(stream: DataFrame, key: str, time_col: str, result_path: str, checkpoint: str,
                            group_seconds: int = GROUP_SECONDS, available_now: bool = True) -> StreamingQuery:
    """:func:`start_timed_counts` by the column ``key``, without further sinks."""
    return start_timed_counts(stream, lambda df: df.withColumn("key", F.col(key)), time_col, [], result_path, checkpoint,
                              group_seconds, available_now)


def read_timed_groups(spark: SparkSession, result_path: str, key_type: DataType = StringType()) -> DataFrame:
    """All groups so far: key, opened_at, n."""
    return read_merged(spark, f"{result_path}/groups", _schema(key_type, "opened_at"), ["key", "opened_at"]).where("n > 0").select(
        "key", "opened_at", "n")
