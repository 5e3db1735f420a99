"""Jobs over the counter producers' output (``counter_ticks``).

A counter run emits 0, 1, 2, ... about twenty times a second with short
pauses; redelivery repeats some rows exactly and runs may overlap in time.
All runs together form the counter stream that the consuming jobs key and
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.hashing import CONSTANT_KEY, PAYLOAD_ALPHABET, synthetic_payload
from streamtally.functions.timekeys import IDLE_SECONDS, instant_micros, minute_key
from streamtally.operators.keys import key_by_constant, key_by_random
from streamtally.operators.timed_groups import timed_group_count
from streamtally.session import new_work_dir
from streamtally.sinks.console import console_sink
from streamtally.sinks.tables import read_stored, write_table
from streamtally.sources.tables import COUNTER_TICKS, read_table

_H = "('0x' || substr(md5({args}), 1, 8))::BIGINT"


def counter_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counter producers' output table of ``sf_dir``."""
    return read_table(spark, sf_dir, COUNTER_TICKS)


COUNTER_GAP_CHECK_SQL = """
SELECT run_id, count(*) AS rows, count(DISTINCT value) AS distinct_values, min(value) AS min_value,
       max(value) AS max_value, max(value) - min(value) + 1 - count(DISTINCT value) AS missing,
       count(*) - count(DISTINCT value) AS repeated, min(emitted_at) AS first_at, max(emitted_at) AS last_at
FROM counter_ticks GROUP BY run_id
"""


def counter_gap_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run: rows, distinct values, range, missing and repeated values, time span.

    Values are first collapsed per (run, value) with a partial aggregation,
    so a long run is counted by many tasks before its one-row summary.
    """
    ticks = counter_ticks(spark, sf_dir)
    per_value = ticks.groupBy("run_id", "value").agg(
        F.count(F.lit(1)).alias("_c"), F.min("emitted_at").alias("_first"), F.max("emitted_at").alias("_last"))
    s = per_value.groupBy("run_id").agg(
        F.sum("_c").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("_first").alias("first_at"), F.max("_last").alias("last_at"))
    return s.select("run_id", "rows", "distinct_values", "min_value", "max_value",
                    (F.col("max_value") - F.col("min_value") + 1 - F.col("distinct_values")).alias("missing"),
                    (F.col("rows") - F.col("distinct_values")).alias("repeated"), "first_at", "last_at")


KEY_BY_RANDOM_SQL = f"""
SELECT run_id, value, emitted_at, CAST({_H.format(args="'42:' || value")} % 1001 AS BIGINT) AS key
FROM counter_ticks
"""


def key_counter_by_random(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every counter event with its reproducible random key from 0 to 1000."""
    return key_by_random(counter_ticks(spark, sf_dir).select("run_id", "value", "emitted_at"), "value")


KEY_BY_CONSTANT_SQL = f"SELECT run_id, value, emitted_at, '{CONSTANT_KEY}' AS key FROM counter_ticks"


def key_counter_by_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every counter event under the one constant key."""
    return key_by_constant(counter_ticks(spark, sf_dir).select("run_id", "value", "emitted_at"))


COUNTER_TO_CONSOLE_SQL = f"""
SELECT run_id, value AS id,
       array_to_string(list_transform(range(1, 33),
         lambda i: substr('{PAYLOAD_ALPHABET}', CAST({_H.format(args="'42:' || value || ':' || i")} % 36 + 1 AS INTEGER), 1)), '') AS data
FROM counter_ticks
"""


def synthetic_events(ticks: DataFrame) -> DataFrame:
    """Counter values as synthetic events ``(run_id, id, data)``."""
    return ticks.select("run_id", F.col("value").alias("id"), synthetic_payload(F.col("value")).alias("data"))


def counter_to_console(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every counter value as a synthetic event, printed in full; returns the printed rows."""
    events = synthetic_events(counter_ticks(spark, sf_dir))
    console_sink(events)
    return events


COUNTER_MINUTE_COUNTS_SQL = """
SELECT strftime(emitted_at AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS minute_key, min(emitted_at) AS opened_at, count(*) AS n
FROM counter_ticks GROUP BY 1
"""


def minute_groups(ticks: DataFrame) -> DataFrame:
    """Timed groups of the minute key: one group per minute with events.

    A minute is shorter than a group's 64 s, so the minute's first event
    opens its only group and every later event of the minute falls inside
    it; the group is the minute, opened at its earliest event.
    """
    keyed = ticks.select(minute_key(ticks, "emitted_at").alias("minute_key"), "emitted_at")
    return keyed.groupBy("minute_key").agg(F.min("emitted_at").alias("opened_at"), F.count(F.lit(1)).alias("n"))


def counter_minute_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counter events per UTC minute of emission, stored durably and read back."""
    path = new_work_dir(spark, "counter_minute_counts")
    write_table(minute_groups(counter_ticks(spark, sf_dir)), path)
    return read_stored(spark, path).select("minute_key", "opened_at", "n")


def _timed_groups_sql(key_expr: str) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT {key_expr} AS key, emitted_at AS ts FROM counter_ticks),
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


_RANDOM_KEY_SQL = "CAST(" + _H.format(args="'42:' || value") + " % 1001 AS BIGINT)"
COUNTER_RANDOM_KEY_COUNTS_SQL = _timed_groups_sql(_RANDOM_KEY_SQL)
COUNTER_SINGLE_KEY_COUNTS_SQL = _timed_groups_sql(f"'{CONSTANT_KEY}'")


def counter_random_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counter events keyed by their random key, counted in 64-second timed groups."""
    keyed = key_by_random(counter_ticks(spark, sf_dir), "value")
    return timed_group_count(keyed, "key", "emitted_at")


def counter_single_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All counter events under one key in successive 64-second timed groups.

    This is the busiest possible key; the timed-group job spreads it over
    time segments, so it is never held by one task.
    """
    keyed = key_by_constant(counter_ticks(spark, sf_dir))
    return timed_group_count(keyed, "key", "emitted_at")


DRAIN_UNTIL_IDLE_SQL = f"""
WITH o AS (SELECT run_id, value, emitted_at,
                  lag(emitted_at) OVER (PARTITION BY run_id ORDER BY emitted_at) AS prev FROM counter_ticks),
g AS (SELECT run_id, min(emitted_at) FILTER (WHERE epoch_us(emitted_at) - epoch_us(prev) > {IDLE_SECONDS * 1_000_000}) AS stop_at
      FROM o GROUP BY run_id)
SELECT o.run_id, count(*) AS consumed, max(o.value) AS last_value, max(o.emitted_at) AS stopped_at,
       bool_or(g.stop_at IS NOT NULL) AS idle_stop
FROM o JOIN g USING (run_id) WHERE g.stop_at IS NULL OR o.emitted_at < g.stop_at GROUP BY o.run_id
"""


def drain_runs(ticks: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """What a consumer takes from each run before ``idle_seconds`` pass without a row.

    Rows are first summarised per (run, slice of ``idle_seconds``): a gap
    longer than a slice can only fall between slices, so comparing each
    slice's first row with the previous slice's last finds the first idle
    gap.  Only the slice summaries, bounded by a run's duration rather than
    its row count, are ordered per run.
    """
    idle = idle_seconds * 1_000_000
    t = instant_micros(ticks, "emitted_at")
    slices = (ticks.withColumn("_t", t).withColumn("_slice", F.floor(F.col("_t") / F.lit(idle)))
              .groupBy("run_id", "_slice").agg(
                  F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.count(F.lit(1)).alias("_n"),
                  F.max("value").alias("_max_value"), F.max("emitted_at").alias("_last_at")))
    w = Window.partitionBy("run_id").orderBy("_slice")
    gaps = slices.withColumn("_gap", (F.col("_lo") - F.lag("_hi").over(w)) > F.lit(idle))
    first_gap = F.min(F.when(F.col("_gap"), F.col("_slice"))).over(Window.partitionBy("run_id"))
    marked = gaps.withColumn("_stop", first_gap)
    taken = marked.where(F.col("_stop").isNull() | (F.col("_slice") < F.col("_stop")))
    return taken.groupBy("run_id").agg(
        F.sum("_n").cast("bigint").alias("consumed"),
        F.max("_max_value").alias("last_value"),
        F.max("_last_at").alias("stopped_at"),
        F.max(F.col("_stop").isNotNull()).alias("idle_stop"))


def drain_until_idle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per counter run: rows consumed before a 3 s idle gap, and whether idleness ended it."""
    return drain_runs(counter_ticks(spark, sf_dir))
