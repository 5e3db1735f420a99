"""Jobs over the records a consumer read from the sharded streams.

``stream_records`` holds every read of every record.  A record is identified
by ``(stream_name, shard_id, sequence_number)``; consumer restarts replay
records (a later ``read_at``) and some reads repeat exactly.  Counting jobs
that describe "what the consumer received" count every read; jobs about
records collapse the copies first, with a partial aggregation before the
shuffle.  Sequence numbers are 37-digit decimals and are compared as numbers
through ``DECIMAL(38, 0)``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from streamtally.functions.json_codec import decode_payloads, parse_variant, string_member
from streamtally.functions.tsv import EVENT_FIELDS
from streamtally.functions.timekeys import day_key, hour_key, minute_key, seconds_between, utc_clock
from streamtally.operators.layout import spread
from streamtally.operators.ranking import position_within, top_k_per_group
from streamtally.operators.routing import assign_shard, broadcast_if_small
from streamtally.operators.sketches import heavy_hitters
from streamtally.operators.timed_groups import timed_group_count
from streamtally.operators.validation import record_problems
from streamtally.session import new_work_dir
from streamtally.sinks.console import console_sink
from streamtally.sinks.tables import merge_batch, read_merged, read_stored, write_table
from streamtally.sources.tables import STREAM_RECORDS, STREAM_SHARDS, read_table as read_source

RECORD_KEY = ["stream_name", "shard_id", "sequence_number"]
RECORD_COLUMNS = ["sequence_number", "shard_id", "stream_name", "partition_key", "data", "arrived_at", "read_at"]

# Minute, hour and day keys of a TIMESTAMPTZ column in DuckDB, in UTC.
_MIN = "strftime({c} AT TIME ZONE 'UTC', '%Y%m%d%H%M')"
_HOUR = "strftime({c} AT TIME ZONE 'UTC', '%Y%m%d%H')"


def stream_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every read of every record by the stream consumers, in ``sf_dir``."""
    return read_source(spark, sf_dir, STREAM_RECORDS)


def stream_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard map of both streams, closed shards included, in ``sf_dir``."""
    return read_source(spark, sf_dir, STREAM_SHARDS)


def _count(df: DataFrame, *keys: Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def sequence_value(c: str = "sequence_number") -> Column:
    """A sequence number as an exact number."""
    return F.col(c).cast("decimal(38,0)")


def unique_records(records: DataFrame) -> DataFrame:
    """One row per record with its first read and the number of reads."""
    return records.groupBy(*RECORD_KEY).agg(
        F.min("partition_key").alias("partition_key"), F.min("data").alias("data"),
        F.min("arrived_at").alias("arrived_at"), F.min("read_at").alias("read_at"),
        F.count(F.lit(1)).alias("reads"))


# -- counts of every read ------------------------------------------------------

COUNT_BY_KEY_SQL = "SELECT partition_key, count(*) AS n FROM stream_records GROUP BY 1"


def count_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reads per partition key, both streams together."""
    return _count(stream_records(spark, sf_dir), F.col("partition_key"))


EVENTS_PER_MINUTE_SQL = f"SELECT {_MIN.format(c='arrived_at')} AS minute_key, count(*) AS n FROM stream_records GROUP BY 1"


def events_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reads per UTC minute of acceptance by the stream."""
    r = stream_records(spark, sf_dir)
    return _count(r, minute_key(r, "arrived_at").alias("minute_key"))


EVENTS_PER_WORKER_MINUTE_SQL = f"""
SELECT stream_name, shard_id, {_MIN.format(c='arrived_at')} AS minute_key, count(*) AS n
FROM stream_records GROUP BY 1, 2, 3
"""


def events_per_worker_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reads per worker (stream, shard) and minute of acceptance."""
    r = stream_records(spark, sf_dir)
    return _count(r, F.col("stream_name"), F.col("shard_id"), minute_key(r, "arrived_at").alias("minute_key"))


KEYED_STREAM_MINUTE_COUNTS_SQL = f"SELECT {_MIN.format(c='read_at')} AS minute_key, count(*) AS n FROM stream_records GROUP BY 1"


def read_minute_counts(records: DataFrame) -> DataFrame:
    """Reads per UTC minute of the consumer's clock (``read_at``)."""
    return _count(records, minute_key(records, "read_at").alias("minute_key"))


KEYED_STREAM_WORKER_MINUTE_COUNTS_SQL = f"""
SELECT stream_name, shard_id, {_MIN.format(c='read_at')} AS minute_key, count(*) AS n
FROM stream_records GROUP BY 1, 2, 3
"""


def read_worker_minute_counts(records: DataFrame) -> DataFrame:
    """Reads per worker (stream, shard) and minute of the consumer's clock."""
    return _count(records, F.col("stream_name"), F.col("shard_id"),
                  minute_key(records, "read_at").alias("minute_key"))


_TARGET_SQL = """CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'OBJECT' THEN
  CASE WHEN json_type(data, '$.Target') = 'VARCHAR' THEN json_extract_string(data, '$.Target') END END END"""

KEYED_STREAM_TYPE_MINUTE_COUNTS_SQL = f"""
SELECT {_TARGET_SQL} AS event_type, {_MIN.format(c='read_at')} AS minute_key, count(*) AS n
FROM stream_records GROUP BY 1, 2
"""


def read_type_minute_counts(records: DataFrame) -> DataFrame:
    """Reads per event type (payload member Target, when a string) and read minute."""
    parsed = records.select("read_at", parse_variant(F.col("data")).alias("_v"))
    typed = parsed.select(string_member(F.col("_v"), "Target").alias("event_type"),
                          minute_key(parsed, "read_at").alias("minute_key"))
    return _count(typed, F.col("event_type"), F.col("minute_key"))


KEY_BY_MINUTE_SQL = f"""
SELECT stream_name, shard_id, sequence_number, read_at, {_MIN.format(c='read_at')} AS minute_key
FROM stream_records
"""


def key_by_read_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every read tagged with the UTC minute at which the consumer read it."""
    r = stream_records(spark, sf_dir)
    return r.select("stream_name", "shard_id", "sequence_number", "read_at",
                    minute_key(r, "read_at").alias("minute_key"))


CONSUMER_LAG_PER_SHARD_SQL = f"""
SELECT stream_name, shard_id, {_MIN.format(c='read_at')} AS minute_key, count(*) AS n,
       max((epoch_us(read_at) - epoch_us(arrived_at)) / 1e6) AS max_lag_s,
       avg((epoch_us(read_at) - epoch_us(arrived_at)) / 1e6) AS avg_lag_s
FROM stream_records GROUP BY 1, 2, 3
"""


def consumer_lag_per_shard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shard and read minute: reads, largest and mean read lag in seconds."""
    r = stream_records(spark, sf_dir)
    lag = seconds_between(F.col("read_at"), F.col("arrived_at"))
    return r.groupBy("stream_name", "shard_id", minute_key(r, "read_at").alias("minute_key")).agg(
        F.count(F.lit(1)).alias("n"), F.max(lag).alias("max_lag_s"), F.avg(lag).alias("avg_lag_s"))


LATE_ARRIVALS_PER_MINUTE_SQL = f"""
WITH s AS (SELECT stream_name, {_MIN.format(c='read_at')} AS minute_key, arrived_at FROM stream_records),
m AS (SELECT stream_name, minute_key, max(arrived_at) AS mx FROM s GROUP BY 1, 2),
p AS (SELECT stream_name, minute_key, max(mx) OVER (PARTITION BY stream_name ORDER BY minute_key
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m),
r AS (SELECT s.stream_name, s.minute_key, (epoch_us(p.prior) - epoch_us(s.arrived_at)) / 1e6 AS lag
      FROM s JOIN p USING (stream_name, minute_key))
SELECT stream_name, minute_key, count(*) AS n, count(*) FILTER (WHERE lag > 60) AS late_1m,
       count(*) FILTER (WHERE lag > 3600) AS late_1h, max(lag) FILTER (WHERE lag > 0) AS max_lateness_s
FROM r GROUP BY 1, 2
"""


def late_arrivals_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stream and read minute: reads, and those accepted well before what was already read.

    A read is behind by the time between its acceptance and the newest
    acceptance time of the stream's reads in earlier minutes.  Counts of
    reads behind by over a minute and over an hour, and the largest lag,
    show how long a watermark must wait before a minute's counts are final.
    The per-minute maxima are a small table (one row per stream and minute),
    so only they are ordered; the reads are joined to them and aggregated.
    """
    r = stream_records(spark, sf_dir)
    reads = r.select("stream_name", minute_key(r, "read_at").alias("minute_key"), "arrived_at")
    per_minute = reads.groupBy("stream_name", "minute_key").agg(F.max("arrived_at").alias("_mx"))
    earlier = Window.partitionBy("stream_name").orderBy("minute_key").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_minute.select("stream_name", "minute_key", F.max("_mx").over(earlier).alias("_prior"))
    lag = seconds_between(F.col("_prior"), F.col("arrived_at"))
    return (reads.join(prior, ["stream_name", "minute_key"]).withColumn("_lag", lag)
            .groupBy("stream_name", "minute_key").agg(
                F.count(F.lit(1)).alias("n"),
                F.count(F.when(F.col("_lag") > 60, True)).alias("late_1m"),
                F.count(F.when(F.col("_lag") > 3600, True)).alias("late_1h"),
                F.max(F.when(F.col("_lag") > 0, F.col("_lag"))).alias("max_lateness_s")))


# Write limits of one shard per second: records and payload bytes.
SHARD_RECORDS_PER_SECOND = 1000
SHARD_BYTES_PER_SECOND = 1 << 20

SHARD_WRITE_PRESSURE_SQL = f"""
WITH u AS (SELECT stream_name, shard_id, sequence_number, min(arrived_at) AS arrived_at, min(data) AS data
           FROM stream_records GROUP BY 1, 2, 3),
s AS (SELECT stream_name, shard_id, {_MIN.format(c='arrived_at')} AS minute_key,
             strftime(arrived_at AT TIME ZONE 'UTC', '%S') AS sec, count(*) AS n, sum(octet_length(encode(data))) AS b
      FROM u GROUP BY 1, 2, 3, 4)
SELECT stream_name, shard_id, minute_key, CAST(sum(n) AS BIGINT) AS records, CAST(sum(b) AS BIGINT) AS bytes,
       max(n) AS peak_records_per_second,
       count(*) FILTER (WHERE n > {SHARD_RECORDS_PER_SECOND} OR b > {SHARD_BYTES_PER_SECOND}) AS seconds_over_limit
FROM s GROUP BY 1, 2, 3
"""


def shard_write_pressure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shard and minute of acceptance: records, payload bytes, busiest second, seconds over the limits.

    Each record counts once however often it was read.  A shard accepts at
    most 1,000 records or 1 MiB of payload per second; seconds beyond either
    explain throttled publish calls.  Records are summed per second first, so
    the per-minute step only sees one row per shard and second.
    """
    r = stream_records(spark, sf_dir)
    once = r.groupBy(*RECORD_KEY).agg(F.min("arrived_at").alias("arrived_at"),
                                      F.max(F.octet_length("data")).alias("_bytes"))
    per_second = once.groupBy("stream_name", "shard_id", minute_key(once, "arrived_at").alias("minute_key"),
                              F.date_format(utc_clock(once, "arrived_at"), "ss").alias("_sec")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("_b"))
    over = (F.col("_n") > SHARD_RECORDS_PER_SECOND) | (F.col("_b") > SHARD_BYTES_PER_SECOND)
    return per_second.groupBy("stream_name", "shard_id", "minute_key").agg(
        F.sum("_n").cast("bigint").alias("records"), F.sum("_b").cast("bigint").alias("bytes"),
        F.max("_n").alias("peak_records_per_second"),
        F.count(F.when(over, True)).alias("seconds_over_limit"))


HOT_PARTITION_KEYS_SQL = """
WITH c AS (SELECT stream_name, partition_key, count(*) AS n FROM stream_records GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY stream_name ORDER BY n DESC, partition_key) AS rank,
             n / sum(n) OVER (PARTITION BY stream_name) AS share FROM c)
SELECT stream_name, CAST(rank AS INTEGER) AS rank, partition_key, n, share FROM r WHERE rank <= 10
"""


def hot_partition_keys(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Each stream's ``k`` busiest partition keys and their share of its reads."""
    r = stream_records(spark, sf_dir)
    per_key = _count(r, F.col("stream_name"), F.col("partition_key"))
    totals = per_key.groupBy("stream_name").agg(F.sum("n").alias("_total"))
    top = top_k_per_group(per_key, ["stream_name"], [F.col("n").desc(), F.col("partition_key").asc()], k,
                          salt_col="partition_key")
    return (top.join(totals, "stream_name")
            .select("stream_name", "rank", "partition_key", "n", (F.col("n") / F.col("_total")).alias("share")))


SHARD_SKEW_REPORT_SQL = f"""
WITH c AS (SELECT stream_name, {_HOUR.format(c='arrived_at')} AS hour_key, shard_id, count(*) AS n
           FROM stream_records GROUP BY 1, 2, 3)
SELECT stream_name, hour_key, shard_id, n, n / sum(n) OVER (PARTITION BY stream_name, hour_key) AS share FROM c
"""


def shard_skew_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reads per stream, hour of acceptance and shard, with the shard's share of the hour."""
    r = stream_records(spark, sf_dir)
    c = _count(r, F.col("stream_name"), hour_key(r, "arrived_at").alias("hour_key"), F.col("shard_id"))
    hour = Window.partitionBy("stream_name", "hour_key")
    return c.withColumn("share", F.col("n") / F.sum("n").over(hour))


# -- records (copies collapsed) ------------------------------------------------

DEDUPE_STREAM_RECORDS_SQL = """
SELECT stream_name, shard_id, sequence_number, min(partition_key) AS partition_key, min(data) AS data,
       min(arrived_at) AS arrived_at, min(read_at) AS read_at, count(*) AS reads
FROM stream_records GROUP BY 1, 2, 3
"""

DEDUPED_RECORDS_SCHEMA = StructType([
    StructField("stream_name", StringType()), StructField("shard_id", StringType()),
    StructField("sequence_number", StringType()), StructField("partition_key", StringType()),
    StructField("data", StringType()), StructField("arrived_at", TimestampType()),
    StructField("read_at", TimestampType()), StructField("reads", LongType()),
])


def dedupe_stream_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per record, first read kept, written to a table and read back."""
    path = new_work_dir(spark, "dedupe_stream_records")
    write_table(unique_records(stream_records(spark, sf_dir)), path)
    return read_stored(spark, path, DEDUPED_RECORDS_SCHEMA)


EXACTLY_ONCE_MINUTE_COUNTS_SQL = f"""
SELECT stream_name, {_MIN.format(c='arrived_at')} AS minute_key, count(*) AS n
FROM (SELECT DISTINCT stream_name, shard_id, sequence_number, arrived_at FROM stream_records)
GROUP BY 1, 2
"""


def exactly_once_minute_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records (not reads) per stream and minute of acceptance."""
    r = stream_records(spark, sf_dir)
    keyed = r.select("stream_name", "shard_id", "sequence_number", minute_key(r, "arrived_at").alias("minute_key"))
    once = keyed.distinct()
    return _count(once, F.col("stream_name"), F.col("minute_key"))


REPLAY_REPORT_SQL = """
WITH d AS (SELECT stream_name, shard_id, sequence_number, count(*) AS c
           FROM (SELECT DISTINCT * FROM stream_records) GROUP BY 1, 2, 3),
r AS (SELECT stream_name, shard_id, sequence_number, count(*) AS reads FROM stream_records GROUP BY 1, 2, 3)
SELECT r.stream_name, r.shard_id, CAST(sum(reads) AS BIGINT) AS rows, count(*) AS records,
       count(*) FILTER (WHERE reads > 1) AS replayed_records,
       CAST(sum(reads) - sum(c) AS BIGINT) AS exact_repeats, max(reads) AS max_reads
FROM r JOIN d USING (stream_name, shard_id, sequence_number) GROUP BY 1, 2
"""


def replay_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shard: reads, records, replayed records, exact repeats, most reads of one record."""
    r = stream_records(spark, sf_dir)
    distinct_rows = r.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_record = distinct_rows.groupBy(*RECORD_KEY).agg(
        F.sum("_c").alias("_reads"), F.count(F.lit(1)).alias("_distinct"))
    return per_record.groupBy("stream_name", "shard_id").agg(
        F.sum("_reads").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_reads") > 1, True)).alias("replayed_records"),
        (F.sum("_reads") - F.sum("_distinct")).cast("bigint").alias("exact_repeats"),
        F.max("_reads").cast("bigint").alias("max_reads"))


READ_KEYED_STREAM_SQL = """
WITH u AS (SELECT stream_name, shard_id, sequence_number, min(partition_key) AS partition_key,
                  min(data) AS data, min(arrived_at) AS arrived_at, min(read_at) AS first_read_at
           FROM stream_records GROUP BY 1, 2, 3)
SELECT stream_name, shard_id, sequence_number,
       row_number() OVER (PARTITION BY stream_name, shard_id ORDER BY CAST(sequence_number AS DECIMAL(38,0))) AS position,
       partition_key, data, arrived_at, first_read_at
FROM u
"""


def positioned_records(records: DataFrame) -> DataFrame:
    """Each record once, with its 1-based position in its shard by sequence number."""
    once = unique_records(records).withColumnRenamed("read_at", "first_read_at")
    # Numbers of one shard share their first 20 or so digits: only their distance from the first one tells them apart as doubles.
    shard = ["stream_name", "shard_id"]
    first = broadcast_if_small(records.groupBy(*shard).agg(F.min(sequence_value()).alias("_first")), 100_000)
    ranked = position_within(once.join(first, shard), shard, [sequence_value()],
                             bucket_key=(sequence_value() - F.col("_first")).cast("double"))
    return ranked.select("stream_name", "shard_id", "sequence_number", "position", "partition_key", "data",
                         "arrived_at", "first_read_at")


def read_keyed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record once, with its position in its shard and its first read."""
    return positioned_records(stream_records(spark, sf_dir))


RESUME_FROM_CHECKPOINT_SQL = """
WITH u AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key, arrived_at FROM stream_records),
cp AS (SELECT stream_name, shard_id, max(CAST(sequence_number AS DECIMAL(38,0))) AS pos
       FROM stream_records WHERE read_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY 1, 2)
SELECT u.stream_name, u.shard_id, u.sequence_number, u.partition_key, u.arrived_at
FROM u LEFT JOIN cp USING (stream_name, shard_id)
WHERE cp.pos IS NULL OR CAST(u.sequence_number AS DECIMAL(38,0)) > cp.pos
"""

DEFAULT_CUT = datetime(2026, 3, 5, tzinfo=timezone.utc)

POSITIONS_SCHEMA = StructType([StructField("stream_name", StringType()), StructField("shard_id", StringType()),
                               StructField("position", StringType())])


def shard_positions(records: DataFrame, cut: datetime) -> DataFrame:
    """Per shard, the largest sequence number read at or before ``cut``."""
    done = records.where(F.col("read_at") <= F.lit(cut))
    return done.groupBy("stream_name", "shard_id").agg(
        F.max(sequence_value()).cast("string").alias("position"))


def remaining_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records after their shard's stored position (all records of shards without one)."""
    once = records.groupBy(*RECORD_KEY).agg(F.min("partition_key").alias("partition_key"),
                                             F.min("arrived_at").alias("arrived_at"))
    pos = broadcast_if_small(positions, 100_000)
    joined = once.join(pos, ["stream_name", "shard_id"], "left")
    keep = F.col("position").isNull() | (sequence_value() > F.col("position").cast("decimal(38,0)"))
    return joined.where(keep).select("stream_name", "shard_id", "sequence_number", "partition_key", "arrived_at")


def resume_from_checkpoint(spark: SparkSession, sf_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Store per-shard positions as of ``cut`` durably, then return what is left to read."""
    records = stream_records(spark, sf_dir)
    path = new_work_dir(spark, "resume_from_checkpoint")
    write_table(shard_positions(records, cut), path)
    return remaining_records(records, read_stored(spark, path, POSITIONS_SCHEMA))


def approx_distinct_keys_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct partition keys per stream and hour of acceptance (HyperLogLog++, 1% rsd)."""
    r = stream_records(spark, sf_dir)
    return r.groupBy("stream_name", hour_key(r, "arrived_at").alias("hour_key")).agg(
        F.approx_count_distinct("partition_key", 0.01).cast("double").alias("est_keys"))


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition keys with at least 1% of their stream's reads, from one bounded-memory pass."""
    return heavy_hitters(stream_records(spark, sf_dir), "stream_name", "partition_key",
                         min_share=0.01, max_exclusive_share=0.005)


_OBJECT_SQL = "CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END"
DECODE_JSON_SQL = (
    f"WITH j AS (SELECT *, {_OBJECT_SQL} AS obj FROM stream_records)\n"
    "SELECT stream_name, shard_id, sequence_number, "
    + ", ".join(f"CASE WHEN obj THEN CASE WHEN json_type(data, '$.{n}') = 'VARCHAR' "
                f"THEN json_extract_string(data, '$.{n}') END END AS \"{n}\"" for n in EVENT_FIELDS)
    + ", CASE WHEN obj THEN CASE WHEN json_type(data, '$.id') IN ('BIGINT', 'UBIGINT') "
      "THEN TRY_CAST(json_extract(data, '$.id') AS BIGINT) END END AS id"
    + ", CASE WHEN obj THEN CASE WHEN json_type(data, '$.data') = 'VARCHAR' "
      "THEN json_extract_string(data, '$.data') END END AS payload"
    + ", NOT obj AS corrupt FROM j"
)


def decode_json_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every read's payload decoded into event fields, unreadable payloads flagged."""
    r = spread(stream_records(spark, sf_dir).select("stream_name", "shard_id", "sequence_number", "data"))
    return decode_payloads(r, "data", ["stream_name", "shard_id", "sequence_number"])


QUARANTINE_BAD_RECORDS_SQL = """
WITH u AS (SELECT stream_name, shard_id, sequence_number, min(data) AS data FROM stream_records GROUP BY 1, 2, 3),
j AS (SELECT *, CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END AS obj FROM u),
r AS (SELECT stream_name, shard_id, sequence_number, CASE
  WHEN NOT obj THEN 'not_json'
  WHEN stream_name = 'news-events' AND coalesce(CASE WHEN obj THEN CASE WHEN json_type(data, '$.Target') = 'VARCHAR'
       THEN json_extract_string(data, '$.Target') END END, '') = '' THEN 'no_target'
  WHEN stream_name = 'random-events' AND NOT coalesce(CASE WHEN obj THEN
       json_type(data, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(data, '$.id') AS BIGINT) IS NOT NULL
       AND json_type(data, '$.data') = 'VARCHAR'
       AND regexp_full_match(json_extract_string(data, '$.data'), '[A-Z0-9]{32}') END, false) THEN 'bad_payload'
  END AS reason FROM j)
SELECT stream_name, shard_id, sequence_number, reason IS NULL AS valid, reason FROM r
"""


def quarantine_bad_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each record's payload in one pass: clean records and failures with a reason.

    Checked records are written once, partitioned by ``valid``: the
    ``valid=true`` folder is the clean table, ``valid=false`` the quarantine.
    """
    r = stream_records(spark, sf_dir)
    once = r.groupBy(*RECORD_KEY).agg(F.min("data").alias("data"), F.min("partition_key").alias("partition_key"),
                                      F.min("arrived_at").alias("arrived_at"))
    root = new_work_dir(spark, "quarantine_bad_records")
    write_table(record_problems(once), root, partition_by=["valid"])
    return read_stored(spark, root).select(*RECORD_KEY, F.col("valid").cast("boolean").alias("valid"), "reason")


def console_sink_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print every read in full; returns the printed rows."""
    r = stream_records(spark, sf_dir).select(*RECORD_COLUMNS)
    console_sink(r)
    return r


TIMED_GROUP_COUNT_SQL = """
WITH RECURSIVE e AS (SELECT partition_key AS key, arrived_at AS ts FROM stream_records),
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


def timed_group_count_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """64-second timed groups of reads per partition key, timed by acceptance."""
    return timed_group_count(stream_records(spark, sf_dir), "partition_key", "arrived_at")


SHARD_ROUTING_CHECK_SQL = """
WITH u AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key, arrived_at FROM stream_records),
h AS (SELECT *, ('0x' || md5(partition_key))::UHUGEINT AS hk FROM u),
m AS (SELECT h.stream_name, h.shard_id, h.sequence_number,
             bool_or(s.shard_id = h.shard_id) AS ok
      FROM h LEFT JOIN stream_shards s
        ON s.stream_name = h.stream_name AND h.hk BETWEEN s.starting_hash_key::UHUGEINT AND s.ending_hash_key::UHUGEINT
       AND s.opened_at <= h.arrived_at AND (s.closed_at IS NULL OR h.arrived_at < s.closed_at)
      GROUP BY 1, 2, 3)
SELECT stream_name, shard_id, count(*) AS n_records, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_misrouted
FROM m GROUP BY 1, 2
"""


def shard_routing_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shard: records, and those not in the shard their key routes to at arrival."""
    r = stream_records(spark, sf_dir)
    once = r.groupBy(*RECORD_KEY).agg(F.min("partition_key").alias("partition_key"),
                                      F.min("arrived_at").alias("arrived_at"))
    routed = assign_shard(once, stream_shards(spark, sf_dir), F.col("stream_name"), F.col("partition_key"),
                          at=F.col("arrived_at"), name="_expected")
    checked = routed.groupBy(*RECORD_KEY).agg(
        F.max(F.coalesce(F.col("_expected") == F.col("shard_id"), F.lit(False))).alias("_ok"))
    return checked.groupBy("stream_name", "shard_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(~F.col("_ok"), True)).alias("n_misrouted"))


RESULT_SINK_SQL = f"""
SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y%m%d') AS day, {_MIN.format(c='arrived_at')} AS minute_key,
       count(*) AS n
FROM stream_records GROUP BY 1, 2
"""

RESULT_SCHEMA = StructType([StructField("minute_key", StringType()), StructField("n", LongType()),
                            StructField("day", StringType())])


def acceptance_minute_counts(records: DataFrame) -> DataFrame:
    """Reads per minute of acceptance, with the minute's UTC day."""
    return _count(records, day_key(records, "arrived_at").alias("day"),
                  minute_key(records, "arrived_at").alias("minute_key"))


def write_minute_counts(counts: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's minute counts by day; writing the batch again replaces its own counts and no others."""
    merge_batch(counts, path, batch_id, ["day"])


def read_minute_count_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts, summed over all batches."""
    return read_merged(spark, path, RESULT_SCHEMA, ["day", "minute_key"], how="add", value_cols=["n"]).select("day", "minute_key", "n")


def result_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-minute counts stored by day and read back."""
    path = new_work_dir(spark, "result_sink")
    write_minute_counts(acceptance_minute_counts(stream_records(spark, sf_dir)), path, batch_id=0)
    return read_minute_count_table(spark, path)
