"""Jobs that reconcile the producer's publish log with the stream.

``publish_log`` has one row per publish attempt; an accepted attempt carries
the shard and sequence number the stream assigned.  A line is delivered when
one of its accepted attempts is among the records a consumer read.  The
joins below are all on the record key and run as shuffle joins; each side
is first reduced to one row per key with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.json_codec import parse_variant
from streamtally.functions.timekeys import day_key, hour_key, instant_micros, seconds_between
from streamtally.functions.tsv import EVENT_FIELDS, event_field_columns, split_line
from streamtally.operators.ranking import position_within
from streamtally.operators.routing import broadcast_if_small
from streamtally.sources.tables import NEWS_LINES, PUBLISH_LOG, STREAM_RECORDS, read_table

LINE_KEY = ["file_name", "line_no"]
RECORD_KEY = ["stream_name", "shard_id", "sequence_number"]
BATCH_SIZE = 500


def publish_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The producer's log of publish attempts in ``sf_dir``."""
    return read_table(spark, sf_dir, PUBLISH_LOG)


def _read_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per record read from the stream, with its first read and payload."""
    r = read_table(spark, sf_dir, STREAM_RECORDS)
    return r.groupBy(*RECORD_KEY).agg(F.min("read_at").alias("first_read_at"), F.min("data").alias("data"))


def _accepted(log: DataFrame) -> DataFrame:
    return log.where(F.col("shard_id").isNotNull() & F.col("sequence_number").isNotNull())


def delivered_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted attempts whose record a consumer read, with the record's first read and payload."""
    acc = _accepted(publish_log(spark, sf_dir)).select(*LINE_KEY, *RECORD_KEY)
    return acc.join(_read_records(spark, sf_dir), RECORD_KEY, "inner")


PUBLISH_RECONCILIATION_SQL = """
WITH rec AS (SELECT DISTINCT stream_name, shard_id, sequence_number FROM stream_records),
p AS (SELECT p.*, p.shard_id IS NOT NULL AND p.sequence_number IS NOT NULL AS accepted, rec.stream_name IS NOT NULL AS seen
      FROM publish_log p LEFT JOIN rec USING (stream_name, shard_id, sequence_number))
SELECT file_name, line_no, count(*) AS attempts, count(error_code) AS failed,
       CASE WHEN NOT bool_or(accepted) THEN 'failed' WHEN bool_or(accepted AND seen) THEN 'delivered' ELSE 'missing' END AS status,
       max(attempted_at) FILTER (WHERE sequence_number IS NOT NULL) AS accepted_at
FROM p GROUP BY 1, 2
"""


def publish_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per published line: attempts, failures, delivery status and acceptance time."""
    log = publish_log(spark, sf_dir)
    seen = read_table(spark, sf_dir, STREAM_RECORDS).select(*RECORD_KEY).distinct().withColumn("_seen", F.lit(True))
    joined = log.join(seen, RECORD_KEY, "left")
    accepted = F.col("shard_id").isNotNull() & F.col("sequence_number").isNotNull()
    delivered = accepted & F.coalesce(F.col("_seen"), F.lit(False))
    status = (F.when(~F.max(accepted), F.lit("failed"))
              .when(F.max(delivered), F.lit("delivered")).otherwise(F.lit("missing")))
    return joined.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("error_code").alias("failed"),
        status.alias("status"),
        F.max(F.when(F.col("sequence_number").isNotNull(), F.col("attempted_at"))).alias("accepted_at"))


UNDELIVERED_LINES_SQL = """
WITH c AS (SELECT DISTINCT file_name, line_no, string_split(replace(line, chr(10), ''), chr(9))[3] AS target
           FROM news_lines),
c2 AS (SELECT * FROM c WHERE target IS NOT NULL AND target <> ''),
rec AS (SELECT DISTINCT stream_name, shard_id, sequence_number FROM stream_records),
p AS (SELECT file_name, line_no, bool_or(sequence_number IS NOT NULL) AS has_seq,
             bool_or(rec.stream_name IS NOT NULL) AS seen
      FROM publish_log LEFT JOIN rec USING (stream_name, shard_id, sequence_number) GROUP BY 1, 2)
SELECT c2.file_name, c2.line_no, c2.target,
       CASE WHEN p.file_name IS NULL THEN 'never_attempted' WHEN NOT p.has_seq THEN 'failed' ELSE 'not_in_stream' END AS reason
FROM c2 LEFT JOIN p USING (file_name, line_no)
WHERE p.file_name IS NULL OR NOT p.seen
"""


def undelivered_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines with a routing key that never reached the stream, with the reason."""
    lines = read_table(spark, sf_dir, NEWS_LINES)
    target = F.get(split_line(F.col("line")), 2)
    cands = (lines.select(*LINE_KEY, target.alias("target"))
             .where(F.col("target").isNotNull() & (F.col("target") != ""))
             .dropDuplicates(LINE_KEY))
    seen = read_table(spark, sf_dir, STREAM_RECORDS).select(*RECORD_KEY).distinct().withColumn("_seen", F.lit(True))
    per_line = (publish_log(spark, sf_dir).join(seen, RECORD_KEY, "left")
                .groupBy(*LINE_KEY).agg(
                    F.max(F.col("sequence_number").isNotNull()).alias("_has_seq"),
                    F.max(F.coalesce(F.col("_seen"), F.lit(False))).alias("_seen"),
                    F.lit(True).alias("_tried")))
    joined = cands.join(per_line, LINE_KEY, "left")
    reason = (F.when(F.col("_tried").isNull(), F.lit("never_attempted"))
              .when(~F.col("_has_seq"), F.lit("failed")).otherwise(F.lit("not_in_stream")))
    return (joined.where(F.col("_tried").isNull() | ~F.col("_seen"))
            .select(*LINE_KEY, "target", reason.alias("reason")))


PUBLISH_ERROR_RATES_SQL = """
SELECT stream_name, strftime(attempted_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour_key, count(*) AS attempts,
       count(error_code) AS failures,
       count(*) FILTER (WHERE error_code = 'ProvisionedThroughputExceeded') AS throttled,
       count(*) FILTER (WHERE error_code = 'Timeout') AS timeouts,
       count(error_code) / count(*) AS failure_rate
FROM publish_log GROUP BY 1, 2
"""


def publish_error_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stream and hour: attempts, failures by kind and failure rate."""
    log = publish_log(spark, sf_dir)
    return log.groupBy("stream_name", hour_key(log, "attempted_at").alias("hour_key")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("error_code").alias("failures"),
        F.count(F.when(F.col("error_code") == "ProvisionedThroughputExceeded", True)).alias("throttled"),
        F.count(F.when(F.col("error_code") == "Timeout", True)).alias("timeouts"),
        (F.count("error_code") / F.count(F.lit(1))).alias("failure_rate"))


LINE_DELIVERY_LATENCY_SQL = """
WITH rec AS (SELECT stream_name, shard_id, sequence_number, min(read_at) AS first_read_at FROM stream_records GROUP BY 1, 2, 3),
d AS (SELECT p.file_name, p.line_no, min(rec.first_read_at) AS first_read_at
      FROM publish_log p JOIN rec USING (stream_name, shard_id, sequence_number) GROUP BY 1, 2),
l AS (SELECT file_name, line_no, min(file_modified_at) AS landed_at FROM news_lines GROUP BY 1, 2)
SELECT d.file_name, d.line_no, l.landed_at, d.first_read_at,
       (epoch_us(d.first_read_at) - epoch_us(l.landed_at)) / 1e6 AS latency_s
FROM d LEFT JOIN l USING (file_name, line_no)
"""


def _line_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    delivered = delivered_attempts(spark, sf_dir).groupBy(*LINE_KEY).agg(
        F.min("first_read_at").alias("first_read_at"))
    landed = read_table(spark, sf_dir, NEWS_LINES).groupBy(*LINE_KEY).agg(
        F.min("file_modified_at").alias("landed_at"))
    return (delivered.join(landed, LINE_KEY, "left")
            .select(*LINE_KEY, "landed_at", "first_read_at",
                    seconds_between(F.col("first_read_at"), F.col("landed_at")).alias("latency_s")))


def line_delivery_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every delivered line, the time from its file landing to its first read."""
    return _line_latency(spark, sf_dir)


def approx_delivery_latency_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per landing day: delivered lines and approximate p50, p95, p99 of their latency."""
    lat = _line_latency(spark, sf_dir).where(F.col("landed_at").isNotNull())
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    return (lat.groupBy(day_key(lat, "landed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("day", "lines", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"),
                    F.col("_q")[2].alias("p99_s")))


_NAME_LIST = "[" + ", ".join(f"'{n}'" for n in EVENT_FIELDS) + "]"

PAYLOAD_FIDELITY_CHECK_SQL = f"""
WITH rec AS (SELECT stream_name, shard_id, sequence_number, min(data) AS data FROM stream_records GROUP BY 1, 2, 3),
d AS (SELECT p.file_name, p.line_no, rec.data FROM publish_log p JOIN rec USING (stream_name, shard_id, sequence_number)),
l AS (SELECT file_name, line_no, string_split(replace(min(line), chr(10), ''), chr(9)) AS f FROM news_lines GROUP BY 1, 2),
j AS (SELECT d.file_name, d.line_no, d.data, l.f,
             CASE WHEN json_valid(d.data) THEN json_type(d.data) = 'OBJECT' ELSE false END AS obj
      FROM d LEFT JOIN l USING (file_name, line_no)),
m AS (SELECT file_name, line_no, CASE WHEN f IS NULL OR NOT obj THEN false ELSE
        list_sort(json_keys(data)) = list_sort({_NAME_LIST}[1:least(len(f), 17)])
        AND list_bool_and(list_transform(range(1, least(len(f), 17) + 1),
              lambda i: coalesce(json_type(data, '$.' || {_NAME_LIST}[i]) = 'VARCHAR'
                   AND json_extract_string(data, '$.' || {_NAME_LIST}[i]) = f[i], false)))
      END AS ok FROM j)
SELECT file_name, line_no, bool_and(ok) AS matches FROM m GROUP BY 1, 2
"""


def payload_fidelity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivered line: does the stream payload decode to exactly the parsed line?

    Both sides are brought to one canonical JSON text: the payload is parsed
    into a VARIANT and written back, and so is the object of the line's
    present fields.  VARIANT objects keep their members sorted by name, so
    the texts are equal exactly when the payload is an object with the same
    names and equal string values; a member of another type, an extra or a
    missing member, or unreadable JSON makes them differ.
    """
    delivered = delivered_attempts(spark, sf_dir).select(*LINE_KEY, "data")
    lines = (read_table(spark, sf_dir, NEWS_LINES).groupBy(*LINE_KEY).agg(F.min("line").alias("line")))
    joined = delivered.join(lines, LINE_KEY, "left")
    ok = payload_matches_line(F.col("data"), F.col("line"))
    return joined.groupBy(*LINE_KEY).agg(F.min(ok).alias("matches"))


def payload_matches_line(data: Column, line: Column) -> Column:
    """True when JSON ``data`` is exactly the object of ``line``'s present fields (never NULL)."""
    expected = F.to_json(F.parse_json(F.to_json(F.struct(*event_field_columns(split_line(line))))))
    actual = F.to_json(parse_variant(data))
    return F.coalesce(line.isNotNull() & (actual == expected), F.lit(False))


UNLOGGED_RECORDS_SQL = """
WITH rec AS (SELECT stream_name, shard_id, sequence_number, min(partition_key) AS partition_key,
                    min(arrived_at) AS arrived_at
             FROM stream_records WHERE stream_name IN (SELECT stream_name FROM publish_log) GROUP BY 1, 2, 3)
SELECT * FROM rec ANTI JOIN (SELECT stream_name, shard_id, sequence_number FROM publish_log
                             WHERE sequence_number IS NOT NULL) p USING (stream_name, shard_id, sequence_number)
"""


def unlogged_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records of a logged stream that no accepted publish attempt accounts for.

    A publish call that timed out is logged as failed but may have landed;
    its line is then retried and lands again, so consumers see the line
    twice.  These are the extra records.
    """
    return unlogged_records_with_payload(spark, sf_dir).drop("data")


TIMEOUT_DOUBLE_READS_SQL = f"""
WITH rec AS (SELECT stream_name, shard_id, sequence_number, min(partition_key) AS partition_key,
                    min(data) AS data, min(arrived_at) AS arrived_at
             FROM stream_records WHERE stream_name IN (SELECT stream_name FROM publish_log) GROUP BY 1, 2, 3),
orphan AS (SELECT * FROM rec ANTI JOIN (SELECT stream_name, shard_id, sequence_number FROM publish_log
                                        WHERE sequence_number IS NOT NULL) p USING (stream_name, shard_id, sequence_number)),
timed_out AS (SELECT DISTINCT stream_name, file_name, line_no, partition_key FROM publish_log WHERE error_code = 'Timeout'),
l AS (SELECT t.*, string_split(replace(min(n.line), chr(10), ''), chr(9)) AS f
      FROM timed_out t JOIN news_lines n USING (file_name, line_no) GROUP BY ALL),
m AS (SELECT l.file_name, l.line_no, o.stream_name, o.shard_id, o.sequence_number, o.arrived_at, o.data, l.f
      FROM orphan o JOIN l ON l.stream_name = o.stream_name AND l.partition_key = o.partition_key)
SELECT file_name, line_no, stream_name, shard_id, sequence_number, arrived_at FROM m
WHERE CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN
        list_sort(json_keys(data)) = list_sort({_NAME_LIST}[1:least(len(f), 17)])
        AND list_bool_and(list_transform(range(1, least(len(f), 17) + 1),
              lambda i: coalesce(json_type(data, '$.' || {_NAME_LIST}[i]) = 'VARCHAR'
                   AND json_extract_string(data, '$.' || {_NAME_LIST}[i]) = f[i], false)))
      ELSE false END
"""


def timeout_double_reads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extra records of lines whose publish call timed out but landed, matched back to their line.

    An unlogged record (see :func:`unlogged_records`) belongs to a line with a
    timed-out attempt when it carries the line's routing key and exactly the
    line's event as payload.  Both sides meet on (stream, key, canonical
    payload text), an equality join, so the busiest key spreads over its
    distinct payloads.  Consumers drop these records to count each line once.
    """
    log = publish_log(spark, sf_dir)
    timed_out = (log.where(F.col("error_code") == "Timeout")
                 .select("stream_name", *LINE_KEY, "partition_key").distinct())
    lines = read_table(spark, sf_dir, NEWS_LINES).groupBy(*LINE_KEY).agg(F.min("line").alias("line"))
    canonical_line = F.to_json(F.parse_json(F.to_json(F.struct(*event_field_columns(split_line(F.col("line")))))))
    candidates = timed_out.join(lines, LINE_KEY).select("stream_name", *LINE_KEY, "partition_key",
                                                         canonical_line.alias("_canon"))
    extra = unlogged_records_with_payload(spark, sf_dir).withColumn(
        "_canon", F.to_json(F.try_parse_json(F.col("data"))))
    return (extra.join(candidates, ["stream_name", "partition_key", "_canon"])
            .select(*LINE_KEY, *RECORD_KEY, "arrived_at"))


def unlogged_records_with_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unlogged records (see :func:`unlogged_records`) with their payload."""
    log = publish_log(spark, sf_dir)
    records = read_table(spark, sf_dir, STREAM_RECORDS)
    # A join by stream name would bring all records of a stream to one task.
    logged_streams = broadcast_if_small(log.select("stream_name").distinct(), 100_000)
    once = (records.join(logged_streams, "stream_name", "left_semi").groupBy(*RECORD_KEY)
            .agg(F.min("partition_key").alias("partition_key"), F.min("data").alias("data"),
                 F.min("arrived_at").alias("arrived_at")))
    return once.join(_accepted(log).select(*RECORD_KEY), RECORD_KEY, "left_anti")


PUBLISH_TO_ARRIVAL_LATENCY_SQL = """
WITH rec AS (SELECT stream_name, shard_id, sequence_number, min(arrived_at) AS arrived_at
             FROM stream_records GROUP BY 1, 2, 3)
SELECT p.stream_name, strftime(p.attempted_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour_key, count(*) AS delivered,
       avg((epoch_us(rec.arrived_at) - epoch_us(p.attempted_at)) / 1e6) AS avg_s,
       max((epoch_us(rec.arrived_at) - epoch_us(p.attempted_at)) / 1e6) AS max_s
FROM publish_log p JOIN rec USING (stream_name, shard_id, sequence_number)
GROUP BY 1, 2
"""


def publish_to_arrival_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stream and hour of publishing: delivered attempts and seconds from the call to acceptance.

    Accepted attempts are matched to the records consumers read, each record
    reduced to its acceptance time first, so the join is on unique keys.
    """
    acc = _accepted(publish_log(spark, sf_dir)).select(*RECORD_KEY, "attempted_at")
    arrived = read_table(spark, sf_dir, STREAM_RECORDS).groupBy(*RECORD_KEY).agg(
        F.min("arrived_at").alias("arrived_at"))
    joined = acc.join(arrived, RECORD_KEY)
    lag = seconds_between(F.col("arrived_at"), F.col("attempted_at"))
    return joined.groupBy("stream_name", hour_key(joined, "attempted_at").alias("hour_key")).agg(
        F.count(F.lit(1)).alias("delivered"), F.avg(lag).alias("avg_s"), F.max(lag).alias("max_s"))


BATCHED_PUBLISH_SQL = f"""
WITH r AS (SELECT shard_id, attempt_id,
                  row_number() OVER (PARTITION BY shard_id ORDER BY attempted_at, attempt_id) AS r
           FROM publish_log WHERE shard_id IS NOT NULL)
SELECT shard_id, CAST((r - 1) // {BATCH_SIZE} AS BIGINT) AS batch_no, count(*) AS n_records,
       arg_min(attempt_id, r) AS first_attempt_id, arg_max(attempt_id, r) AS last_attempt_id,
       list(attempt_id ORDER BY r) AS attempt_ids
FROM r GROUP BY 1, 2
"""


def publish_batches(accepted: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Accepted records grouped per shard into ordered batches of at most ``size``.

    Rows are numbered within their shard by (attempted_at, attempt_id) with
    a distributed rank, so a busy shard is never ranked in one task.
    """
    ranked = position_within(accepted.select("shard_id", "attempt_id", "attempted_at"), ["shard_id"],
                             [F.col("attempted_at"), F.col("attempt_id")],
                             bucket_key=instant_micros(accepted, "attempted_at").cast("double"), name="_r")
    batched = ranked.withColumn("batch_no", F.floor((F.col("_r") - 1) / F.lit(size)).cast("bigint"))
    return batched.groupBy("shard_id", "batch_no").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min_by("attempt_id", "_r").alias("first_attempt_id"),
        F.max_by("attempt_id", "_r").alias("last_attempt_id"),
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "attempt_id"))), lambda s: s["attempt_id"])
        .alias("attempt_ids"))


def batched_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted attempts per shard in ordered batches of at most 500."""
    return publish_batches(publish_log(spark, sf_dir).where(F.col("shard_id").isNotNull()))


PUBLISH_RETRY_OUTCOMES_SQL = """
SELECT file_name, line_no,
       list(CASE WHEN sequence_number IS NOT NULL THEN 'accepted' WHEN error_code = 'ProvisionedThroughputExceeded' THEN 'throttled'
                 WHEN error_code = 'Timeout' THEN 'timed_out' ELSE 'failed' END ORDER BY attempted_at, attempt_id) AS outcomes,
       min(attempted_at) AS first_attempt_at, min(attempted_at) FILTER (WHERE sequence_number IS NOT NULL) AS accepted_at,
       (epoch_us(min(attempted_at) FILTER (WHERE sequence_number IS NOT NULL)) - epoch_us(min(attempted_at))) / 1000000 AS seconds_to_acceptance
FROM publish_log GROUP BY 1, 2
"""


def publish_retry_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per published line: how its attempts ended, in order, and the time from the first one to acceptance."""
    accepted = F.col("sequence_number").isNotNull()
    outcome = (F.when(accepted, "accepted").when(F.col("error_code") == "ProvisionedThroughputExceeded", "throttled")
               .when(F.col("error_code") == "Timeout", "timed_out").otherwise("failed"))
    lines = publish_log(spark, sf_dir).groupBy(*LINE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("attempted_at", "attempt_id", outcome.alias("outcome")))).alias("attempts"),
        F.min("attempted_at").alias("first_attempt_at"), F.min(F.when(accepted, F.col("attempted_at"))).alias("accepted_at"))
    return lines.select(*LINE_KEY, F.col("attempts.outcome").alias("outcomes"), "first_attempt_at", "accepted_at",
                        seconds_between(F.col("accepted_at"), F.col("first_attempt_at")).alias("seconds_to_acceptance"))
