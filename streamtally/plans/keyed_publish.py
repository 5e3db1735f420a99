"""Publishing jobs: event lines and synthetic events into a sharded stream, through the user's client."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.hashing import synthetic_payload
from streamtally.functions.json_codec import encode_json
from streamtally.functions.tsv import EVENT_FIELDS, parse_events
from streamtally.sinks.keyed_stream import publish_keyed, publish_with_log, route_events, split_by_key, wait_until_active
from streamtally.session import new_work_dir
from streamtally.sinks.tables import read_stored, write_table
from streamtally.sources.keyed_stream import StreamServiceError

NEWS_STREAM = "news-events"
RANDOM_STREAM = "random-events"


def publish_event_lines(lines: DataFrame, shards: DataFrame, client_factory: Callable, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines``, route each event by its Target and publish it as JSON to the news stream.

    Returns the published events (file_name, line_no, partition_key, hash_key,
    value, shard_id) and the lines set aside for having no Target.
    """
    events = parse_events(lines, keep=["file_name", "line_no"])
    accepted, rejected = split_by_key(events, F.col("Target"))
    routed = route_events(accepted, F.col("Target"), encode_json(EVENT_FIELDS), NEWS_STREAM, shards).select(
        "file_name", "line_no", "partition_key", "hash_key", "value", "shard_id")
    publish_keyed(routed, client_factory, NEWS_STREAM, batch_id, order=["file_name", "line_no"])
    return routed, rejected


def publish_counter_events(ticks: DataFrame, shards: DataFrame, client_factory: Callable, batch_id: int) -> DataFrame:
    """Turn counter values into synthetic events and publish them, routed by id, to the random stream.

    A payload takes 32 hashes, far more work than reading it back, so the
    events are stored once for both publishing and the returned rows.
    """
    spark = ticks.sparkSession
    path = new_work_dir(spark, "publish_counter_events")
    events = ticks.select("run_id", F.col("value").alias("id"), synthetic_payload(F.col("value")).alias("data"))
    write_table(events, path)
    events = read_stored(spark, path, events.schema)
    routed = route_events(events, F.col("id"), F.to_json(F.struct("id", "data")), RANDOM_STREAM, shards).select(
        "run_id", "partition_key", "hash_key", "value", "shard_id")
    publish_keyed(routed, client_factory, RANDOM_STREAM, batch_id)
    return routed


def republish_undelivered(lines: DataFrame, attempts: DataFrame, records: DataFrame, shards: DataFrame, client_factory: Callable,
                          batch_id: int, log_path: str) -> DataFrame:
    """Publish each line that never reached the news stream again, to the shard now open for its Target.

    ``attempts`` is the log of publish calls and ``records`` holds what
    consumers have read.  Lines without a Target stay out.  The calls of this
    job are logged below ``log_path``, and lines that one of its runs has
    delivered are left out by the next; ``batch_id`` grows from run to run.
    Returns this run's log: file_name, line_no, partition_key, shard_id,
    sequence_number, error.
    """
    line, record = ["file_name", "line_no"], ["stream_name", "shard_id", "sequence_number"]
    reached = attempts.join(records.select(*record), record, "left_semi").select(*line)
    try:
        own = lines.sparkSession.read.parquet(log_path).where((F.col("batch_id") < batch_id) & F.col("sequence_number").isNotNull())
        reached = reached.unionByName(own.select(*line))
    except AnalysisException:  # the first run
        pass
    events = parse_events(lines.dropDuplicates(line).join(reached, line, "left_anti"), keep=line)
    accepted, _ = split_by_key(events, F.col("Target"))
    routed = route_events(accepted, F.col("Target"), encode_json(EVENT_FIELDS), NEWS_STREAM, shards)
    return publish_with_log(routed, client_factory, NEWS_STREAM, batch_id, line, f"{log_path}/batch_id={batch_id}")


def readiness(client: object, stream: str, timeout_s: float = 60.0) -> tuple[bool, int, str | None]:
    """Whether publishing to ``stream`` may start, the status calls that took, and otherwise the reason."""
    try:
        return True, wait_until_active(client, stream, timeout_s=timeout_s, poll_s=0.5), None
    except StreamServiceError as e:
        return False, 1, str(e)
