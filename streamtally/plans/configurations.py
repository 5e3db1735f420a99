"""Ready-made wirings of sources, builders and sinks: files, counters, channels and streams.

Each function wires one configuration and returns what its sink received
(batch) or the running query (streams).  Sources and sinks are arguments, so
the same wiring runs on the landing listing, real files or generated input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.hashing import synthetic_payload
from streamtally.functions.json_codec import encode_json
from streamtally.functions.tsv import EVENT_FIELDS, parse_events
from streamtally.operators.keys import key_by_constant, key_by_minute, key_by_random
from streamtally.operators.timed_groups import timed_group_count
from streamtally.sinks.console import console_sink
from streamtally.sinks.keyed_stream import publish_keyed, route_events, split_by_key
from streamtally.streaming.channel import start_channel_writer
from streamtally.streaming.timed_groups import start_timed_group_count


def file_to_console(lines: DataFrame) -> DataFrame:
    """Lines -> 17-field events -> console."""
    events = parse_events(lines, keep=[c for c in ("file_name", "line_no") if c in lines.columns])
    console_sink(events)
    return events


def file_to_channel(lines: DataFrame, channel: str, checkpoint: str):
    """Streaming lines -> events -> channel folder (the hand-over to a consumer)."""
    return start_channel_writer(parse_events(lines, keep=["file_name", "line_no"]), channel, checkpoint)


def file_to_keyed_stream(lines: DataFrame, shard_map: DataFrame, client_factory, stream: str,
                         batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Lines -> events -> routing by Target -> JSON -> the sharded stream.

    Returns (published events, events set aside for lacking a Target).
    """
    events = parse_events(lines, keep=[c for c in ("file_name", "line_no") if c in lines.columns])
    accepted, rejected = split_by_key(events, F.col("Target"))
    routed = route_events(accepted, F.col("Target"), encode_json(EVENT_FIELDS), stream, shard_map)
    publish_keyed(routed, client_factory, stream, batch_id=batch_id)
    return routed, rejected


def counter_to_console(ids: DataFrame) -> DataFrame:
    """Counter values -> synthetic events -> console."""
    events = ids.select("id", synthetic_payload(F.col("id")).alias("data"))
    console_sink(events)
    return events


def finite(ids: DataFrame, time_col: str) -> DataFrame:
    """Finite ids -> random key -> 64-second timed groups -> counts -> console."""
    counts = timed_group_count(key_by_random(ids, "id"), "key", time_col)
    console_sink(counts)
    return counts


def keyed_timed_counts(events: DataFrame, key: str, time_col: str | None, result_path: str,
                       checkpoint: str, available_now: bool = False):
    """A stream keyed by minute, random or constant key -> timed groups -> stored counts.

    ``key`` is ``"minute"`` (the processing clock, or ``time_col``),
    ``"random"`` or ``"single"``.
    """
    if key == "minute":
        keyed = key_by_minute(events, time_col, key="key")
    elif key == "random":
        keyed = key_by_random(events, "id")
    elif key == "single":
        keyed = key_by_constant(events)
    else:
        raise ValueError(f"unknown key builder {key!r}")
    if time_col is None:
        keyed = keyed.withColumn("_received_at", F.current_timestamp())
        time_col = "_received_at"
    return start_timed_group_count(keyed, "key", time_col, result_path, checkpoint, available_now=available_now)
