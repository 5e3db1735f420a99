"""Publishing events to a sharded keyed stream.

Before the first write the Spark driver checks the stream once
(:func:`wait_until_active`): ``ACTIVE`` proceeds, ``DELETING`` fails, anything
else is polled until a timeout, and a failing status call is reported with
its cause.  Events without a routing key are set aside with a message
instead of failing the job.

Every remaining event is routed to the open shard whose hash range holds the
MD5 of its key and encoded as a JSON object of its non-NULL fields.
Executors publish their own partitions, one client per task, in chunks of at
most ``max_batch`` records per shard and call, in the partition's order; no
shuffle is needed, so a hot key never lands in one task.  Each call carries
(batch id, task, chunk), so a retried task or batch is recognisable and the
service can leave out what it has.  A failing call fails the job with the
cause attached.

The client that the user's factory makes has two calls for this:

* ``status(stream)``: ``'ACTIVE'``, ``'DELETING'`` or any other state that may become active
* ``put_records(stream, shard_id, records, batch_id, task, chunk)``: adds records, dicts with
  ``partition_key`` and ``data``, unless it had the same batch_id, task and chunk before
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.hashing import hex_to_decimal
from streamtally.operators.routing import assign_shard
from streamtally.sources.keyed_stream import StreamServiceError
from streamtally.session import ship_package

MAX_BATCH = 500


class StreamNotReady(StreamServiceError):
    """The stream is being deleted or did not become active in time."""


def wait_until_active(client, stream: str, timeout_s: float = 60.0, poll_s: float = 1.0,
                      sleep: Callable[[float], None] = time.sleep) -> int:
    """Block until ``stream`` is ACTIVE; returns the number of status calls made."""
    deadline = time.monotonic() + timeout_s
    calls = 0
    while True:
        try:
            status = client.status(stream)
        except Exception as e:
            raise StreamServiceError(f"status of stream {stream!r} could not be read: {e}") from e
        calls += 1
        if status == "ACTIVE":
            return calls
        if status == "DELETING":
            raise StreamNotReady(f"stream {stream!r} is being deleted")
        if time.monotonic() + poll_s > deadline:
            raise StreamNotReady(f"stream {stream!r} is {status}, not ACTIVE, after {timeout_s} s")
        sleep(poll_s)


def split_by_key(events: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """(events with a routing key, events without one plus a ``rejected`` message)."""
    # Each mention of the key in a filter computes it anew (a line is split for it), so accepting names it once.
    has_key = key.cast("string") != ""
    accepted = events.where(has_key)
    rejected = events.where(~has_key | key.isNull()).withColumn(
        "rejected", F.lit("no routing key: the partition key field is missing or empty"))
    return accepted, rejected


def route_events(events: DataFrame, key: Column, value: Column, stream: str, shard_map: DataFrame) -> DataFrame:
    """Add ``partition_key``, ``hash_key`` (decimal), ``value`` (JSON) and ``shard_id``."""
    ship_package(events.sparkSession)
    keyed = events.withColumn("partition_key", key.cast("string")).withColumn("value", value)
    routed = assign_shard(keyed, shard_map.where(F.col("stream_name") == stream), F.lit(stream),
                          F.col("partition_key"), at=None, name="shard_id")
    return routed.withColumn("hash_key", hex_to_decimal(F.col("_hash"))).drop("_hash")


def _publisher(client_factory, stream: str, batch_id: int, max_batch: int):
    def publish(rows) -> None:
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx else 0
        client = client_factory()
        pending: dict[str, list[dict]] = {}
        # Chunks are numbered per shard: a retried task sends each shard the same
        # number of chunks under the same (batch, task, chunk) ids, whatever its row order.
        chunks: dict[str, int] = {}

        def flush(shard: str) -> None:
            recs = pending.pop(shard)
            chunk = chunks.get(shard, 0)
            try:
                client.put_records(stream, shard, recs, batch_id, task, chunk)
            except Exception as e:
                raise StreamServiceError(
                    f"publishing {len(recs)} records to {stream}/{shard} failed: {e}") from e
            chunks[shard] = chunk + 1

        for row in rows:
            shard = row["shard_id"]
            if shard is None:
                raise StreamServiceError(f"no open shard of {stream} holds key {row['partition_key']!r}")
            pending.setdefault(shard, []).append({"partition_key": row["partition_key"], "data": row["value"]})
            if len(pending[shard]) >= max_batch:
                flush(shard)
        for shard in list(pending):
            flush(shard)
    return publish


def publish_keyed(routed: DataFrame, client_factory: Callable, stream: str, batch_id: int,
                  max_batch: int = MAX_BATCH, order: list[str] | None = None,
                  readiness_timeout_s: float = 60.0) -> None:
    """Publish routed events (see :func:`route_events`) to ``stream``.

    ``batch_id`` tells this run from all others; only a retry of it takes the same one.
    """
    wait_until_active(client_factory(), stream, readiness_timeout_s)
    ship_package(routed.sparkSession)
    rows = routed.select("partition_key", "value", "shard_id", *(order or []))
    if order:
        rows = rows.sortWithinPartitions(*order)
    rows.foreachPartition(_publisher(client_factory, stream, batch_id, max_batch))


def publish_with_log(routed: DataFrame, client_factory: Callable, stream: str, batch_id: int, keep: list[str],
                     path: str, max_batch: int = MAX_BATCH) -> DataFrame:
    """Publish routed events and log every record's call with its outcome, instead of failing at the first error.

    The log, written to ``path`` and returned, has the columns ``keep`` of each
    event, partition_key, shard_id, sequence_number (NULL if the call failed)
    and error (NULL if it did not).  ``batch_id`` is as in :func:`publish_keyed`.
    """
    wait_until_active(client_factory(), stream)
    ship_package(routed.sparkSession)
    rows = routed.select(*keep, "partition_key", "shard_id", "value")
    schema = rows.drop("value").schema.add("sequence_number", "string").add("error", "string")

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, task, chunk = client_factory(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for shard, events in batch.groupby("shard_id", dropna=False, sort=True):
                for at in range(0, len(events), max_batch):
                    part = events.iloc[at:at + max_batch]
                    records = [{"partition_key": k, "data": v} for k, v in zip(part["partition_key"], part["value"])]
                    numbers, error = None, None
                    if shard is None or shard != shard:
                        error = "no open shard holds the key"
                    else:
                        try:
                            numbers = client.put_records(stream, shard, records, batch_id, task, chunk)
                        except Exception as e:  # any failure of the user's client is an outcome to log
                            error = str(e)
                        chunk += 1
                    yield part.drop(columns="value").assign(sequence_number=numbers, error=error)

    # Sorted by the event's own columns, so that a task that runs again makes the same calls.
    rows.sortWithinPartitions(*keep).mapInPandas(publish, schema).write.mode("overwrite").parquet(path)
    return routed.sparkSession.read.schema(schema).parquet(path)
