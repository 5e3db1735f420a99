"""Reading a sharded keyed stream through a client that the user supplies.

:func:`keyed_stream` polls every shard of a stream as a Structured Streaming
source.  It reaches the service through a client factory, a function without
arguments that Spark's driver and executors call.  A client has

* ``shards(stream)``: a dict per shard with ``shard_id``, ``parent_shard_id``,
  ``adjacent_parent_shard_id`` and ``closed``; a closed shard gets no more records
* ``latest(stream, shard_id)``: the last sequence number in the shard, or None
* ``read(stream, shard_id, after, upto)``: dicts with ``sequence_number``,
  ``partition_key``, ``data`` and ``arrived_at``, in order, after ``after``
  (None: from the start) up to ``upto``, both sequence numbers

and, for publishing, the calls that :mod:`streamtally.sinks.keyed_stream` names.

Positions live in the query's checkpoint and nowhere else: the offset holds,
for each shard, the last sequence number taken and whether the shard is
exhausted, that is, closed and read to its end.  A child shard is left until
a checkpointed offset has all its parents exhausted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from streamtally.session import ship_package

RECORD_SCHEMA = StructType([
    StructField("stream_name", StringType()), StructField("shard_id", StringType()),
    StructField("sequence_number", StringType()), StructField("partition_key", StringType()),
    StructField("data", StringType()), StructField("arrived_at", TimestampType()),
])


class StreamServiceError(Exception):
    """A call to the stream service failed; the cause is attached."""


def keyed_stream(spark: SparkSession, client_factory: Callable, stream: str) -> DataFrame:
    """The records of ``stream`` as a streaming DataFrame of :data:`RECORD_SCHEMA`.

    Each record comes once, also across restarts from a checkpoint.  Children
    of a shard come in a later micro-batch than its last record; so with the
    ``availableNow`` trigger, which fixes its end at the start, they come in
    the next run.  Only the first micro-batch after a restart may hold both; a
    task then reads a shard before its children.
    """
    ship_package(spark)
    spark.dataSource.register(type("KeyedStream", (_KeyedStream,), {"client_factory": staticmethod(client_factory), "stream": stream}))
    return spark.readStream.format(_KeyedStream.name()).load()


class _KeyedStream(DataSource):
    @classmethod
    def name(cls) -> str:
        return "keyed_stream"

    def schema(self) -> StructType:
        return RECORD_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _Reader(self.client_factory, self.stream)


class _Shards(InputPartition):
    """Shards that one task reads in turn, each with its range of sequence numbers."""

    def __init__(self, ranges: list[tuple[str, str | None, str]]):
        self.ranges = ranges


def _parents(shard: dict) -> list[str]:
    return [p for p in (shard.get("parent_shard_id"), shard.get("adjacent_parent_shard_id")) if p]


class _Reader(DataSourceStreamReader):
    def __init__(self, client_factory: Callable, stream: str):
        self.client_factory, self.stream = client_factory, stream
        self.offset: dict | None = None  # unknown after a restart, until Spark plans a batch

    def initialOffset(self) -> dict:
        self.offset = {}
        return {}

    def latestOffset(self) -> dict:
        client = self.client_factory()
        shards = client.shards(self.stream)  # before the last numbers, so that a closed shard's is final
        known = {s["shard_id"] for s in shards}
        end = dict(self.offset or {})
        for shard in shards:
            waits = self.offset is not None and not all(
                self.offset.get(p, {}).get("exhausted") for p in _parents(shard) if p in known)
            if not waits:
                end[shard["shard_id"]] = {"after": client.latest(self.stream, shard["shard_id"]), "exhausted": bool(shard["closed"])}
        return dict(sorted(end.items()))

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.offset = end
        ranges = {}
        for shard_id, at in end.items():
            after, upto = start.get(shard_id, {}).get("after"), at["after"]
            if upto is not None and (after is None or int(upto) > int(after)):
                ranges[shard_id] = (shard_id, after, upto)
        return [_Shards([ranges[s] for s in family]) for family in self._families(set(ranges))]

    def _families(self, wanted: set[str]) -> list[list[str]]:
        """``wanted`` shards in groups that lineage connects, parents before their children."""
        parents = {s["shard_id"]: _parents(s) for s in self.client_factory().shards(self.stream)}
        family: dict[str, list[str]] = {}

        def place(shard_id: str) -> list[str]:
            if shard_id not in family:
                family[shard_id] = own = []
                for parent in parents.get(shard_id, []):
                    if parent in wanted and (other := place(parent)) is not own:
                        own.extend(other)
                        for member in other:
                            family[member] = own
                own.append(shard_id)
            return family[shard_id]

        for shard_id in sorted(wanted):
            place(shard_id)
        return list({id(members): members for members in family.values()}.values())

    def read(self, partition: _Shards) -> Iterator[tuple]:
        client = self.client_factory()
        for shard_id, after, upto in partition.ranges:
            for record in client.read(self.stream, shard_id, after, upto):
                yield (self.stream, shard_id, record["sequence_number"], record.get("partition_key"), record.get("data"),
                       record.get("arrived_at"))

    def commit(self, end: dict) -> None:
        """Nothing to do: the checkpoint has the positions."""
