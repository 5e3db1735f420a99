"""Routing records to shards by the MD5 of their partition key.

A sharded stream owns the 128-bit hash space in ranges, one per shard; a
record goes to the shard of its stream whose range holds the MD5 of its
partition key, among the shards open at that moment.  Splits and merges
close shards and open children, so the shard map is time-dependent.

The shard map is small by nature (a stream has at most a few thousand
shards), so it is broadcast, but only after its size is checked; above the
bound the join runs as a shuffle join on the stream name.  Hash comparisons
use fixed-width hex text, which orders exactly as the numbers do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.hashing import decimal_to_hex, routing_hash_hex
from streamtally.session import ship_package

# Largest shard map (rows) that is broadcast to every task.
MAX_BROADCAST_SHARDS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shard_ranges(shards: DataFrame) -> DataFrame:
    """Shard map with its hash range as 32-digit hex (``start_hex``, ``end_hex``)."""
    return shards.select(
        "stream_name", "shard_id", "opened_at", "closed_at",
        decimal_to_hex(F.col("starting_hash_key")).alias("start_hex"),
        decimal_to_hex(F.col("ending_hash_key")).alias("end_hex"))


def routing_index(shards: DataFrame, any_time: bool) -> DataFrame:
    """Hash ranges that don't overlap, each with the one shard that takes its records.

    Where open shards overlap, the latest opened takes the records (of several,
    the one with the larger shard_id).  Covers the shards open now, or, with
    ``any_time``, every span of time from ``since`` to before ``until`` (null: no end).

    Ranges run from ``low`` to before ``high``, as text: a hash sorts before
    ``end_hex || '~'`` exactly if it is at most ``end_hex``.
    """
    ranges = shard_ranges(shards).withColumnRenamed("start_hex", "start").withColumn("end", F.concat("end_hex", F.lit("~"))).drop("end_hex")
    if not any_time:
        ranges = ranges.where("closed_at IS NULL")

    def pieces(rows: DataFrame, keys: list[str], cuts: Column, low: str, high: str) -> DataFrame:
        found = rows.select(*keys, F.explode(cuts).alias(low)).distinct()
        return found.where(F.col(low).isNotNull()).withColumn(high, F.lead(low).over(Window.partitionBy(*keys).orderBy(low)))

    covered = pieces(ranges, ["stream_name"], F.array("start", "end"), "low", "high").join(ranges, "stream_name").where(
        "start <= low AND low < end")
    keys = ["stream_name", "low", "high"]
    if any_time:
        spans = pieces(covered, keys, F.array("opened_at", "closed_at"), "since", "until")
        covered = covered.join(spans, keys).where("opened_at <= since AND (closed_at IS NULL OR since < closed_at)")
        keys += ["since", "until"]
    return covered.groupBy(*keys).agg(F.max(F.struct("opened_at", "shard_id"))["shard_id"].alias("shard_id"))


def assign_shard(records: DataFrame, shards: DataFrame, stream: Column, key: Column,
                 at: Column | None = None, name: str = "shard_id") -> DataFrame:
    """Add ``name``: the shard of ``stream`` whose range holds the key's hash.

    Only shards open at ``at`` qualify (currently open ones when ``at`` is
    None), of several the latest opened.  Records whose hash no open shard
    holds get NULL.  Every record gives one row.
    """
    ship_package(records.sparkSession)
    tagged = records.withColumn("_hash", routing_hash_hex(key)).withColumn("_stream", stream)
    index = routing_index(shards, at is not None).withColumnsRenamed(
        {"stream_name": "_of", "shard_id": name, "low": "_low", "high": "_high", "since": "_since", "until": "_until"})
    found = (F.col("_stream") == F.col("_of")) & (F.col("_low") <= F.col("_hash")) & (F.col("_hash") < F.col("_high"))
    if at is not None:
        tagged = tagged.withColumn("_at", at)
        found &= (F.col("_since") <= F.col("_at")) & (F.col("_until").isNull() | (F.col("_at") < F.col("_until")))
    return tagged.join(broadcast_if_small(index, MAX_BROADCAST_SHARDS), found, "left").drop(
        "_of", "_stream", "_at", "_low", "_high", "_since", "_until")
