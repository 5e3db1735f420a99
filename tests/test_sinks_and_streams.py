"""Sinks and the sharded keyed stream: idempotent writes, readiness, publish and read back."""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from landing import fresh_dir
from stream_service import FolderStream, shard_dicts
from streamtally.plans import records
from streamtally.sinks.callback import JsonLinesRecorder, callback_sink
from streamtally.sinks.console import format_row
from streamtally.sinks.keyed_stream import (StreamNotReady, publish_keyed, route_events, wait_until_active)
from streamtally.sinks.tables import merge_batch, read_merged
from streamtally.sources.keyed_stream import StreamServiceError, keyed_stream
from streamtally.streaming.channel import start_channel_writer
from streamtally.streaming.runner import stop_when_idle

SCHEMA = StructType([StructField("k", StringType()), StructField("n", LongType())])


def test_batch_keyed_table_replace_and_add(spark):
    path = fresh_dir()
    merge_batch(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), path, 0)
    merge_batch(spark.createDataFrame([("a", 5)], SCHEMA), path, 1)
    merge_batch(spark.createDataFrame([("a", 5)], SCHEMA), path, 1)  # the same batch again
    replaced = {r.k: r.n for r in read_merged(spark, path, SCHEMA, ["k"], how="replace").collect()}
    added = {r.k: r.n for r in read_merged(spark, path, SCHEMA, ["k"], how="add", value_cols=["n"]).collect()}
    assert replaced == {"a": 5, "b": 2}
    assert added == {"a": 6, "b": 2}


def test_callback_sees_every_row_once_per_batch(spark):
    folder = fresh_dir()
    df = spark.range(0, 500).repartition(4)
    callback_sink(df, JsonLinesRecorder(folder), batch_id=3)
    callback_sink(df, JsonLinesRecorder(folder), batch_id=3)  # a retried batch rewrites its files
    seen = []
    for f in glob.glob(os.path.join(folder, "batch_id=3", "*.jsonl")):
        seen += [json.loads(line)["id"] for line in open(f, encoding="utf-8")]
    assert sorted(seen) == list(range(500))


def test_console_lines_keep_values_whole():
    from pyspark.sql import Row
    long = "x" * 5000
    assert json.loads(format_row(Row(a=long, b=None))) == {"a": long, "b": None}


def test_console_prints_several_whole_lines_with_each_write(monkeypatch):
    from datetime import date, datetime
    from decimal import Decimal
    from pyspark.sql import Row
    from streamtally.sinks import console

    class Output(list):
        write = list.append

        def flush(self):
            pass

    rows = [Row(id=i, text="é" * (3000 if i == 50 else 40), none=None, at=datetime(2026, 3, 3, 6, 29, 48, 5), day=date(2026, 3, 3),
                price=Decimal("1.50"), raw=bytearray(b"\x00\xff"), parts=[1, 2]) for i in range(100)]
    monkeypatch.setattr(console.sys, "stdout", out := Output())
    console._print_partition(iter(rows))
    console._print_partition(iter([]))
    assert "".join(out).splitlines() == [
        f'{{"id": {r.id}, "text": "{r.text}", "none": null, "at": "2026-03-03T06:29:48.000005", "day": "2026-03-03", '
        '"price": "1.50", "raw": "00ff", "parts": [1, 2]}' for r in rows]
    assert len(out) < 20
    assert all(text.endswith("\n") and (len(text.encode()) <= 4096 or text.count("\n") == 1) for text in out if text)


PRINT_ROWS = """
from streamtally.session import build_session
from streamtally.sinks.console import console_sink
spark = build_session("local[2]")
console_sink(spark.range(40).selectExpr("id", "repeat('x', 300) AS text").repartition(4))
spark.stop()
"""


def test_console_prints_every_row_in_full():
    done = subprocess.run([sys.executable, "-c", PRINT_ROWS], cwd=Path(__file__).parent.parent, capture_output=True, text=True, timeout=120)
    printed = [json.loads(line) for line in (done.stdout + done.stderr).splitlines() if line.startswith('{"id"')]
    assert sorted(row["id"] for row in printed) == list(range(40))
    assert {row["text"] for row in printed} == {"x" * 300}


class ScriptedClient:
    """A stand-in service whose status answers follow a script (made up for the test)."""

    def __init__(self, answers):
        self.answers = list(answers)

    def status(self, stream):
        a = self.answers.pop(0) if len(self.answers) > 1 else self.answers[0]
        if isinstance(a, Exception):
            raise a
        return a


def test_readiness_waits_fails_and_times_out():
    def no_sleep(_seconds):
        return None
    assert wait_until_active(ScriptedClient(["ACTIVE"]), "s", sleep=no_sleep) == 1
    assert wait_until_active(ScriptedClient(["CREATING", "UPDATING", "ACTIVE"]), "s", sleep=no_sleep) == 3
    with pytest.raises(StreamNotReady, match="being deleted"):
        wait_until_active(ScriptedClient(["DELETING"]), "s", sleep=no_sleep)
    with pytest.raises(StreamNotReady, match="not ACTIVE"):
        wait_until_active(ScriptedClient(["CREATING"]), "s", timeout_s=0.0, sleep=no_sleep)
    with pytest.raises(StreamServiceError, match="could not be read") as e:
        wait_until_active(ScriptedClient([ConnectionError("refused")]), "s", sleep=no_sleep)
    assert isinstance(e.value.__cause__, ConnectionError)


def _shard_map(spark):
    # Two original shards; shard 0 was split into 2 and 3 (made up for the test).
    half = str(2 ** 127)
    rows = [("t", "shardId-0", None, None, "0", str(2 ** 127 - 1), True),
            ("t", "shardId-1", None, None, half, str(2 ** 128 - 1), False),
            ("t", "shardId-2", "shardId-0", None, "0", str(2 ** 126 - 1), False),
            ("t", "shardId-3", "shardId-0", None, str(2 ** 126), str(2 ** 127 - 1), False)]
    df = spark.createDataFrame(rows, "stream_name string, shard_id string, parent_shard_id string, "
                                     "adjacent_parent_shard_id string, starting_hash_key string, "
                                     "ending_hash_key string, closed boolean")
    return (df.withColumn("opened_at", F.current_timestamp())
            .withColumn("closed_at", F.when(F.col("closed"), F.current_timestamp())).drop("closed"))


def test_publish_then_read_every_shard_children_after_parents(spark):
    root = fresh_dir()
    shards = _shard_map(spark)
    client = FolderStream(root)
    client.create_stream("t", shard_dicts(shards))
    # Records in the closed parent were published before the split (made-up history).
    client.put_records("t", "shardId-0", [{"partition_key": "old", "data": "{}"}], 0, 0, 0)
    events = spark.range(0, 2000).select(F.col("id").cast("string").alias("k"))
    routed = route_events(events, F.col("k"), F.to_json(F.struct("k")), "t", shards)
    assert routed.where("shard_id IS NULL OR shard_id = 'shardId-0'").count() == 0
    publish_keyed(routed.repartition(3), lambda: FolderStream(root), "t", batch_id=1, max_batch=100)
    publish_keyed(routed.repartition(3), lambda: FolderStream(root), "t", batch_id=1, max_batch=100)

    q = (keyed_stream(spark, lambda: FolderStream(root), "t")
         .writeStream.format("memory").queryName("keyed_read").start())
    q.processAllAvailable()
    q.stop()
    got = spark.table("keyed_read")
    assert got.count() == 2001
    assert got.select("shard_id", "sequence_number").distinct().count() == 2001
    by_shard = {r.shard_id: r.n for r in got.groupBy("shard_id").agg(F.count("*").alias("n")).collect()}
    assert by_shard["shardId-0"] == 1
    expected = {r.shard_id: r.n for r in routed.groupBy("shard_id").agg(F.count("*").alias("n")).collect()}
    assert {k: v for k, v in by_shard.items() if k != "shardId-0"} == expected


def test_events_with_a_key_are_found_with_one_more_split_of_the_line(spark):
    from streamtally.functions.tsv import parse_events
    from streamtally.sinks.keyed_stream import split_by_key
    # Lines made up for the test: two with a third field, one where it is empty, one without it, an empty and a missing one.
    lines = [(1, "a\tb\tc\td"), (2, "a\tb\t "), (3, "a\tb\t\td"), (4, "a\tb"), (5, ""), (6, None)]
    events = parse_events(spark.createDataFrame(lines, "n int, line string").repartition(2), keep=["n"])
    accepted, rejected = split_by_key(events, F.col("Target"))
    assert sorted((r.n, r.Target) for r in accepted.collect()) == [(1, "c"), (2, " ")]
    assert sorted(r.n for r in rejected.collect()) == [3, 4, 5, 6]
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2


def test_counter_events_are_built_once_and_returned_as_published(spark):
    from streamtally.plans.keyed_publish import RANDOM_STREAM, publish_counter_events
    root = fresh_dir()
    shards = _shard_map(spark).withColumn("stream_name", F.lit(RANDOM_STREAM))
    FolderStream(root).create_stream(RANDOM_STREAM, shard_dicts(shards))
    # Ticks made up for the test: one comes twice, one has no run.
    ticks = spark.createDataFrame([(1, 0), (1, 1), (1, 1), (None, 0)], "run_id bigint, value bigint")
    returned = publish_counter_events(ticks, shards, lambda: FolderStream(root), batch_id=0)
    assert "lambda" not in returned._jdf.queryExecution().optimizedPlan().toString()
    rows = returned.collect()
    assert sorted((r.run_id or 0, r.partition_key) for r in rows) == [(0, "0"), (1, "0"), (1, "1"), (1, "1")]
    published = [r for s in FolderStream(root).shards(RANDOM_STREAM) for r in FolderStream(root).read(RANDOM_STREAM, s["shard_id"], None, None)]
    assert sorted(r["data"] for r in published) == sorted(r.value for r in rows)


def test_failing_publish_fails_the_job_with_its_cause(spark):
    class Broken(FolderStream):
        def put_records(self, *a, **k):
            raise TimeoutError("service timed out")

    root = fresh_dir()
    shards = _shard_map(spark)
    FolderStream(root).create_stream("t", shard_dicts(shards))
    routed = route_events(spark.range(0, 10).select(F.col("id").cast("string").alias("k")), F.col("k"),
                          F.lit("{}"), "t", shards)
    with pytest.raises(Exception, match="service timed out"):
        publish_keyed(routed, lambda: Broken(root), "t", batch_id=1)


def test_children_are_read_in_a_later_batch_than_their_parents(spark):
    root = fresh_dir()
    client = FolderStream(root)
    parent = {"shard_id": "shardId-0", "parent_shard_id": None, "adjacent_parent_shard_id": None, "closed": False}
    child = {"shard_id": "shardId-1", "parent_shard_id": "shardId-0", "adjacent_parent_shard_id": None,
             "closed": False}
    # A shard map and records made up for the test: the parent is split while being read.
    client.create_stream("t", [parent, child])
    client.put_records("t", "shardId-0", [{"partition_key": "p", "data": "{}"}] * 3, 0, 0, 0)
    out = fresh_dir()
    q = (keyed_stream(spark, lambda: FolderStream(root), "t")
         .writeStream.foreachBatch(lambda b, bid: b.withColumn("batch", F.lit(bid)).write.mode("append")
                                   .parquet(out + "/rows"))
         .option("checkpointLocation", out + "/cp").start())
    try:
        q.processAllAvailable()
        client.put_records("t", "shardId-0", [{"partition_key": "p", "data": "{}"}] * 2, 1, 0, 0)
        client.create_stream("t", [dict(parent, closed=True), child])
        client.put_records("t", "shardId-1", [{"partition_key": "c", "data": "{}"}] * 4, 2, 0, 0)
        q.processAllAvailable()
        q.processAllAvailable()
    finally:
        q.stop()
    got = spark.read.parquet(out + "/rows").collect()
    parent_batches = {r.batch for r in got if r.shard_id == "shardId-0"}
    child_batches = {r.batch for r in got if r.shard_id == "shardId-1"}
    assert len([r for r in got if r.shard_id == "shardId-0"]) == 5
    assert len([r for r in got if r.shard_id == "shardId-1"]) == 4
    assert max(parent_batches) < min(child_batches)


def test_shard_reader_resumes_after_a_restart_without_repeats(spark):
    root = fresh_dir()
    client = FolderStream(root)
    # Shards and records made up for the test: a closed parent and its open child.
    client.create_stream("t", [
        {"shard_id": "shardId-0", "parent_shard_id": None, "adjacent_parent_shard_id": None, "closed": True},
        {"shard_id": "shardId-1", "parent_shard_id": "shardId-0", "adjacent_parent_shard_id": None, "closed": False}])
    client.put_records("t", "shardId-0", [{"partition_key": "p", "data": "{}"}] * 3, 0, 0, 0)
    client.put_records("t", "shardId-1", [{"partition_key": "c", "data": "{}"}] * 2, 1, 0, 0)
    out = fresh_dir()

    def run():
        q = (keyed_stream(spark, lambda: FolderStream(root), "t")
             .writeStream.format("parquet").option("path", out + "/rows").option("checkpointLocation", out + "/cp")
             .start())
        q.processAllAvailable()
        q.processAllAvailable()
        q.stop()

    run()
    client.put_records("t", "shardId-1", [{"partition_key": "c", "data": "{}"}] * 4, 2, 0, 0)
    run()
    got = spark.read.parquet(out + "/rows").collect()
    assert len(got) == 9
    assert len({(r.shard_id, r.sequence_number) for r in got}) == 9


def test_shard_minute_counts_count_every_published_record_once(spark):
    from streamtally.plans import streams
    root = fresh_dir()
    client = FolderStream(root)
    # Shards and records made up for the test.
    client.create_stream("t", [
        {"shard_id": "shardId-0", "parent_shard_id": None, "adjacent_parent_shard_id": None, "closed": True},
        {"shard_id": "shardId-1", "parent_shard_id": "shardId-0", "adjacent_parent_shard_id": None, "closed": False},
        {"shard_id": "shardId-2", "parent_shard_id": None, "adjacent_parent_shard_id": None, "closed": False}])
    for shard, n in [("shardId-0", 4), ("shardId-1", 3), ("shardId-2", 5)]:
        client.put_records("t", shard, [{"partition_key": "k", "data": "{}"}] * n, 0, 0, 0)
    work = fresh_dir()
    q = streams.start_shard_minute_counts(spark, lambda: FolderStream(root), "t", work, by_worker=True)
    try:
        q.processAllAvailable()
        q.processAllAvailable()
    finally:
        q.stop()
    got = streams.stored_counts(spark, work, streams.WORKER_MINUTE_SCHEMA).collect()
    per_shard: dict = {}
    for r in got:
        per_shard[r.shard_id] = per_shard.get(r.shard_id, 0) + r.n
    assert per_shard == {"shardId-0": 4, "shardId-1": 3, "shardId-2": 5}


def test_minute_counts_of_one_day_add_up_over_batches(spark, tiny_dir):
    path = fresh_dir() + "/counts"
    read = records.stream_records(spark, tiny_dir)
    parts = [records.acceptance_minute_counts(read.where(f"crc32(sequence_number) % 2 = {k}")) for k in (0, 1)]
    for batch_id, part in ((0, parts[0]), (1, parts[1]), (1, parts[1])):  # the second batch is written twice
        records.write_minute_counts(part, path, batch_id)
    stored = sorted(map(tuple, records.read_minute_count_table(spark, path).collect()))
    assert stored == sorted(map(tuple, records.acceptance_minute_counts(read).select("day", "minute_key", "n").collect()))
    assert all(isinstance(day, str) for day, _, _ in stored)


def test_two_publish_runs_while_a_consumer_restarts_lose_nothing(spark):
    root, out = fresh_dir(), fresh_dir()
    shards = _shard_map(spark)
    client = FolderStream(root)
    # Made-up history: the split shard already holds records when reading starts.
    client.create_stream("t", shard_dicts(shards))
    client.put_records("t", "shardId-0", [{"partition_key": "old", "data": "{}"}] * 7, 0, 0, 0)
    routed = route_events(spark.range(900).select(F.col("id").cast("string").alias("k")), F.col("k"), F.to_json(F.struct("k")), "t", shards)
    for batch_id, part in enumerate((routed.where("k % 2 = 0"), routed.where("k % 2 = 1")), 1):
        query = start_channel_writer(keyed_stream(spark, lambda: FolderStream(root), "t"), out + "/rows", out + "/cp", available_now=False)
        publish_keyed(part, lambda: FolderStream(root), "t", batch_id)
        stop_when_idle(query, idle_s=0.5, poll_s=0.1)
    got = spark.read.parquet(out + "/rows").collect()
    assert len(got) == len({(r.shard_id, r.sequence_number) for r in got}) == 907
    assert sorted(r.partition_key for r in got if r.partition_key != "old") == sorted(str(k) for k in range(900))


def test_retried_publish_task_leaves_no_stale_chunks():
    from streamtally.sinks.keyed_stream import _publisher
    root = fresh_dir()
    client = FolderStream(root)
    # A two-shard stream and rows made up for the test.
    client.create_stream("t", [{"shard_id": s, "parent_shard_id": None, "adjacent_parent_shard_id": None,
                                "closed": False} for s in ("shardId-0", "shardId-1")])
    rows = [{"shard_id": f"shardId-{i % 2}", "partition_key": str(i), "value": "{}"} for i in range(23)]
    publish = _publisher(lambda: FolderStream(root), "t", batch_id=4, max_batch=5)
    publish(iter(rows))
    publish(iter(sorted(rows, key=lambda r: r["shard_id"], reverse=True)))  # the retry sees another order
    stored = {s: len(list(client.read("t", s, None, None))) for s in ("shardId-0", "shardId-1")}
    assert stored == {"shardId-0": 12, "shardId-1": 11}
