"""Generated sources and the ready-made wirings of library parts."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from landing import fresh_dir
from stream_service import FolderStream, shard_dicts
from streamtally.operators.timed_groups import timed_group_count_sequential
from streamtally.plans import configurations as cfg
from streamtally.sources.counter import counter_stream, range_source
from streamtally.sources.tables import read_table
from streamtally.streaming.timed_groups import read_timed_groups


def test_finite_configuration_counts_every_id_once(spark):
    ids = range_source(spark).withColumn("t", F.timestamp_seconds(F.col("id") * 5))
    counts = cfg.finite(ids, "t").collect()
    assert sum(r.n for r in counts) == 100
    per_key: dict = {}
    for r in ids.select("id", "t").withColumn("key", F.pmod(F.conv(F.substring(
            F.md5(F.concat_ws(":", F.lit(42), F.col("id"))), 1, 8), 16, 10).cast("bigint"), F.lit(1001))).collect():
        per_key.setdefault(r.key, []).append(r.id * 5)
    expect = sorted((k, s, n) for k, ts in per_key.items() for s, n in timed_group_count_sequential(ts))
    got = sorted((r.key, int(r.opened_at.timestamp()), r.n) for r in counts)
    assert [(k, n) for k, _, n in got] == [(k, n) for k, _, n in expect]


def test_counter_stream_single_key_groups(spark):
    stream = counter_stream(spark, rows_per_batch=50)
    work = fresh_dir()
    q = cfg.keyed_timed_counts(stream, "single", "emitted_at", f"{work}/groups", f"{work}/cp")
    deadline = time.monotonic() + 120
    try:
        while len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 3 and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        q.stop()
    got = read_timed_groups(spark, f"{work}/groups").collect()
    assert got and all(r.key == "one-key" for r in got)
    assert sum(r.n for r in got) > 0


def test_counter_to_console_payloads(spark):
    rows = cfg.counter_to_console(range_source(spark, 3)).orderBy("id").collect()
    assert rows[0].data == "UNQJ2I6UME5OF706DYWSK5QA3AVWZ8RQ"


def test_file_to_keyed_stream_publishes_lines_with_a_target(spark, tiny_dir):
    client = FolderStream(fresh_dir())
    shards = read_table(spark, tiny_dir, "stream_shards")
    client.create_stream("news-events", shard_dicts(shards.where("stream_name = 'news-events'")))
    lines = read_table(spark, tiny_dir, "news_lines")
    routed, rejected = cfg.file_to_keyed_stream(lines, shards, lambda: client, "news-events", batch_id=3)
    assert routed.count() + rejected.count() == lines.count()
    stored = sum(len(list(client.read("news-events", s["shard_id"], None, None))) for s in client.shards("news-events"))
    assert stored == routed.count()
