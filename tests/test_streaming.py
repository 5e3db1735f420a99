"""Streaming jobs on small landing folders: results equal batch, across restarts and late rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa

from landing import fresh_dir, land_batches
from streamtally.operators.timed_groups import timed_group_count_sequential
from streamtally.plans import streams
from streamtally.sinks.tables import merge_batch, read_merged
from streamtally.streaming.runner import await_backlog
from streamtally.streaming.timed_groups import count_batch, read_timed_groups

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
KT = pa.schema([("key", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))])


def _rows(key, secs):
    return [{"key": key, "ts": T0 + timedelta(seconds=s)} for s in secs]


def _spark_schema(spark, folder):
    return spark.read.parquet(folder).schema


def test_streaming_timed_groups_over_micro_batches(spark):
    batches = [_rows("a", [10, 50]), _rows("a", [73, 74, 100]), _rows("a", [137, 138]), _rows("a", [300]),
               _rows("z", [1000])]
    folder = land_batches(batches, KT)
    work = fresh_dir()
    await_backlog(streams.streaming_timed_groups(spark, folder, _spark_schema(spark, folder), "key", "ts", work))
    got = sorted((r.key, int((r.opened_at.replace(tzinfo=timezone.utc) - T0).total_seconds()), r.n)
                 for r in streams.stored_timed_groups(spark, work).collect())
    assert got == [("a", 10, 3), ("a", 74, 3), ("a", 138, 1), ("a", 300, 1), ("z", 1000, 1)]


def test_streaming_timed_groups_tolerate_disorder_and_restart(spark):
    # Rows of one key arrive out of time order and across a restart.
    batches = [_rows("a", [300, 10]), _rows("a", [137, 74]), _rows("a", [50, 73, 138, 100])]
    folder = fresh_dir()
    land_batches(batches[:2], KT, folder)
    work = fresh_dir()
    schema = _spark_schema(spark, folder)
    await_backlog(streams.streaming_timed_groups(spark, folder, schema, "key", "ts", work))
    land_batches([batches[2]], KT, folder, first=9)
    await_backlog(streams.streaming_timed_groups(spark, folder, schema, "key", "ts", work))
    got = sorted((int((r.opened_at.replace(tzinfo=timezone.utc) - T0).total_seconds()), r.n)
                 for r in streams.stored_timed_groups(spark, work).collect())
    assert got == [(10, 3), (74, 3), (138, 1), (300, 1)]


def test_timed_counts_reach_every_sink_however_late_rows_come(spark):
    work, rng = fresh_dir(), random.Random(8)
    delivered: dict = {}

    def remember(counts, batch_id):
        delivered.update({(r.key, r.opened_at): r.n for r in counts.collect()})

    sinks = [remember, lambda counts, batch_id: merge_batch(counts, work + "/table", batch_id)]
    rows = [(rng.choice(["a", "b", None]), T0 + timedelta(seconds=rng.randrange(400), days=-3 * (k % 7 == 6))) for k in range(300)]
    rows.append(("a", None))
    # Rows of three days ago come in every batch; the second batch comes twice.
    for batch_id, part in ((0, rows[:100]), (1, rows[100:180]), (1, rows[100:180]), (2, rows[180:])):
        count_batch(spark.createDataFrame(part, "key string, ts timestamp"), batch_id, "ts", sinks, work + "/counts")
    expected = {}
    for key in ("a", "b", None):
        times = [int(t.timestamp()) for k, t in rows if k == key and t is not None]
        expected |= {(key, start): n for start, n in timed_group_count_sequential(times)}

    def found(groups):
        return {(k, int(t.timestamp())): n for (k, t), n in groups.items() if n}

    assert found(delivered) == expected
    assert found({(r.key, r.opened_at): r.n for r in read_timed_groups(spark, work + "/counts").collect()}) == expected
    table = read_merged(spark, work + "/table", spark.read.parquet(work + "/table").drop("batch_id").schema, ["key", "opened_at"])
    assert found({(r.key, r.opened_at): r.n for r in table.collect()}) == expected

def _minute_counts(spark, batches, delay):
    folder = land_batches(batches, KT)
    work = fresh_dir()
    got = streams.watermark_minute_counts(spark, folder, _spark_schema(spark, folder), "ts", delay, work)
    return sorted((int(r.minute_key[-2:]) * 60, r.n) for r in got.collect())


def test_watermark_drops_a_late_row(spark):
    batches = [_rows("a", [10, 63]), _rows("a", [30]), _rows("a", [70]), _rows("a", [80]), _rows("a", [20]),
               _rows("a", [200])]
    assert _minute_counts(spark, batches, "4 seconds") == [(0, 2), (60, 3), (180, 1)]


def test_watermark_keeps_a_row_late_by_one_batch(spark):
    batches = [_rows("a", [10, 63]), _rows("a", [30]), _rows("a", [70]), _rows("a", [20]), _rows("a", [80]),
               _rows("a", [200])]
    assert _minute_counts(spark, batches, "4 seconds") == [(0, 3), (60, 3), (180, 1)]


def test_counts_survive_a_restart_and_deliver_the_last_minute(spark):
    rows = [_rows("a", list(range(i * 50, i * 50 + 50, 7))) for i in range(6)]
    folder = fresh_dir()
    land_batches(rows[:3], KT, folder)
    work = fresh_dir()
    schema = _spark_schema(spark, folder)
    await_backlog(streams.stream_minute_counts(spark, folder, schema, "ts", work))
    land_batches(rows[3:], KT, folder, first=10)
    await_backlog(streams.stream_minute_counts(spark, folder, schema, "ts", work))
    got = {r.minute_key: r.n for r in streams.stored_counts(spark, work, streams.MINUTE_KEY_SCHEMA).collect()}
    expect: dict = {}
    for batch in rows:
        for r in batch:
            k = r["ts"].strftime("%Y%m%d%H%M")
            expect[k] = expect.get(k, 0) + 1
    assert got == expect


LINES = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string()),
                   ("file_modified_at", pa.timestamp("us", tz="UTC"))])


def _line_batches():
    # Event lines made up for the test: three files of five short lines each.
    out = []
    for f in range(3):
        out.append([{"file_name": f"f{f}.tsv", "line_no": i + 1, "line": f"2026030{f}\tA\tB{i}\n",
                     "file_modified_at": T0 + timedelta(minutes=f)} for i in range(5)])
    return out


def test_hand_over_delivers_every_event_once(spark):
    for consumer_first in (True, False):
        folder = land_batches(_line_batches(), LINES)
        work = fresh_dir()
        keep = [f for f in _spark_schema(spark, folder) if f.name in ("file_name", "line_no")]
        got = streams.hand_over(spark, folder, _spark_schema(spark, folder), f"{work}/channel", f"{work}/table",
                                f"{work}/cp", keep, consumer_first=consumer_first)
        rows = sorted((r.file_name, r.line_no, r.Target) for r in got.collect())
        assert rows == sorted((f"f{f}.tsv", i + 1, f"B{i}") for f in range(3) for i in range(5))


def test_end_to_end_minute_counts(spark):
    folder = land_batches(_line_batches(), LINES)
    got = streams.end_to_end_minute_counts(spark, folder, _spark_schema(spark, folder), fresh_dir())
    assert sorted((r.minute_key, r.n) for r in got.collect()) == [("202603020000", 5), ("202603020001", 5),
                                                                  ("202603020002", 5)]


def test_minute_groups_stream_keeps_each_minutes_first_time(spark):
    batches = [_rows("a", [70, 10]), _rows("a", [5, 130]), _rows("a", [61])]
    folder = land_batches(batches, KT)
    work = fresh_dir()
    schema = _spark_schema(spark, folder)
    await_backlog(streams.stream_minute_groups(spark, folder, schema, "ts", work))
    got = sorted((r.minute_key, int((r.opened_at.replace(tzinfo=timezone.utc) - T0).total_seconds()), r.n)
                 for r in streams.stored_minute_groups(spark, work, schema["ts"].dataType).collect())
    assert got == [("202603020000", 5, 2), ("202603020001", 61, 2), ("202603020002", 130, 1)]


def test_consumer_stops_itself_once_idle(spark):
    from streamtally.streaming.channel import landing_stream
    from streamtally.streaming.runner import stop_when_idle
    folder = land_batches([_rows("a", [1, 2, 3]), _rows("b", [4, 5])], KT)
    work = fresh_dir()
    q = (landing_stream(spark, folder, _spark_schema(spark, folder)).writeStream.format("parquet")
         .option("path", work + "/out").option("checkpointLocation", work + "/cp")
         .trigger(processingTime="200 milliseconds").start())
    consumed = stop_when_idle(q, idle_s=1.0, poll_s=0.2, timeout_s=120)
    assert consumed == 5
    assert not q.isActive
    assert spark.read.parquet(work + "/out").count() == 5


def test_backlog_wait_finishes_an_available_now_query(spark):
    from streamtally.streaming.channel import landing_stream
    folder = land_batches([_rows("a", [1]), _rows("a", [2])], KT)
    work = fresh_dir()
    q = (landing_stream(spark, folder, _spark_schema(spark, folder)).writeStream.format("parquet")
         .option("path", work + "/out").option("checkpointLocation", work + "/cp")
         .trigger(availableNow=True).start())
    assert await_backlog(q, timeout_s=120) is q
    assert not q.isActive and spark.read.parquet(work + "/out").count() == 2


def test_printing_an_empty_landing_folder_returns_no_rows(spark):
    from pyspark.sql import functions as F
    folder = fresh_dir()
    schema = spark.createDataFrame([], "key string, ts timestamp").schema
    got = streams.print_stream(spark, folder, schema, lambda df: df.select("key", F.lit(1).alias("one")), fresh_dir())
    assert got.count() == 0 and got.columns == ["key", "one"]


def test_a_landed_file_is_printed_on_several_cores(spark):
    from pyspark.sql import functions as F
    folder = land_batches([_rows("a", list(range(200)))], KT)
    got = streams.print_stream(spark, folder, _spark_schema(spark, folder),
                               lambda df: df.select("key", F.spark_partition_id().alias("part")), fresh_dir())
    assert got.count() == 200 and got.select("part").distinct().count() > 1
