"""Cases at the edges of the jobs: clock changes, stray characters, late consumers, deep lineages."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from streamtally.functions.json_codec import is_object, parse_variant, string_member
from streamtally.functions.timekeys import day_key, hour_key, minute_key
from streamtally.operators.validation import line_problems, record_problems
from streamtally.plans.compose import map_events
from streamtally.plans.records import positioned_records
from streamtally.plans.shards import ancestor_paths
from streamtally.streaming.channel import landing_stream
from streamtally.streaming.runner import finish, stop_when_idle

from landing import fresh_dir


def test_keys_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc),), (datetime(2026, 3, 8, 10, 5, tzinfo=timezone.utc),)], "t timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(minute_key(df, "t"), hour_key(df, "t"), day_key(df, "t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [("202603080230", "2026030802", "20260308"), ("202603081005", "2026030810", "20260308")]


def test_json_payloads_must_be_one_value(spark):
    # Payloads made up for the test, some deliberately corrupt.
    whole = ['{"Target":"A"}', ' {"Target" : "A"} ', '{"Target":"A","x":[1,{"y":2}]}']
    broken = ['{"Target":"A"} trailing', '{"Target":"A"}{"Target":"B"}', '{"Target":"A"},"~end~"', '{"Target":"A"', "", "]", '{"Target":"A"}]']
    df = spark.createDataFrame([(t,) for t in whole + broken + [None]], "data string").withColumn("v", parse_variant(F.col("data")))
    rows = df.select("data", is_object(F.col("v")).alias("ok"), string_member(F.col("v"), "Target").alias("target")).collect()
    assert [(r.ok, r.target) for r in rows] == [(True, "A")] * 3 + [(False, None)] * 8


def test_final_line_ends_are_not_part_of_a_pattern(spark):
    good = ["20260302", "A", "B", "0101", "1", "2", "3", "-1.5", *("1", "2.0", "3.0") * 3]
    lines = ["\t".join(good) + "\r\n", *("\t".join([*good[:k], good[k] + "\r", *good[k + 1:]]) for k in (0, 3, 4, 6, 7))]
    checked = line_problems(spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, line string"))
    assert [r.reason for r in checked.orderBy("k").collect()] == [None, "date", "cameo", "number", "number", "number"]
    payload = '{"id": 1, "data": "%s"}'
    rows = spark.createDataFrame([(payload % ("A" * 32), "random-events"), (payload % ("A" * 32 + "\\n"), "random-events")], "data string, stream_name string")
    assert sorted(str(r.reason) for r in record_problems(rows).collect()) == ["None", "bad_payload"]


def test_a_python_builder_runs_once_per_element(spark):
    def pair(line: str) -> dict:
        return {"actors": "-".join(sorted(line.split("\t")[1:3])), "size": len(line)}

    lines = spark.createDataFrame([(1, "d\tB\tA"), (2, "x")], "n long, line string")
    schema = spark.createDataFrame([], "actors string, size long").schema
    assert [tuple(r) for r in map_events(lines, pair, schema, inputs=["line"], keep=["n"]).collect()] == [(1, "A-B", 5), (2, "", 1)]


def test_positions_of_long_sequence_numbers(spark):
    numbers = [str(10 ** 36 + 12345 * 10 ** 15 + 7 * k) for k in range(300)]
    rows = [("s", "a", n, "k", "{}", datetime(2026, 3, 2), datetime(2026, 3, 2)) for n in reversed(numbers)]
    df = spark.createDataFrame(rows, "stream_name string, shard_id string, sequence_number string, partition_key string, data string, arrived_at timestamp, read_at timestamp")
    assert {r.sequence_number: r.position for r in positioned_records(df).collect()} == {n: k + 1 for k, n in enumerate(numbers)}


def test_deep_lineage_and_cycles(spark):
    edges = spark.createDataFrame([("s", "c", "b"), ("s", "b", "a"), ("s", "a", "c")], "stream_name string, child string, parent string")
    with pytest.raises(RuntimeError, match="cycle"):
        ancestor_paths(edges)


@pytest.mark.parametrize("stop", [finish, lambda q: stop_when_idle(q, idle_s=0.1, poll_s=0.05)])
def test_a_consumer_that_starts_slowly_loses_nothing(spark, stop):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "key string, n long")
    folder, work = fresh_dir(), fresh_dir()
    df.write.mode("append").parquet(folder)
    query = (landing_stream(spark, folder, df.schema).writeStream.format("parquet").option("path", work + "/out")
             .option("checkpointLocation", work + "/cp").trigger(processingTime="100 milliseconds").start())
    stop(query)
    assert not query.isActive and spark.read.schema(df.schema).parquet(work + "/out").count() == 2
