"""Properties over generated input: timed groups, JSON round trips, partition independence, plans."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions.json_codec import decode_event_columns, encode_json, parse_variant
from streamtally.functions.tsv import EVENT_FIELDS, parse_events
from streamtally.operators.keys import key_by_minute, key_by_random
from streamtally.operators.timed_groups import timed_group_count, timed_group_count_sequential

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

events_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 900_000_000)),
                           min_size=1, max_size=200)


@SLOW
@given(rows=events_strategy, segment=st.sampled_from([64, 65, 97, 300]))
def test_timed_groups_equal_the_sequential_definition(spark, rows, segment):
    df = spark.createDataFrame([(k, EPOCH + timedelta(microseconds=t)) for k, t in rows], "key string, ts timestamp")
    got = timed_group_count(df.repartition(3), "key", "ts", segment_seconds=segment).collect()
    naive = EPOCH.replace(tzinfo=None)
    have = sorted((r.key, int((r.opened_at - naive) / timedelta(microseconds=1)), r.n) for r in got)
    want = []
    for k in {k for k, _ in rows}:
        want += [(k, s, n) for s, n in timed_group_count_sequential([t for kk, t in rows if kk == k], 64_000_000)]
    assert have == sorted(want)
    assert sum(n for _, _, n in have) == len(rows)


text_strategy = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60)


@SLOW
@given(lines=st.lists(text_strategy, min_size=1, max_size=30))
def test_json_round_trip_of_any_line(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, line string")
    enc = parse_events(df, keep=["i"]).select("i", encode_json(EVENT_FIELDS).alias("data"))
    dec = enc.select("i", parse_variant(F.col("data")).alias("_v")).select("i", *decode_event_columns(F.col("_v")))
    for r in dec.collect():
        present = [r[n] for n in EVENT_FIELDS if r[n] is not None]
        joined = "\t".join(present)
        whole = "".join(c for c in lines[r.i] if c != "\n")
        assert whole == joined or len(present) == 17 and whole.startswith(joined + "\t")
        assert r.corrupt is False


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).withColumn("ts", F.timestamp_seconds(F.col("id") * 7))
    keyed = key_by_random(df, "id")
    a = sorted(tuple(r) for r in timed_group_count(keyed.repartition(1), "key", "ts").collect())
    b = sorted(tuple(r) for r in timed_group_count(keyed.repartition(13, "id"), "key", "ts").collect())
    assert a == b


def _python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [n for n in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas") if n in plan]


def test_built_in_builders_stay_in_the_jvm(spark):
    lines = spark.createDataFrame([("a\tb\tc\n",)], "line string")
    assert _python_nodes(parse_events(lines)) == []
    ts = spark.createDataFrame([(1, EPOCH)], "id long, ts timestamp")
    assert _python_nodes(key_by_minute(key_by_random(ts, "id"), "ts")) == []
