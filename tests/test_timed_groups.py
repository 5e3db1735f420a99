"""Timed groups against a sequential definition, including a single hot key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from streamtally.operators.timed_groups import timed_group_count, timed_group_count_sequential

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _frame(spark, rows):
    data = [(k, EPOCH + timedelta(microseconds=us)) for k, us in rows]
    return spark.createDataFrame(data, "key string, ts timestamp")


def _micros(ts: datetime) -> int:
    naive_epoch = EPOCH.replace(tzinfo=None)
    return int((ts - naive_epoch) / timedelta(microseconds=1))


def _order(row):
    return (row[0] is None, row[0] or "", row[1], row[2])


def _run(spark, rows, **kw):
    out = timed_group_count(_frame(spark, rows), "key", "ts", **kw).collect()
    return sorted(((r.key, _micros(r.opened_at), r.n) for r in out), key=_order)


def _expected(rows):
    by_key: dict = {}
    for k, us in rows:
        by_key.setdefault(k, []).append(us)
    out = []
    for k, times in by_key.items():
        out += [(k, s, n) for s, n in timed_group_count_sequential(times, 64_000_000)]
    return sorted(out, key=_order)


def test_example_from_definition(spark):
    secs = [10, 50, 73, 74, 100, 137, 138, 300]
    rows = [("a", s * 1_000_000) for s in secs]
    got = _run(spark, rows)
    assert [(s // 1_000_000, n) for _, s, n in got] == [(10, 3), (74, 3), (138, 1), (300, 1)]


def test_random_keys_and_segments_match_sequential(spark):
    rng = random.Random(7)
    rows = []
    # a dense hot key crossing many short segments, with ties and repeats
    t = 0
    for _ in range(3000):
        t += rng.choice([0, 0, 1000, 50_000, 400_000, 2_000_000])
        rows.append(("hot", t))
        if rng.random() < 0.05:
            rows.append(("hot", t))
    # sparse keys with long gaps and a NULL key
    for k in ["x", "y", None]:
        for _ in range(40):
            rows.append((k, rng.randrange(0, 3_000_000_000)))
    rng.shuffle(rows)
    assert _run(spark, rows, segment_seconds=64) == _expected(rows)
    assert _run(spark, rows, segment_seconds=150) == _expected(rows)


def test_periodic_key_whose_chains_never_meet(spark):
    rows = [("p", i * 1_000_000) for i in range(0, 2000)]
    assert _run(spark, rows, segment_seconds=100) == _expected(rows)


def test_weighted_rows_count_as_that_many_events(spark):
    rows = [("k", EPOCH + timedelta(seconds=s), w) for s, w in [(10, 2), (50, 1), (73, 5), (74, 1), (300, 3)]]
    df = spark.createDataFrame(rows, "key string, ts timestamp, w long")
    got = sorted((_micros(r.opened_at) // 1_000_000, r.n)
                 for r in timed_group_count(df, "key", "ts", weight="w").collect())
    assert got == [(10, 8), (74, 1), (300, 3)]
