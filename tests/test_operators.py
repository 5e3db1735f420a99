"""Ranking, top-k, sketches and shard lineage against brute-force answers."""

from __future__ import annotations

import os
import random
import re
from bisect import bisect_right
from collections import Counter
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from streamtally.operators.ranking import position_within, top_k_per_group
from streamtally.operators.routing import assign_shard
from streamtally.operators.sketches import heavy_hitters
from streamtally.plans import publish, records
from streamtally.plans.shards import lineage


def test_position_within_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(g, rng.randrange(10 ** 6)) for g in ["a", "b", "c"] for _ in range(rng.randrange(50, 400))]
    rows = list({(g, v) for g, v in rows})
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r.g, r.v): r.position for r in
           position_within(df, ["g"], [F.col("v")], bucket_key=F.col("v").cast("double"), buckets=8).collect()}
    for g in "abc":
        vals = sorted(v for h, v in rows if h == g)
        assert [got[(g, v)] for v in vals] == list(range(1, len(vals) + 1))


def test_no_join_gathers_a_group_in_one_task(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(300).select((F.col("id") % 2).alias("g"), F.col("id").alias("v"))
        ranked = position_within(df, ["g"], [F.col("v")], bucket_key=F.col("v"))
        plans = [x._jdf.queryExecution().executedPlan().toString() for x in (ranked, publish.unlogged_records(spark, small_dir))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"SortMergeJoin \[(g|stream_name)#\d+L?\]", "".join(plans))


def test_top_k_per_group_matches_full_sort(spark):
    rng = random.Random(5)
    rows = [(s, f"k{rng.randrange(300)}", rng.randrange(20)) for s in ["x", "y"] for _ in range(600)]
    df = spark.createDataFrame(rows, "s string, k string, n long").dropDuplicates(["s", "k"])
    got = top_k_per_group(df, ["s"], [F.col("n").desc(), F.col("k").asc()], 10, salt_col="k", spread=16)
    exp = {}
    for r in df.collect():
        exp.setdefault(r.s, []).append((-r.n, r.k))
    for s, items in exp.items():
        want = [k for _, k in sorted(items)[:10]]
        have = [r.k for r in sorted(got.where(F.col("s") == s).collect(), key=lambda r: r["rank"])]
        assert have == want


def test_heavy_hitters_meet_the_error_bounds(spark):
    rng = random.Random(9)
    keys = ["hot"] * 3000 + ["warm"] * 300 + ["mild"] * 150 + [f"c{i}" for i in range(20000)]
    keys += [f"r{rng.randrange(4000)}" for _ in range(6000)]
    df = spark.createDataFrame([("s", k) for k in keys], "g string, k string").repartition(5)
    got = {r.k: r.est_share for r in heavy_hitters(df, "g", "k").collect()}
    total = len(keys)
    true = Counter(keys)
    for k, c in true.items():
        share = c / total
        if share >= 0.01:
            assert k in got and abs(got[k] - share) <= 0.1 * share
        if share < 0.005:
            assert k not in got


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_approx_distinct_keys_within_five_percent(spark, small):
    est = {(r.stream_name, r.hour_key): r.est_keys for r in records.approx_distinct_keys_per_hour(spark, small).collect()}
    r = records.stream_records(spark, small)
    exact = r.groupBy("stream_name", F.date_format(F.convert_timezone(None, F.lit("UTC"), "arrived_at"), "yyyyMMddHH")
                      .alias("h")).agg(F.countDistinct("partition_key").alias("n")).collect()
    assert len(est) == len(exact)
    for row in exact:
        assert abs(est[(row.stream_name, row.h)] - row.n) <= 0.05 * row.n


def test_latency_quantiles_are_ranks_within_one_percent(spark, small):
    lat = publish.line_delivery_latency(spark, small).where("landed_at IS NOT NULL").toPandas()
    lat["day"] = lat["landed_at"].dt.strftime("%Y%m%d")
    got = publish.approx_delivery_latency_quantiles(spark, small).toPandas().set_index("day")
    for day, grp in lat.groupby("day"):
        vals = sorted(grp["latency_s"])
        n = len(vals)
        assert got.loc[day, "lines"] == n
        for q, col in [(0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")]:
            v = got.loc[day, col]
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_lineage_of_splits_and_merges(spark):
    # A shard map made up for the test: 1 splits into 3 and 4, then 4 and 2 merge into 5.
    rows = [("s", "1", None, None, None), ("s", "2", None, None, None), ("s", "3", "1", None, None),
            ("s", "4", "1", None, "closed"), ("s", "5", "4", "2", None), ("s", "6", "9", None, None)]
    df = spark.createDataFrame(rows, "stream_name string, shard_id string, parent_shard_id string, "
                                     "adjacent_parent_shard_id string, note string")
    df = df.withColumn("closed_at", F.when(F.col("note").isNotNull(), F.current_timestamp()))
    got = {r.shard_id: (r.depth, list(r.ancestors), r.is_open) for r in lineage(df).collect()}
    assert got["1"] == (0, [], True)
    assert got["3"] == (1, ["1"], True)
    assert got["4"] == (1, ["1"], False)
    assert got["5"] == (2, ["1", "2", "4"], True)
    assert got["6"] == (1, ["9"], True)


def test_records_go_to_the_shard_that_holds_their_hash(spark):
    keys = [f"key-{i}" for i in range(300)]
    hashes = {k: int(md5(k.encode()).hexdigest(), 16) for k in keys}
    inside = sorted(hashes.values())[::7]  # ranges end exactly at some keys' hashes, many within one hash prefix
    starts = [0, 5, 6, *(h + 1 for h in inside)]
    ends = [s - 1 for s in starts[1:]] + [(1 << 128) - 1]
    shards = spark.createDataFrame(
        [("s", f"shard-{i}", str(a), str(b), None, None) for i, (a, b) in enumerate(zip(starts, ends))],
        "stream_name string, shard_id string, starting_hash_key string, ending_hash_key string, "
        "opened_at timestamp, closed_at timestamp")
    records = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.shard_id for r in assign_shard(records, shards, F.lit("s"), F.col("key")).collect()}
    assert got == {k: f"shard-{bisect_right(starts, h) - 1}" for k, h in hashes.items()}


def test_of_overlapping_shards_the_latest_opened_takes_the_record(spark):
    # A made-up shard map: b overlaps a for some time, c (opened with b) overlaps both.
    top = 2 ** 128 - 1
    rows = [("s", "a", "0", str(top), 1, None), ("s", "b", str(2 ** 126), str(2 ** 127), 5, 9), ("s", "c", str(2 ** 127), str(top), 5, None),
            ("t", "d", "0", str(top), 1, 4)]
    shards = spark.createDataFrame(rows, "stream_name string, shard_id string, starting_hash_key string, ending_hash_key string, o int, c int").select(
        "*", F.timestamp_seconds("o").alias("opened_at"), F.timestamp_seconds("c").alias("closed_at"))
    records = spark.createDataFrame([(s, f"k{k}", t, k) for s in "st" for k in range(40) for t in (0, 1, 4, 5, 8, 9, 20)],
                                    "stream string, key string, t int, low int")

    def expected(r, now):
        number = int(md5(r.key.encode()).hexdigest(), 16)
        fits = [(o, shard) for s, shard, low, high, o, c in rows if s == r.stream and int(low) <= number <= int(high)
                and (c is None if now else o <= r.t and (c is None or r.t < c))]
        return max(fits)[1] if fits else None

    for at in (None, F.timestamp_seconds("t")):
        routed = assign_shard(records, shards, F.col("stream"), F.col("key"), at).collect()
        assert len(routed) == records.count()
        assert all(r.shard_id == expected(r, at is None) for r in routed)
