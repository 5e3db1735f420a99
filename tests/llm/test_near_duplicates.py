"""Near duplicates by odd sketches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import SparkContext

from streamtally.llm import near_duplicates as module
from streamtally.llm.hash_filter import FILTER_BITS, occurring, split_by_likely_partner
from streamtally.llm.near_duplicates import links_by_sketch, near_duplicates, odd_sketches

from .texts import ODD_TEXTS, changed, components, sentence, shingle_set


def alike(x, y, percent):
    return bool(x and y) and 100 * len(x & y) >= percent * len(x | y)


@pytest.mark.parametrize("percent, leaders", [(85, 2), (80, 1)])
def test_groups_equal_brute_force(spark, monkeypatch, percent, leaders):
    monkeypatch.setattr(module, "LEADERS", leaders)
    texts = list(ODD_TEXTS) + ["one two", "ONE two"]
    for k in range(8):
        base = sentence(100 + k, 20 + 40 * k)
        texts += [base, base.upper(), *(changed(base, j, share) for j, share in enumerate((0.005, 0.01, 0.02, 0.03, 0.03, 0.08)))]
    texts += [changed(sentence(1, 90), k, 0.012) for k in range(60)]
    sets = {3 * i: shingle_set(t, 5) for i, t in enumerate(texts)}
    label = components(list(sets), [(i, j) for i in sets for j in sets if i < j and alike(sets[i], sets[j], percent)])
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, 5, percent).collect()}
    assert found == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = sentence(5, 50)
    docs = spark.createDataFrame([(2, text), (2, text), (1, text), (None, text), (2, "else")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert found == [(1, 1, True), (2, 1, False), (2, 1, False), (2, 1, False), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sketches_count_the_samples_that_differ():
    rng = np.random.default_rng(4)
    samples = np.repeat(rng.integers(0, 2 ** 64, (64, 1), dtype=np.uint64), 3, axis=1)
    samples[:10, 1] = rng.integers(0, 2 ** 64, 10, dtype=np.uint64)
    sketches = odd_sketches(samples)
    differing = np.bitwise_count(sketches[0] ^ sketches).sum(axis=1)
    assert differing[0] == differing[2] == 0 and 10 <= differing[1] <= 20


def test_links_by_sketch_connect_what_brute_force_connects():
    rng = np.random.default_rng(7)
    base = [rng.integers(0, 2 ** 64, n, dtype=np.uint64) for n in (3, 20, 60, 200)]
    sets = []
    for k in range(160):
        own = base[k % 4].copy()
        own[rng.integers(0, len(own), rng.integers(0, len(own) // 6 + 1))] = rng.integers(0, 2 ** 64, dtype=np.uint64)
        sets.append(np.unique(own))
    edges = [(i, j) for i in range(160) for j in range(i) if alike(set(sets[i].tolist()), set(sets[j].tolist()), 85)]
    assert components(list(range(160)), links_by_sketch(sets, 85)) == components(list(range(160)), edges)


def test_filter_holds_every_value(spark):
    values = [0, 1, -1, 7, 32767, 32768, (1 << 24) + 5, -(1 << 40), 2 ** 63 - 1]
    found = occurring(spark.createDataFrame([(v,) for v in values], "value long"))
    assert sorted(np.flatnonzero(found).tolist()) == sorted({v % (1 << 24) for v in values})


def test_filter_ships_a_bit_for_each_remainder(spark, monkeypatch):
    sizes, ship = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sizes.append(value.nbytes) or ship(self, value))
    values = [0, 1, -1, 7, 32767, 32768, (1 << 24) + 5, -(1 << 40) + 9, 2 ** 63 - 1]
    docs = spark.createDataFrame([(v,) for v in [*values, None, 2, 8, 6, 10, 32766, 1 << 23]], "doc_id long")
    likely, others = split_by_likely_partner(docs, "doc_id", spark.createDataFrame([(v,) for v in values], "value long"))
    assert sorted(r.doc_id for r in likely.collect()) == sorted(values)
    assert sorted(str(r.doc_id) for r in others.collect()) == sorted(map(str, [None, 2, 8, 6, 10, 32766, 1 << 23]))
    assert sizes == [FILTER_BITS // 8]
