"""Ranked word search against a plain loop over all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamtally.llm import lexical_search
from streamtally.llm.lexical_search import build_index, search

from .texts import ODD_TEXTS


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    total, length = len(counts), sum(c.total() for _, c in counts)
    uses = Counter(t for _, c in counts for t in c)
    asked: dict = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in asked.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * uses[t] + 1))) *
                                (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t]), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(6000)] + ["É1", "Été", "don't", "A-b"]
    texts = [" ".join(rng.choices(words, k=int(rng.paretovariate(0.6)) % 400)) for _ in range(400)]
    return list(enumerate(texts + texts[:30] + ODD_TEXTS)) + [(None, "w1 w2"), (7, texts[7])]


@pytest.mark.parametrize("block_bytes, terms_at_once", [(4 << 20, 1_000_000), (3000, 40)])
def test_equals_a_loop_over_all_documents(spark, docs, monkeypatch, block_bytes, terms_at_once):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    items = [(k, docs[7 * k][1]) for k in range(30)] + [(3, "W1 w2 été"), (50, "nowhere"), (51, None), (52, ""), (None, "w1"), (53, "x w1 W1")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    found = search(build_index(table), spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, score int"), 5)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 5)


def test_files_of_the_index_hold_few_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 3000)
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    sizes = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 1 and max(sizes) <= lexical_search.BLOCKS_PER_FILE


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert search(build_index(none), some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert search(build_index(some), none.withColumnRenamed("doc_id", "item_id")).count() == 0
