"""Exact search, packing and URL lists."""

from __future__ import annotations

import itertools
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from streamtally.llm.length_buckets import best_boundaries, pack, with_word_counts
from streamtally.llm.url_lists import evaluate_captures

from .texts import ODD_TEXTS


def test_boundaries_are_the_best():
    lengths, counts = [1, 2, 3, 9, 10, 30, 31], [4, 1, 7, 2, 2, 5, 1]

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))

    for buckets in (1, 2, 3, 4, 7, 9):
        best = min(padded((*c, 31)) for k in range(buckets) for c in itertools.combinations(lengths[:-1], k))
        chosen = best_boundaries(lengths, counts, buckets)
        assert len(chosen) <= buckets and padded(chosen) == best


def test_every_document_is_packed_once(spark):
    docs = spark.createDataFrame([(k % 90, "w " * (k % 70)) for k in range(400)] + [(None, t) for t in ODD_TEXTS], "doc_id long, text string")
    docs = docs.withColumn("batch", F.lit("old"))
    rows = pack(with_word_counts(docs), "n_words", budget=100, buckets=5).collect()
    assert len(rows) == 400 + len(ODD_TEXTS)
    assert all(r.n_words == len((r.text or "").split()) <= r.padded_length for r in rows)
    places = {(r.padded_length, r.batch, r.slot) for r in rows}
    assert len(places) == len(rows)
    for length in {r.padded_length for r in rows}:
        own = sorted((b, s) for x, b, s in places if x == length)
        room = max(1, 100 // max(1, length))
        assert own == [divmod(k, room) for k in range(len(own))]
    assert pack(with_word_counts(docs.limit(0)), "n_words").count() == 0


@pytest.fixture
def entries(spark):
    day = lambda d: datetime(2026, 1, d)
    return spark.createDataFrame([
        ("spam", "WWW.Bad.example/", day(5), True), ("spam", "bad.example", day(10), False), ("spam", "bad.example", day(20), True),
        ("adult", "site.example/x", day(1), True), ("adult", "bad.example", day(8), True), ("adult", None, day(1), True),
        ("odd", "bad.example", None, True)], "list_name string, pattern string, dated timestamp, listed boolean")


@pytest.mark.parametrize("url, day, lists", [
    ("https://bad.example/a", 4, []), ("https://bad.example/a", 5, ["spam"]), ("http://m.bad.example", 9, ["adult", "spam"]),
    ("http://BAD.example:80/?q", 10, ["adult"]), ("http://bad.example", 25, ["adult", "spam"]), ("http://notbad.example", 25, []),
    ("http://site.example/x/y.html", 2, ["adult"]), ("http://site.example/xy", 2, []), ("no url", 2, []), (None, 2, []), ("", 2, []),
    ("http://bad.example/a|b", 5, ["spam"]), ("http://bad.example/a b?{c}", 5, ["spam"]), ("http://bad.example/100%", 5, ["spam"]),
    ("http://my_shop.bad.example/", 5, ["spam"]), ("http://b\u00fccher.bad.example/", 5, ["spam"]), ("http://site.example/x/{y}", 2, ["adult"]),
    ("http://me:pass@bad.example:80#x", 5, ["spam"]), ("http://else.example/?u=http://bad.example/", 5, []), ("http://bad.example@else.example/", 5, [])])
def test_lists_as_of_the_fetch(spark, entries, url, day, lists):
    captures = spark.createDataFrame([(1, url, datetime(2026, 1, day), "p")] * 2, "page_id long, url string, fetched_at timestamp, pattern string")
    rows = evaluate_captures(captures, entries).collect()
    assert [(r.page_id, r.url, r.pattern, r.lists, r.blocked) for r in rows] == [(1, url, "p", lists, bool(lists))] * 2


def test_fetch_times_may_be_missing(spark, entries):
    captures = spark.createDataFrame([("http://bad.example", None)], "url string, fetched_at timestamp")
    assert [r.blocked for r in evaluate_captures(captures, entries).collect()] == [False]
