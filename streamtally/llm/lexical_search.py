"""Ranked search for words over a length-stratified index.

A document's length enters its score only through a whole number, its
normaliser.  A block of the index sorts its documents by that number, so
documents of one normaliser, a stratum, lie side by side, and sorts each
term's postings by stratum and, within it, by falling frequency.  So

* a term's impact is computed once per stratum and frequency, and
* the first posting of a term in a stratum bounds what the term can add there.

A search visits a block's strata from the highest bound down and stops when
no bound reaches the score of the last document that it would return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.tables import map_batches, store
from streamtally.llm.words import ALPHANUMERIC, hash_words, slices
from streamtally.session import ship_package

BLOCK_BYTES = 4 << 20
BLOCKS_PER_FILE = 4
TERMS_AT_ONCE = 1_000_000

# A stratum's normaliser: SHORTEST for a text without length, 100 for one of average length.
SHORTEST, AVERAGE = 10, 90

INDEX = ("doc_ids array<long>, normalisers array<long>, stratum_ends array<int>, "
         "terms array<long>, term_ends array<int>, places array<int>, frequencies array<int>")


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all ``docs``, stored in the session's shared folder; a row is a block.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z lower-cased.  Texts are indexed whole.  Rows
    without a doc_id, a text or a term are not in the index.  Each row is a
    document of its own, also where a doc_id repeats.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text"):
            lengths = np.diff(hash_words(part.column("text"), ALPHANUMERIC)[1])
            yield pa.RecordBatch.from_pydict({"docs": [np.count_nonzero(lengths)], "terms": [lengths.sum()]})

    sizes = map_batches(texts.select("text"), measure, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    total_docs, total_terms = (int(x or 0) for x in sizes)

    def invert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text", BLOCK_BYTES):
            yield from _block(part.column("doc_id").to_numpy(), *hash_words(part.column("text"), ALPHANUMERIC),
                              total_docs, total_terms)

    return store(map_batches(texts, invert, INDEX), "lexical-index", BLOCKS_PER_FILE)


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``index`` that score highest for each of ``items``, or all that score above 0.

    ``items`` has ``item_id`` (long) and ``text``; other columns are ignored.
    An item's terms count once each; rows of one item_id are one item, and
    rows without an item_id or a text ask for nothing.  Equal scores rank by
    the smaller doc_id.  Returns item_id, rank (from 1), doc_id, score.

    Items are sent to the executors in pages of about ``TERMS_AT_ONCE`` terms,
    one pass over the index each.
    """
    def split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text"):
            words, bounds = hash_words(part.column("text"), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))),
                 pa.array(words.view(np.int64))], ["item_id", "term"])

    asked = store(map_batches(items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text"),
                              split, "item_id long, term long").distinct(), "asked-terms")
    pages = max(1, -(-asked.count() // TERMS_AT_ONCE))
    total_docs = index.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    found = None
    for page in range(pages):
        terms = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(pages)) == page).toArrow()
        part = _search_page(index, terms.column("item_id").to_numpy(), terms.column("term").to_numpy(), total_docs, k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _block(ids: np.ndarray, words: np.ndarray, bounds: np.ndarray, total_docs: int, total_terms: int) -> Iterator[pa.RecordBatch]:
    """The inverted block of some documents, given the hashes of their words."""
    lengths = np.diff(bounds).astype(np.int64)
    some = np.flatnonzero(lengths)
    if not len(some):
        return
    normaliser = SHORTEST + AVERAGE * lengths * total_docs // total_terms
    order = some[np.lexsort((ids[some], normaliser[some]))]
    place = np.zeros(len(ids), np.int64)
    place[order] = np.arange(len(order))
    normalisers, firsts = np.unique(normaliser[order], return_index=True)
    stratum_ends = np.append(firsts[1:], len(order))

    terms, term = np.unique(words, return_inverse=True)
    postings, frequency = np.unique(term * len(order) + np.repeat(place, lengths), return_counts=True)
    term, places = np.divmod(postings, len(order))
    run = term * len(normalisers) + np.searchsorted(stratum_ends, places, "right")
    by_frequency = np.lexsort((-frequency, run))
    rows = {"doc_ids": ids[order], "normalisers": normalisers, "stratum_ends": stratum_ends.astype(np.int32),
            "terms": terms.view(np.int64), "term_ends": np.cumsum(np.bincount(term)).astype(np.int32),
            "places": places[by_frequency].astype(np.int32), "frequencies": frequency[by_frequency].astype(np.int32)}
    yield pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in rows.values()], list(rows))


def _search_page(index: DataFrame, item_ids: np.ndarray, terms: np.ndarray, total_docs: int, k: int) -> DataFrame:
    """The best documents of every task's blocks for the items of one page."""
    ship_package(index.sparkSession)
    context = index.sparkSession.sparkContext
    wanted, term = np.unique(terms, return_inverse=True)
    shared_terms = context.broadcast(wanted)

    def uses(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared_terms.value), np.int64)
        for row in range(batch.num_rows):
            own, ends = (batch.column(c)[row].values.to_numpy() for c in ("terms", "term_ends"))
            at, there = _positions(own, shared_terms.value)
            counts[there] += np.diff(ends, prepend=0)[at[there]]
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"term": some, "docs": counts[some]})

    weights = np.zeros(len(wanted), np.int64)
    for row in map_batches(index.select("terms", "term_ends"), uses, "term long, docs long").groupBy("term").agg(
            F.sum("docs").alias("docs")).collect():
        weights[row.term] = math.floor(1000 * math.log((2 * total_docs + 2) / (2 * row.docs + 1)))
    order = np.argsort(item_ids, kind="stable")
    items, firsts = np.unique(item_ids[order], return_index=True)
    shared = context.broadcast((wanted, weights, items, np.split(term[order], firsts[1:]) if len(items) else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights, items, terms_of = shared.value
        best = [_Best(k) for _ in items]
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block({c: batch.column(c)[row].values.to_numpy() for c in batch.schema.names}, wanted, weights)
                for own, found in zip(terms_of, best):
                    block.search(own, found)
        sizes = [len(found.ids) for found in best]
        if sum(sizes):
            yield pa.RecordBatch.from_pydict({
                "item_id": np.repeat(items, sizes), "doc_id": np.concatenate([found.ids for found in best]),
                "score": np.concatenate([found.scores for found in best])})

    return index.mapInArrow(run, "item_id long, doc_id long, score long")


def _positions(own: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted term stands among a block's ``own`` (sorted as unsigned), and which ones are there."""
    own, wanted = own.view(np.uint64), wanted.view(np.uint64)
    at = np.searchsorted(own, wanted).clip(max=len(own) - 1)
    return at, np.flatnonzero(own[at] == wanted)


class _Best:
    """The ``k`` highest scores so far, ties to the smaller doc_id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        some = np.flatnonzero(scores >= self.least)
        if not len(some):
            return
        ids, scores = np.concatenate((self.ids, ids[some])), np.concatenate((self.scores, scores[some]))
        chosen = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[chosen], scores[chosen]
        if len(chosen) == self.k:
            self.least = int(self.scores[-1])


class _Block:
    """The postings of the wanted terms in one block, with their weighted impacts."""

    def __init__(self, row: dict[str, np.ndarray], wanted: np.ndarray, weights: np.ndarray):
        self.doc_ids, self.stratum_ends = row["doc_ids"], row["stratum_ends"]
        at, there = _positions(row["terms"], wanted)
        ends = np.append(0, row["term_ends"])
        sizes = np.zeros(len(wanted), np.int64)
        sizes[there] = ends[at[there] + 1] - ends[at[there]]
        self.ends = np.append(0, np.cumsum(sizes))
        chosen = np.repeat(np.where(sizes, ends[at], 0) - self.ends[:-1], sizes) + np.arange(self.ends[-1])
        self.places, frequency = row["places"][chosen], row["frequencies"][chosen].astype(np.int64)
        self.strata = np.searchsorted(self.stratum_ends, self.places, "right")
        term = np.repeat(np.arange(len(wanted)), sizes)
        new_stratum = np.ones(len(chosen), bool)
        new_stratum[1:] = (term[1:] != term[:-1]) | (self.strata[1:] != self.strata[:-1])
        new = new_stratum.copy()
        new[1:] |= frequency[1:] != frequency[:-1]
        runs = np.flatnonzero(new)
        tf, normaliser = frequency[runs], row["normalisers"][self.strata[runs]]
        impacts = weights[term[runs]] * (1_000_000_000 * tf // (1000 * tf + 8 * normaliser))
        self.scores = np.repeat(impacts, np.diff(runs, append=len(chosen)))
        heads = np.flatnonzero(new_stratum)
        self.head_strata, self.head_scores = self.strata[heads], self.scores[heads]
        self.head_ends = np.searchsorted(heads, self.ends)

    def search(self, terms: np.ndarray, best: _Best) -> None:
        """Adds to ``best`` what the strata hold that can still get there."""
        bounds = np.zeros(len(self.stratum_ends), np.int64)
        for t in terms.tolist():
            heads = slice(self.head_ends[t], self.head_ends[t + 1])
            bounds[self.head_strata[heads]] += self.head_scores[heads]
        todo = np.flatnonzero(bounds >= best.least)
        todo = todo[np.argsort(-bounds[todo], kind="stable")]
        step = 4
        while len(todo):
            visited = np.zeros(len(bounds), bool)
            visited[todo[:step]] = True
            scores = np.zeros(len(self.doc_ids), np.int64)
            for t in terms.tolist():
                postings = slice(self.ends[t], self.ends[t + 1])
                inside = visited[self.strata[postings]]
                scores[self.places[postings][inside]] += self.scores[postings][inside]
            best.add(self.doc_ids, scores)
            todo = todo[step:]
            todo = todo[bounds[todo] >= best.least]
            step *= 4
