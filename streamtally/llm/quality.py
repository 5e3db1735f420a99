"""A quality classifier that learns from heuristics, and from labelled documents only which words are abusive.

Overlapping labellers vote on each document.  Some look for abusive words: a
short English list, and words of any language that texts labelled toxic share.
Expectation maximisation estimates from their agreements how accurate each one is, and so
how likely a document is acceptable.  These posterior labels train a linear
scorer over hashed words and text statistics, which then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import map_batches, passing_tables
from streamtally.llm.words import NOT_SPACE, hash_spans, hash_words, lower, mix, shingles, slices, text_bytes, word_spans

FEATURES = 1 << 16
SAMPLE_TEXTS = 12_000
ACCEPTED = 0.5
ABSTAIN, BAD, GOOD = -1, 0, 1

ABUSIVE_WORDS = (
    "asshole bastard bitch clown cretin cunt dimwit disgusting dumbass fool fucking idiot idiotic imbecile jerk loser moron "
    "moronic pathetic scum scumbag stupid trash vermin worthless").split()
_ABUSIVE = np.unique(hash_words(pa.array(ABUSIVE_WORDS))[0])
NO_WORDS = np.zeros(0, np.uint64)

# A learned word is in so many texts labelled toxic at least, and in at most this part as many others.
LEAST_TOXIC = 3
MOST_CLEAN = 0.1
LABELLED_TEXTS = 20_000
SLICE_BYTES = 1 << 20


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _flags("#$%&*+/<=>@\\^_`{|}~[]")
_LOUD = _flags("!?")
_CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = _flags("abcdefghijklmnopqrstuvwxyz")
_AT_END = _flags(".,;:!?\"')(")

# What the scorer sees besides words; nothing that follows from a text's length alone.
STATISTICS = ("word_bytes", "symbols", "symbol_words", "loud", "capitals", "distinct_runs", "abusive", "abusive_kinds", "learned_kinds")

# What each labeller looks at, and from which value on it votes good or bad; between them it abstains.
READABLE = (
    ("symbols", 0.01, 0.04), ("symbol_words", 0.05, 0.2), ("loud", 0.05, 0.3), ("capitals", 0.15, 0.5),
    ("distinct_runs", 0.85, 0.5), ("distinct", 0.35, 0.2), ("word_bytes", 10.0, 16.0))
CIVIL = (("abusive", 0.0005, 0.003), ("abusive_kinds", 1.5, 1.5), ("abusive_words", 1.5, 2.5),
         ("learned_kinds", 1.5, 1.5), ("learned_words", 1.5, 2.5))


def _trimmed_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words in lower case, without a mark at their end."""
    trimmed = ends - _AT_END[data[ends - 1]] if len(ends) else ends
    return hash_spans(lower(data), starts, np.maximum(trimmed, starts + 1))


def text_statistics(column: pa.Array, learned_words: np.ndarray = NO_WORDS) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Statistics of each whole text, the hashes of its words, and the words before each text."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
    words = _trimmed_words(data, starts, ends)
    counts = np.diff(bounds)
    some = np.maximum(counts, 1)

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags[data])))
        return (total[offsets[1:]] - total[offsets[:-1]]) / of

    def of_words(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marks)))
        return total[bounds[1:]] - total[bounds[:-1]]

    symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[data])))
    abusive = np.isin(words, _ABUSIVE)
    learned = np.zeros(len(words), bool)
    if len(learned_words):
        learned = learned_words[np.searchsorted(learned_words, words).clip(max=len(learned_words) - 1)] == words

    def kinds(marks: np.ndarray) -> np.ndarray:
        return np.array([len(np.unique(words[a:b][marks[a:b]])) if n else 0 for a, b, n in zip(
            bounds[:-1].tolist(), bounds[1:].tolist(), of_words(marks).tolist())], int)

    runs, run_bounds, _ = shingles(words, bounds, 3)
    sizes = of_words(ends - starts)
    letters = share(_CAPITALS, 1) + share(_SMALL, 1)
    numbers = {
        "words": counts, "word_bytes": sizes / some, "symbols": share(_SYMBOLS, np.maximum(sizes, 1)),
        "symbol_words": of_words(symbols[ends] > symbols[starts]) / some, "loud": share(_LOUD, some),
        "capitals": share(_CAPITALS, np.maximum(letters, 1)),
        "distinct": _distinct(words, bounds) / some * np.minimum(1, np.sqrt(some / 200)).clip(0.35) / 0.35,
        "distinct_runs": _distinct(runs, run_bounds) / np.maximum(np.diff(run_bounds), 1),
        "abusive": of_words(abusive) / some, "abusive_words": of_words(abusive),
        "abusive_kinds": kinds(abusive), "learned_words": of_words(learned), "learned_kinds": kinds(learned)}
    return numbers, words, bounds


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], int)


def votes(numbers: dict[str, np.ndarray], labellers: tuple) -> np.ndarray:
    """A column of GOOD, BAD or ABSTAIN per labeller."""
    columns = []
    for name, good, bad in labellers:
        value, sign = numbers[name], 1 if good <= bad else -1
        columns.append(np.select([sign * value <= sign * good, sign * value >= sign * bad], [GOOD, BAD], ABSTAIN))
    return np.stack(columns, axis=1).astype(np.int8)


class LabelModel:
    """How often each labeller votes good or bad on good and on bad documents, by expectation maximisation."""

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, rounds: int = 50):
        total = counts.sum()
        good = np.where((patterns == BAD).any(axis=1), 0.2, 0.98)  # most votes are right
        for _ in range(rounds):
            weights = np.stack((counts * (1 - good), counts * good))
            self.prior = np.log((weights.sum(axis=1) + 1) / (total + 2))
            # rates[document's class, vote + 1, labeller], smoothed by one vote of each kind
            self.rates = np.log(np.stack([
                (np.stack([w @ (patterns == vote) for vote in (ABSTAIN, BAD, GOOD)]) + 1) / (w.sum() + 3) for w in weights]))
            good = self.posterior(patterns)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The chance that documents with these votes are good."""
        labeller = np.arange(patterns.shape[1])
        bad, good = (p + r[patterns + 1, labeller].sum(axis=1) for p, r in zip(self.prior, self.rates))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def hashed_features(numbers: dict[str, np.ndarray], words: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The feature numbers of each text: its distinct words, then each statistic's step on a fine scale."""
    own = (mix(words) % np.uint64(FEATURES)).astype(np.int32)
    steps = np.stack([np.floor(np.log2(1e-4 + np.asarray(numbers[k], float)) * 2) for k in STATISTICS], axis=1)
    codes = mix((steps + 100).astype(np.uint64) * np.uint64(64) + np.arange(len(STATISTICS), dtype=np.uint64) + np.uint64(1 << 40))
    codes = (codes % np.uint64(FEATURES)).astype(np.int32)
    return [np.concatenate((np.unique(own[a:b]), c)) for a, b, c in zip(bounds[:-1].tolist(), bounds[1:].tolist(), codes)]


def _strengths(sizes: np.ndarray) -> np.ndarray:
    """A feature's part in its text's score: the words of a long text share the influence that few words have."""
    words = np.maximum(sizes - len(STATISTICS), 1)
    each = np.repeat(1 / np.sqrt(words), sizes)
    ends = np.cumsum(sizes)
    each[(ends[:, None] - 1 - np.arange(len(STATISTICS))).ravel()] = 1
    return each


def train_scorer(features: list[np.ndarray], labels: np.ndarray, rounds: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model (the last one is the constant), by AdaGrad over all examples."""
    ends = np.cumsum([0, *map(len, features)])
    flat, strength = np.concatenate(features), _strengths(np.diff(ends))
    weights, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    owner = np.repeat(np.arange(len(features)), np.diff(ends))
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[flat] * strength, ends[:-1]) + weights[-1], -500, 500))) - labels
        slope = np.append(np.bincount(flat, error[owner] * strength, FEATURES), error.sum()) / len(features) + decay * weights
        seen += slope ** 2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


def abusive_words(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sorted hashes of the words, of any language, that mark the texts labelled toxic.

    ``labels`` has doc_id and toxic (0 or 1) for some of ``docs``.  Learns from
    about ``LABELLED_TEXTS`` whole texts labelled toxic and as many others,
    chosen by hash, or from all if there are fewer.  Counts each word once a
    text; copies of a text are one.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("toxic") > 0).alias("toxic"))
    totals = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not totals.get(True):
        return NO_WORDS
    total = F.when(F.col("toxic"), totals[True]).otherwise(totals.get(False, 1))
    sample = marked.where(F.pmod(F.xxhash64("doc_id"), total) < LABELLED_TEXTS)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
            words = _trimmed_words(data, starts, ends)
            own = [np.unique(words[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            found, place = np.unique(np.concatenate(own), return_inverse=True)
            in_toxic = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False), [*map(len, own)])
            yield pa.RecordBatch.from_pydict({
                "word": found.view(np.int64), "toxic": np.bincount(place[in_toxic], minlength=len(found)),
                "clean": np.bincount(place[~in_toxic], minlength=len(found))})

    # How many texts of each kind a chosen one stands for.
    per_toxic, per_clean = (max(1, totals.get(kind, 0) / LABELLED_TEXTS) for kind in (True, False))
    with passing_tables(docs.sparkSession) as keep:
        # At most about twice LABELLED_TEXTS short rows, so the texts stay where they are read.
        chosen = keep(docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
                      .groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts")
        counted = map_batches(chosen, count, "word long, toxic long, clean long").groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        words = counted.where((F.col("toxic") >= LEAST_TOXIC) & (F.col("clean") * per_clean <= MOST_CLEAN * F.col("toxic") * per_toxic))
        return np.sort(words.select("word").toArrow().column("word").to_numpy().view(np.uint64))


def learn_quality(docs: DataFrame, learned_words: np.ndarray = NO_WORDS) -> np.ndarray:
    """The weights of a scorer for documents like those in ``docs``.

    ``learned_words`` come from :func:`abusive_words`; score with the same
    ones.  Votes are counted over all documents.  The scorer learns from about
    ``SAMPLE_TEXTS`` different texts, chosen by hash.
    """
    texts = docs.where("text IS NOT NULL").select("text")
    shared = docs.sparkSession.sparkContext.broadcast(learned_words)

    def vote(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text", SLICE_BYTES):
            numbers, _, _ = text_statistics(part.column("text"), shared.value)
            found = np.concatenate((votes(numbers, READABLE), votes(numbers, CIVIL)), axis=1)
            patterns, counts = np.unique(found, axis=0, return_counts=True)
            yield pa.RecordBatch.from_pydict({"votes": pa.array(patterns.tolist(), pa.list_(pa.int32())), "texts": counts})

    counted = map_batches(texts, vote, "votes array<int>, texts long").groupBy("votes").agg(F.sum("texts").alias("texts")).collect()
    if not counted:
        return np.zeros(FEATURES + 1)
    patterns, counts = np.array([r.votes for r in counted]), np.array([r.texts for r in counted], float)
    split = len(READABLE)
    readable, civil = LabelModel(patterns[:, :split], counts), LabelModel(patterns[:, split:], counts)

    def describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text", SLICE_BYTES):
            numbers, words, bounds = text_statistics(part.column("text"), shared.value)
            chance = readable.posterior(votes(numbers, READABLE)) * civil.posterior(votes(numbers, CIVIL))
            yield pa.RecordBatch.from_pydict({"label": chance, "features": pa.array(
                [f.tobytes() for f in hashed_features(numbers, words, bounds)], pa.binary())})

    total = max(1, texts.select(F.approx_count_distinct("text")).first()[0])  # copies must not thin out the sample
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(total)) < SAMPLE_TEXTS).distinct()
    sample = map_batches(chosen, describe, "label double, features binary").collect()
    return train_scorer([np.frombuffer(r.features, np.int32) for r in sample], np.array([r.label for r in sample]))


def _scores(texts: pa.Array, weights: np.ndarray, learned_words: np.ndarray) -> np.ndarray:
    numbers, words, bounds = text_statistics(texts, learned_words)
    features = hashed_features(numbers, words, bounds)
    sizes = np.array([*map(len, features)])
    own = weights[np.concatenate(features)] * _strengths(sizes)
    sums = np.add.reduceat(own, np.cumsum(sizes) - sizes) + weights[-1]
    return np.where(numbers["words"] > 0, 1 / (1 + np.exp(-np.clip(sums, -500, 500))), 0.0)


def score_quality(docs: DataFrame, weights: np.ndarray, learned_words: np.ndarray = NO_WORDS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``accepted`` (from ``ACCEPTED`` on) for every row of ``docs``.

    Texts that are null or have no word score 0.  Texts are judged whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast((weights, learned_words))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text", SLICE_BYTES):
            scores = _scores(part.column("text"), *shared.value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array(scores >= ACCEPTED)],
                                             ["doc_id", "score", "accepted"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double, accepted boolean")


def accepted_documents(docs: DataFrame, weights: np.ndarray, learned_words: np.ndarray = NO_WORDS) -> DataFrame:
    """The rows of ``docs``, with all columns, that :func:`score_quality` accepts."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, learned_words))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text", SLICE_BYTES):
            yield part.filter(pa.array(_scores(part.column("text"), *shared.value) >= ACCEPTED))

    return map_batches(docs, run, docs.schema)
