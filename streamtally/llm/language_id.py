"""Language identification by cross-parsing.

A suffix automaton holds every substring of a language's sample.  A text is
cut greedily into phrases, each the longest match in the sample from where the
last one ended; a text in the sample's language needs few.  The language with
the fewest phrases, each weighed by the bits that point at a place in its
sample, wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import map_batches
from streamtally.llm.words import LOWER, slices, text_bytes

UNDETERMINED = "und"
LANE = 256
SAMPLE_TEXTS = 64
SAMPLE_BYTES = 40_000

# What a byte counts as: itself for letters, a space for other ASCII bytes.
_KINDS = LOWER.copy()
_KINDS[:ord("a")] = ord(" ")
_KINDS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_KINDS[ord("z") + 1:0x80] = ord(" ")


def suffix_automaton(sample: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every run of ``sample``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            after = moves[at][symbol]
            if length[after] == length[at] + 1:
                link[new] = after
            else:
                copy = len(moves)
                moves.append(dict(moves[after]))
                length.append(length[at] + 1)
                link.append(link[after])
                link[after] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == after:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


class LanguageModel:
    """One suffix automaton per language, as a single transition table."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = {k: _KINDS[np.frombuffer("\0".join(samples[k]).encode(), np.uint8)[:SAMPLE_BYTES]] for k in self.languages}
        used = np.unique(np.concatenate([np.zeros(0, np.uint8), *texts.values()]))
        self.symbols = np.zeros(256, np.int32)  # 0: in no sample
        self.symbols[used] = np.arange(1, len(used) + 1)
        self.symbols = self.symbols[_KINDS]
        self.width = len(used) + 1
        self.bits = np.array([np.log2(max(2, len(texts[k]))) for k in self.languages])
        tables, self.roots, size = [], [], 1  # row 0 stands for "no match"
        for k in self.languages:
            moves = suffix_automaton(self.symbols[texts[k]])
            table = np.zeros((len(moves), self.width), np.int32)
            for state, following in enumerate(moves):
                for symbol, after in following.items():
                    table[state, symbol] = (after + size) * self.width
            tables.append(table)
            self.roots.append(size * self.width)
            size += len(moves)
        self.table = np.concatenate([np.zeros((1, self.width), np.int32), *tables]).ravel()

    def phrases(self, column: pa.Array) -> np.ndarray:
        """Phrases that each language needs for each text (a row per language).

        Texts are parsed in lanes of ``LANE`` bytes side by side, all to their end.
        """
        data, offsets = text_bytes(column)
        sizes = np.diff(offsets)
        per_text = -(-sizes // LANE)
        first = np.concatenate(([0], np.cumsum(per_text)))
        lanes = np.zeros((first[-1], LANE), np.int32)
        place = np.arange(len(data)) + np.repeat(first[:-1] * LANE - offsets[:-1], sizes)
        lanes.ravel()[place] = self.symbols[data]
        symbols = np.ascontiguousarray(lanes.T)
        roots = np.array(self.roots, np.int32)[:, None]
        state = np.repeat(roots, first[-1], axis=1)
        count = np.zeros(state.shape, np.int32)
        for row in symbols:
            after = self.table[state + row]
            ended = after == 0
            count += ended
            state = np.where(ended, self.table[roots + row], after)
            state = np.where(state == 0, roots, state)
        sums = np.concatenate((np.zeros((len(roots), 1), np.int64), np.cumsum(count, axis=1)), axis=1)
        padding = per_text * LANE - sizes
        return sums[:, first[1:]] - sums[:, first[:-1]] - padding

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its share of the languages' likelihoods."""
        bits = self.phrases(column) * self.bits[:, None]
        best = bits.argmin(axis=0)
        shares = np.exp2(np.maximum(bits.min(axis=0) - bits, -1000.0))
        return [self.languages[k] for k in best.tolist()], 1 / shares.sum(axis=0)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from rows with ``text`` and ``lang``; rows with a null in either are left out.

    Reads all rows for the number of different texts per language, then learns from
    about ``SAMPLE_TEXTS`` different texts of each, chosen by hash, and at
    most ``SAMPLE_BYTES`` bytes in all; each text gives its fair part.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    part = SAMPLE_BYTES // SAMPLE_TEXTS * 2
    # One row per language, so small enough to broadcast: most texts may be in one language.
    chosen = (rows.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("text"), F.col("texts")) < SAMPLE_TEXTS)
              .select("lang", F.substring("text", 1, part).alias("text")).distinct())
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", F.xxhash64("text"), "text").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.text)
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole ``text``: doc_id, lang_pred, score (0 to 1).

    ``und`` with a score of 0 stands for a text that is null or has no
    letter, and for every text if the model has learned no language.  Equal
    languages go to the first by name.  Only ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text"):
            known = part.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            names, scores = shared.value.predict(part.column("text")) if shared.value.languages else ([""] * len(known), 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x if k else UNDETERMINED for x, k in zip(names, known)], pa.string()),
                 pa.array(np.where(known, scores, 0.0) if shared.value.languages else np.zeros(len(known)))],
                ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", letters.alias("letters")), run,
                       "doc_id long, lang_pred string, score double")
