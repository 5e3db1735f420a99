"""Licence statements in documents.

Texts are covered by overlapping windows, several sizes at once, so that each
template lies whole in a window not much longer than itself.  MinHash bands of
one value each then retrieve the templates a window may hold: at the least
similarity such a window can have, a template is missed with a chance of about
``MISSED``.  The exact share of the template's shingles decides.

Related licences share most of their words.  Where two of them claim the same
words, the shingles that only one of them has tell which it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.license_templates import LICENSE_TEMPLATES
from streamtally.llm.minhash import MULTIPLIERS, SHIFTS
from streamtally.llm.tables import map_batches
from streamtally.llm.words import ALPHANUMERIC, hash_words, shingles, slices

SHINGLE_WORDS = 3
CONTAINED = 0.8
MISSED = 1e-4
FLAGS = 1 << 14


class TemplateIndex:
    """MinHash values of templates, grouped by the size of window that holds them."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in templates]
        hashes, bounds, _ = shingles(*hash_words(pa.array([text for _, text in templates]), ALPHANUMERIC), SHINGLE_WORDS)
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        # A template of more than 2 ** k and at most 2 ** (k + 1) shingles lies in a window of 3 * 2 ** k.
        self.levels: dict[int, list[int]] = {}
        for number, own in enumerate(self.sets):
            if len(own):
                self.levels.setdefault(max(0, math.ceil(math.log2(len(own))) - 1), []).append(number)
        # Least similarity: CONTAINED of half a window's shingle count plus one, in a full window.
        least = CONTAINED / (3 + 1 - CONTAINED)
        self.bands = math.ceil(math.log(MISSED) / math.log(1 - least))
        # For each band and size of window: the templates of each minimum, and flags of the minima's last bits.
        self.minima: list[dict[int, dict[int, list[int]]]] = []
        self.flags: list[dict[int, np.ndarray]] = []
        for k in range(self.bands):
            self.minima.append({level: {} for level in self.levels})
            self.flags.append({level: np.zeros(FLAGS, bool) for level in self.levels})
            for level, numbers in self.levels.items():
                for number in numbers:
                    least_value = int(((self.sets[number] + SHIFTS[k]) * MULTIPLIERS[k]).min())
                    self.minima[k][level].setdefault(least_value, []).append(number)
                    self.flags[k][level][least_value % FLAGS] = True

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """(template, first shingle, last shingle + 1) of windows that share a band with a template."""
        found = set()
        for k in range(self.bands):
            values = (hashes + SHIFTS[k]) * MULTIPLIERS[k]
            for level in range(max(self.levels, default=-1) + 1):
                if level:  # minima of runs of 2 ** level shingles
                    values = np.minimum(values[::2], np.append(values[1::2], values[-1:])[:len(values[::2])])
                if level in self.levels and len(values):
                    windows = np.minimum(np.minimum(values, np.append(values[1:], values[-1:])), np.append(values[2:], values[-2:])[:len(values)])
                    places = np.flatnonzero(self.flags[k][level][(windows % np.uint64(FLAGS)).astype(np.int64)])
                    for at, value in zip(places.tolist(), windows[places].tolist()):
                        found.update((number, at << level, min(at + 3 << level, len(hashes)))
                                     for number in self.minima[k][level].get(value, ()))
        return found


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = LICENSE_TEMPLATES) -> DataFrame:
    """Every licence statement in each whole ``text``.

    ``templates`` are (license, text) pairs; the catalogue goes to every
    task, so it should stay in the thousands.  Words are runs of letters and
    digits, in any case.  Returns doc_id, license, first_word and last_word
    (from 0), and contained: the share of the template's three-word shingles
    found there, at least 0.8.  Overlapping finds of one licence are one
    row.  Of several licences that claim the same words, one goes if most of
    what it doesn't share with another is missing.  Null and empty texts have
    no rows; repeated documents each have their own.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text"):
            words, word_bounds = hash_words(part.column("text"), ALPHANUMERIC)
            hashes, bounds, first = shingles(words, word_bounds, SHINGLE_WORDS)
            rows = _statements(index.value, hashes, bounds)
            if rows:
                text, names, starts, ends, shares = zip(*rows)
                begin = word_bounds[list(text)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array(names), pa.array((first[list(starts)] - begin).astype(np.int32)),
                     pa.array((first[list(ends)] - begin + SHINGLE_WORDS - 1).astype(np.int32)), pa.array(shares, pa.float64())],
                    ["doc_id", "license", "first_word", "last_word", "contained"])

    return map_batches(docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, license string, first_word int, last_word int, contained double")


class _Find(NamedTuple):
    text: int
    number: int  # of the template
    places: np.ndarray  # of its shingles
    hashes: np.ndarray
    share: float


def _statements(index: TemplateIndex, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, str, int, int, float]]:
    """(text, license, first and last matching shingle, share of the template) of the verified candidates."""
    found: dict[int, list[_Find]] = {}
    for number, start, end in index.candidates(hashes):
        wanted = index.sets[number]
        places = start + np.flatnonzero(np.isin(hashes[start:end], wanted))
        owners = np.searchsorted(bounds, places, "right") - 1  # a window may reach into the next text
        for owner in np.unique(owners).tolist():
            own = places[owners == owner]
            held = np.unique(hashes[own])
            if len(held) >= CONTAINED * len(wanted):
                found.setdefault(owner, []).append(_Find(owner, number, own, held, len(held) / len(wanted)))
    rows = []
    for finds in found.values():
        kept: list[_Find] = []
        for find in sorted(finds, key=lambda x: (-x.share, x.number, int(x.places[0]))):
            if not any(_yields(index, find, other) for other in kept):
                kept = [other for other in kept if not _yields(index, other, find)] + [find]
        rows += [(x.text, index.names[x.number], int(x.places[0]), int(x.places[-1]), x.share) for x in kept]
    merged: list[tuple[int, str, int, int, float]] = []
    for row in sorted(rows):
        last = merged[-1] if merged else None
        if last and last[:2] == row[:2] and row[2] <= last[3]:
            merged[-1] = (*last[:3], max(last[3], row[3]), max(last[4], row[4]))
        else:
            merged.append(row)
    return merged


def _yields(index: TemplateIndex, find: _Find, other: _Find) -> bool:
    """Whether the words that both claim belong to ``other``, a statement of another licence."""
    if index.names[find.number] == index.names[other.number] or not np.isin(find.places, other.places).any():
        return False

    def telling(x: _Find, y: _Find) -> float:
        only = np.setdiff1d(index.sets[x.number], index.sets[y.number])
        return float(np.isin(only, x.hashes).mean()) if len(only) else 0.0

    own = telling(find, other)
    return own < 0.5 and (own, find.share) < (telling(other, find), other.share)
