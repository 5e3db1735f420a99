"""Documents that hold benchmark items, also with other numbers, names or units in them.

Texts become templates: numbers, units after a number and names within a
sentence turn into typed placeholders.  Windows of template words that a
document shares with an item are lined up, and a line counts only if each of
the item's values was replaced by the same value throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.hash_filter import may_occur, shared_filter
from streamtally.llm.tables import map_batches, store
from streamtally.llm.words import ALPHANUMERIC, hash_spans, hash_words, lower, shingles, slices, text_bytes, word_spans

WINDOW_WORDS = 5
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))

# Words that are a unit when they follow a number.
UNITS = (
    "mm cm m km inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms lb lbs pound pounds "
    "oz ounce ounces ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years dollar dollars euro euros cent cents usd eur percent degrees km/h mph hz khz mhz "
    "ghz kb mb gb tb watt watts kw volt volts").split()
_UNIT_HASHES = np.unique(hash_words(pa.array(UNITS), ALPHANUMERIC)[0])
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?:\n\""]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True


def templates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words, the value behind each placeholder (else 0), and the words before each text."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, ALPHANUMERIC)
    words = hash_spans(lower(data), starts, ends)
    first = np.zeros(len(words), bool)
    first[bounds[:-1][bounds[:-1] < len(words)]] = True
    number = _DIGIT[data[starts]]
    unit = np.concatenate(([False], number[:-1]))[:len(words)] & ~first & np.isin(words, _UNIT_HASHES)
    sentences = np.concatenate(([0], np.cumsum(_SENTENCE_END[data])))
    before = np.concatenate(([0], ends[:-1]))[:len(words)]
    capital = _CAPITAL[data[starts]] & (ends - starts > 1) & ~_CAPITAL[data[np.minimum(starts + 1, len(data) - 1)]]
    name = capital & ~first & (sentences[starts] == sentences[before])
    slot = number | unit | name
    return np.select([number, unit, name], [NUMBER, UNIT, NAME], words), np.where(slot, words, 0), bounds


def _windows(batch: pa.RecordBatch, key: str, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """A row per window: its text's key, place, hash and the values in it; ``wanted`` is a filter of the hashes to keep."""
    for part in slices(batch, "text"):
        words, values, bounds = templates(part.column("text"))
        hashes, ends, first = shingles(words, bounds, WINDOW_WORDS)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
        if wanted is not None:
            kept = np.flatnonzero(may_occur(wanted, hashes))
            hashes, owner, first = hashes[kept], owner[kept], first[kept]
        within = first[:, None] + np.arange(WINDOW_WORDS)
        inside = within < bounds[owner + 1][:, None]
        held = np.where(inside, values[np.where(inside, within, 0)], 0) if len(first) else np.zeros((0, WINDOW_WORDS), np.uint64)
        full = held != 0
        yield pa.RecordBatch.from_arrays(
            [part.column(key).take(pa.array(owner)), pa.array((first - bounds[owner]).astype(np.int32)),
             pa.array(hashes.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(full.sum(axis=1)))).astype(np.int32)),
                                      pa.array(held[full].view(np.int64)))],
            [key, "place", "window", "values"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 50) -> DataFrame:
    """Documents with at least ``percent`` hundredths of a benchmark item's windows.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns doc_id, item_id, windows
    (shared with the item), item_windows, and reworded: false if one place
    holds all windows of the item with its own values.  An item of fewer than five words is found only in a
    document that has no other words.  Null and empty texts, and rows without
    an id, hold and match nothing; rows of one doc_id are one document.
    """
    items = store(map_batches(
        benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct(),
        lambda batch: _windows(batch, "item_id", None), "item_id long, place int, window long, values array<long>"), "items")
    wanted = shared_filter(items.select("window"))
    found = map_batches(
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text"),
        lambda batch: _windows(batch, "doc_id", wanted.value), "doc_id long, place int, window long, values array<long>")
    totals = items.groupBy("item_id").agg(F.countDistinct("place").alias("item_windows"))
    matches = found.join(items.select("item_id", "window", F.col("place").alias("item_place"), F.col("values").alias("item_values")), "window")
    # A copy of an item has all its windows at one distance from the item's own places.
    own = F.col("item_values") == F.col("values")
    lines = matches.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("distance")).agg(
        F.collect_set("item_place").alias("places"), F.collect_set(F.when(own, F.col("item_place"))).alias("unchanged"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_values", "values")))).alias("pairs"))
    originals = F.array_distinct(F.transform("pairs", lambda p: p["item_values"]))
    consistent = lines.where(F.size(originals) == F.size("pairs"))
    return (consistent.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("windows"),
        F.max(F.size("unchanged")).alias("unchanged"))
        .join(totals, "item_id").where(F.col("windows") * 100 >= F.col("item_windows") * percent)
        .select("doc_id", "item_id", "windows", F.col("item_windows").cast("int"),
                (F.col("unchanged") < F.col("item_windows")).alias("reworded")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 50) -> DataFrame:
    """The rows of ``docs`` in which :func:`benchmark_leaks` finds nothing."""
    return docs.join(benchmark_leaks(docs, benchmark, percent).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *(f"`{c}`" for c in docs.columns))
