"""Passages that repeat word for word, wherever lines break and whatever surrounds them.

The words themselves choose where to look: a place whose next three words hash
lower than those of its neighbours is an anchor, and a passage has the same
anchors in every text.  Windows of words that begin, end or lie at an anchor
are compared by hash, and windows that overlap make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtally.llm.hash_filter import split_by_likely_partner, with_likely_partner
from streamtally.llm.tables import map_batches, passing_tables, store
from streamtally.llm.words import NOT_SPACE, hash_words, shingles, slices, text_bytes, word_spans


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every passage of over ``min_words`` words that occurs several times, and whether it is a repetition.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are what stands between ASCII white space, with A-Z lower-cased.
    Passages from 7/10 of that length on may be found too.

    Returns doc_id, first_word (from 0), n_words, cluster_id (equal where the
    same passage starts), repeated: false where its words occur first by doc_id
    and place, else true.  A few words at either end may be left out.  Null and
    empty texts, and rows without a doc_id, have no passages.  Repeated rows
    count as one.
    """
    length = min_words * 7 // 10
    place = F.struct("doc_id", "first_word")
    with passing_tables(docs.sparkSession) as keep:
        rows = keep(map_batches(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text"),
                                lambda batch: _windows(batch, length, max(1, (min_words - length) // 2 - 1)),
                                "key long, doc_id long, first_word int"), "windows")
        common = keep(rows.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
                      .select("key", "first"), "common-windows")
        found = with_likely_partner(rows, "key", common.select("key")).join(common, "key").select(
            "key", "doc_id", "first_word", (place != F.col("first")).alias("repeated")).distinct()
        one_text = Window.partitionBy("doc_id", "repeated").orderBy("first_word")
        begins = F.coalesce(F.col("first_word") > F.lag("first_word").over(one_text) + length, F.lit(True))
        return store(found.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(one_text))
                     .groupBy("doc_id", "repeated", "passage")
                     .agg(F.min("first_word").alias("first_word"),
                          (F.max("first_word") - F.min("first_word") + length).alias("n_words"),
                          F.min_by("key", "first_word").alias("cluster_id"))
                     .select("doc_id", "first_word", "n_words", "cluster_id", "repeated"), "passages")


def without_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with the repetitions of passages cut from ``text``, and ``n_chars``, if there, set to what is left.

    Every row stays, with all its columns, and texts without a repetition
    stay as they are.
    """
    cuts = store(repeated_passages(docs, min_words).where("repeated").groupBy(F.col("doc_id").alias("__doc")).agg(
        F.collect_list(F.array("first_word", F.col("first_word") + F.col("n_words"))).alias("__cut")), "cuts")
    unsure, untouched = split_by_likely_partner(docs, "doc_id", cuts.select("__doc"))
    # The shuffle ends the filter's tasks: after a broadcast, each task would need a second Python worker for the cuts.
    joined = unsure.join(cuts.hint("merge"), F.col("doc_id") == F.col("__doc"), "left").drop("__doc")
    left = map_batches(joined, _without_words, StructType(joined.schema.fields))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("__cut").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return untouched.unionByName(left.select(*(F.col(f"`{f.name}`").cast(f.dataType) for f in docs.schema)))


def _windows(batch: pa.RecordBatch, length: int, radius: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batch, "text"):
        words, bounds = hash_words(part.column("text"))
        text, anchors = _anchors(words, bounds, radius)
        text, starts = np.tile(text, 3), np.concatenate((anchors, anchors - length, anchors - length // 2))
        inside = (starts >= bounds[text]) & (starts + length <= bounds[text + 1])
        starts, at = np.unique(starts[inside], return_index=True)
        if len(starts):
            text = text[inside][at]
            hashes, _, first = shingles(words, bounds, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[np.searchsorted(first, starts)].view(np.int64)), part.column("doc_id").take(pa.array(text)),
                 pa.array((starts - bounds[text]).astype(np.int32))], ["key", "doc_id", "first_word"])


def _anchors(words: np.ndarray, bounds: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and word number of each place whose next three words hash lowest among ``radius`` places to either side."""
    grams, ends, first = shingles(words, bounds, 3)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    lowest = np.ones(len(grams), bool)
    for k in range(1, radius + 1):
        apart = text[k:] != text[:-k]
        lowest[k:] &= apart | (grams[k:] < grams[:-k])
        lowest[:-k] &= apart | (grams[:-k] <= grams[k:])
    return text[lowest], first[lowest]


def _without_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Texts without the words that ``__cut`` gives as pairs of a first word and the one after the last."""
    for part in slices(batch, "text"):
        data, offsets = text_bytes(part.column("text"))
        starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
        texts = part.column("text").to_pylist()
        for k, cuts in enumerate(part.column("__cut").to_pylist()):
            if cuts is None or texts[k] is None:
                continue
            kept = np.ones(offsets[k + 1] - offsets[k], bool)
            for first, after in cuts:
                after = min(after, bounds[k + 1] - bounds[k])  # rows of one doc_id may have other texts
                if first < after:
                    end = starts[bounds[k] + after] if bounds[k] + after < bounds[k + 1] else ends[bounds[k] + after - 1]
                    kept[starts[bounds[k] + first] - offsets[k]:end - offsets[k]] = False
            texts[k] = data[offsets[k]:offsets[k + 1]][kept].tobytes().decode()
        yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, part.schema.field("text").type))
