"""Removal of paragraphs that repeat, exactly or nearly, across or within documents.

MinHash bands, tuned for high recall, bring together paragraphs that may be
alike; their exact Jaccard similarity decides, and each component of alike
paragraphs keeps its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.blocks import common_keys, links_in_blocks, set_id
from streamtally.llm.components import connected_components
from streamtally.llm.hash_filter import with_likely_partner
from streamtally.llm.minhash import band_keys, band_shape
from streamtally.llm.tables import map_batches, passing_tables, store
from streamtally.llm.words import hash_words, shingles, slices

RECALL = 0.9999
MOST_HASHES = 48


def repeated_paragraphs(docs: DataFrame, n: int = 5, percent: int = 80, min_words: int = 40) -> DataFrame:
    """Every paragraph that has a like, and whether it is a repetition.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Paragraphs are the lines of a text.  Those of fewer than ``min_words``
    words (headings, notices, greetings) may repeat.  Two are alike from a
    Jaccard similarity of ``percent`` hundredths of their ``n``-word shingles
    on.

    Returns doc_id, paragraph (from 0), n_words, cluster_id, repeated: false
    for the cluster's first occurrence by doc_id and paragraph, else true.
    Null and empty texts, and rows without a doc_id, have no paragraphs.  Of
    repeated rows, all occurrences of a paragraph count as the same one.
    """
    bands, rows = band_shape(percent / 100, RECALL, MOST_HASHES)
    with passing_tables(docs.sparkSession) as keep:
        found = keep(map_batches(
            docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text"),
            lambda batch: _sketch(batch, n, min_words, bands, rows),
            "doc_id long, paragraph int, n_words int, n_shingles long, set_id long, bands array<long>"), "paragraphs")
        keys = found.select("set_id", F.explode("bands").alias("key"))
        blocks = connected_components(keys.join(common_keys(keys), "key").select("set_id", "leader")).toDF("set_id", "block")
        sets = found.groupBy("set_id").agg(
            F.min(F.struct("doc_id", "paragraph", "n_shingles")).alias("first"), F.count("*").alias("uses"))
        members = keep(sets.join(blocks, "set_id").select("first.*", "set_id", "block", F.col("set_id").alias("item")), "members")
        texts = with_likely_partner(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", members.select("doc_id"))
        lines = (texts
                 .join(members.groupBy("doc_id").agg(F.collect_set("paragraph").alias("wanted")), "doc_id")
                 .select("doc_id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("paragraph"))
                 .select("doc_id", "paragraph", F.get("lines", "paragraph").alias("text")))
        alike = connected_components(links_in_blocks(members, lines, n, percent)).toDF("set_id", "component")
        clusters = (sets.join(alike, "set_id", "left").where("uses > 1 OR component IS NOT NULL")
                    .select("set_id", "first", F.coalesce("component", "set_id").alias("cluster_id")))
        kept = clusters.groupBy("cluster_id").agg(F.min("first").alias("kept"))
        return store(found.drop("bands").join(clusters.drop("first").join(kept, "cluster_id"), "set_id")
                .select("doc_id", "paragraph", "n_words", "cluster_id",
                        (F.struct("doc_id", "paragraph") != F.struct("kept.doc_id", "kept.paragraph")).alias("repeated")), "repetitions")


def without_repetitions(docs: DataFrame, n: int = 5, percent: int = 80, min_words: int = 40) -> DataFrame:
    """``docs`` with each repeated paragraph cut from ``text``, and ``n_chars``, if there, set to what is left.

    Every row stays, with all its columns, and texts without a repetition
    stay as they are.
    """
    cut = (repeated_paragraphs(docs, n, percent, min_words).where("repeated")
           .groupBy("doc_id").agg(F.collect_set("paragraph").alias("__cut")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("__cut", k)), "\n")
    left = docs.join(cut.withColumnRenamed("doc_id", "__doc"), F.col("doc_id") == F.col("__doc"), "left")
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(kept)
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("__cut").isNull(), F.col("n_chars")).otherwise(F.length(text))
    return left.withColumns(columns).select(*(f"`{c}`" for c in docs.columns))


def _sketch(batch: pa.RecordBatch, n: int, min_words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batch, "text"):
        lines = pc.split_pattern(part.column("text"), "\n")
        owner = pc.list_parent_indices(lines).to_numpy()
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        words, bounds = hash_words(lines.flatten())
        long = np.flatnonzero(np.diff(bounds) >= max(1, min_words))
        if not len(long):
            continue
        hashes, ends, _ = shingles(words, bounds, n)
        sizes, ids = [], []
        for k in long.tolist():
            found = np.unique(hashes[ends[k]:ends[k + 1]])
            sizes.append(len(found))
            ids.append(set_id(found))
        keys = band_keys(hashes, ends[:-1][np.diff(ends) > 0], bands, rows)[np.searchsorted(
            np.flatnonzero(np.diff(ends) > 0), long)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(owner[long])), pa.array(place[long], pa.int32()),
             pa.array(np.diff(bounds)[long], pa.int32()), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(long) + 1, dtype=np.int32) * bands),
                                      pa.array(keys.view(np.int64).ravel()))],
            ["doc_id", "paragraph", "n_words", "n_shingles", "set_id", "bands"])
