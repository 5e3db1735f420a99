"""Blocks of sets that may be alike, and the exact links within them.

A set is known by ``set_id``, a 64-bit hash of its shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.signature_tree import links
from streamtally.llm.words import hash_words, mix, shingles, slices

PAGE_SHINGLES = 2_000_000


def word_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted, distinct ``n``-word shingles of each text."""
    hashes, bounds, _ = shingles(*hash_words(texts), n)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.unique(hashes[start:end])


def set_id(found: np.ndarray) -> int:
    return int(mix(found).sum(dtype=np.uint64).astype(np.int64))


def common_keys(rows: DataFrame) -> DataFrame:
    """``key``, its number of rows and one of its sets, for keys that several sets share.

    ``rows`` has a ``key`` and a ``set_id``.  Aggregates before the shuffle,
    so a key of very many rows burdens no task.
    """
    return rows.groupBy("key").agg(
        F.count("*").alias("uses"), F.min("set_id").alias("leader"), F.max("set_id").alias("last"),
    ).where("leader < last").drop("last")


def links_in_blocks(members: DataFrame, texts: DataFrame, n: int, percent: int,
                    find: Callable[[list[np.ndarray], int], list[tuple[int, int]]] = links) -> DataFrame:
    """Pairs of items (x, y) that connect exactly what chains of alike texts connect.

    ``members`` has a row per set: ``block``, ``set_id``, ``n_shingles``,
    ``item`` (what a pair names) and the columns, shared with ``texts``, that
    find its ``text``.  ``find`` gives the links among some sets.  A block of more shingles than one task should hold is
    dealt into pages, and every two pages meet in a task of their own.
    """
    pages = members.groupBy("block").agg(F.ceil(F.sum("n_shingles") / PAGE_SHINGLES).cast("int").alias("pages"))
    page = F.pmod(F.xxhash64("set_id"), F.col("pages")).cast("int")
    dealt = (members.join(pages, "block").withColumn("page", page)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pages") - 1)))
             .withColumn("low", F.least("page", "other")).withColumn("high", F.greatest("page", "other")))
    keys = [c for c in texts.columns if c != "text"]

    def compare(group: pa.Table) -> pa.Table:
        items, chosen = [], []
        for batch in group.combine_chunks().to_batches():
            for part in slices(batch, "text"):
                rows = zip(part.column("item").to_pylist(), part.column("set_id").to_pylist(),
                           word_sets(part.column("text"), n))
                for item, wanted, found in rows:
                    if len(found) and set_id(found) == wanted:  # else another text under the same keys
                        items.append(item)
                        chosen.append(found)
        pairs = find(chosen, percent)
        return pa.table({"x": pa.array([items[i] for i, _ in pairs], pa.int64()),
                         "y": pa.array([items[j] for _, j in pairs], pa.int64())})

    return (dealt.join(texts, keys).select("item", "set_id", "text", "block", "low", "high")
            .groupBy("block", "low", "high").applyInArrow(compare, "x long, y long"))
