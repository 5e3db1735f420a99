"""Near-duplicate documents by MinHash bands, odd sketches and an exact comparison.

An odd sketch folds a set's MinHash samples into a small bitmap in which each
bit is the parity of the samples that fall on it.  Samples that two sets share
cancel out, so the bits in which their sketches differ count the others: at
most two for each.

Sets that share a band form a bucket.  The bucket's smallest set leads it, and
the differing bits of sketches obey the triangle inequality: if linked sets
differ in at most L bits, whatever links to a set within R bits of the leader
is within R + L bits of it.  So all sets within R + L bits are compared in the
leader's group, and only those beyond R bits stay in the bucket for the next
leader.  A bucket of very many copies is thus done in one step, without
comparing its sets with each other's sketches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.blocks import common_keys, links_in_blocks, set_id
from streamtally.llm.components import connected_components
from streamtally.llm.hash_filter import with_likely_partner
from streamtally.llm.minhash import band_shape, keys_of_minima, minima
from streamtally.llm.signature_tree import alike
from streamtally.llm.tables import map_batches, passing_tables, store
from streamtally.llm.words import hash_words, mix, shingles, slices

RECALL = 0.99999
SAMPLES = 64
FINE_SAMPLES = 192  # for sets that are compared with each other
SKETCH_WORDS = 8
LEADERS = 2  # of a bucket, before its remaining sets are compared as they are


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document under links between near duplicates, and whether it is the one to keep.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    A document's set holds its distinct shingles of ``n`` words; words are
    what stands between ASCII white space, with A-Z lower-cased.  Fewer words
    are one shingle.  Two documents link from a Jaccard similarity of
    ``percent`` hundredths on, which is confirmed on their full sets; a pair
    at exactly that similarity is missed with a chance of about 1e-5.

    Returns a row per row of ``docs``: doc_id, n_shingles (size of the set),
    component_id (smallest doc_id that links reach, its own included), kept
    (whether it is that one).  Texts that are null or have no words have an
    empty set and link with nothing.  Rows of one doc_id are one document.  A
    row without a doc_id links with nothing, has a null component_id and is
    kept.
    """
    bands, rows = band_shape(percent / 100, RECALL, SAMPLES)
    with passing_tables(docs.sparkSession) as keep:
        found = keep(map_batches(
            docs.select(F.col("doc_id").cast("long"), "text"), lambda batch: _sketch(batch, n, bands, rows),
            "doc_id long, n_shingles long, set_id long, set_check long, bands array<long>, sketch array<long>"), "odd-sketches")
        linked = found.where("n_shingles > 0 AND doc_id IS NOT NULL")
        key = ["set_id", "set_check", "n_shingles"]
        sets = keep(linked.groupBy(*key).agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first"))
                    .select(*key, F.col("first.doc_id").alias("first_id"), "first.bands", "first.sketch"), "distinct-sets")
        copies = linked.select("doc_id", *key).join(sets.select("first_id", *key), key).where("doc_id > first_id").select("doc_id", "first_id")
        members = keep(sets.select("set_id", "n_shingles", "first_id", F.col("first_id").alias("item"))
                       .join(_groups(sets, _most_bits(bands * rows, percent)), "set_id"), "members")
        texts = with_likely_partner(docs.select(F.col("doc_id").cast("long").alias("first_id"), "text"),
                                    "first_id", members.select("first_id"))
        pairs = links_in_blocks(members, texts, n, percent, links_by_sketch)
        groups = connected_components(copies.unionByName(pairs.toDF("doc_id", "first_id")))
        component = F.coalesce("component", "doc_id")
        return store(found.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")),
            "near-duplicates")


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A row of ``SKETCH_WORDS`` 64-bit words per set, from a column of MinHash samples per set."""
    count, size = samples.shape
    bits = np.uint64(SKETCH_WORDS * 64)
    place = mix(samples + np.arange(count, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)) % bits
    cell = (place + np.arange(size, dtype=np.uint64) * bits).astype(np.int64).ravel()
    odd = (np.bincount(cell, minlength=size * int(bits)) & 1).astype(bool)
    return np.packbits(odd.reshape(size, -1), axis=1).view(np.uint64)


def links_by_sketch(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect exactly the sets that chains of similar pairs connect.

    Sketches rule out pairs; sets decide the others that no chain connects yet.
    """
    if len(sets) < 2:
        return []
    starts = np.cumsum([0, *map(len, sets[:-1])])
    sketches = odd_sketches(minima(np.concatenate(sets), starts, FINE_SAMPLES))
    most = _most_bits(FINE_SAMPLES, percent)
    label, found = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        others = np.flatnonzero(label[i + 1:] != label[i]) + i + 1
        differing = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
        others = others[differing <= most]
        others = others[np.argsort(differing[differing <= most], kind="stable")]
        while len(others):
            if alike(sets[i], sets[others[0]], percent):
                found.append((i, int(others[0])))
                label[label == label[others[0]]] = label[i]
                others = others[label[others] != label[i]]
            else:
                others = others[1:]
    return found


def _most_bits(samples: int, percent: int) -> int:
    """In how many bits the sketches of linked sets differ at most, five standard deviations above the mean."""
    apart = 1 - percent / 100
    return 2 * math.ceil(samples * apart + 5 * math.sqrt(samples * apart * (1 - apart)))


def _sketch(batch: pa.RecordBatch, n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batch, "text"):
        hashes, bounds, _ = shingles(*hash_words(part.column("text")), n)
        some = np.flatnonzero(np.diff(bounds))
        keys, sketches = np.zeros((len(bounds) - 1, bands), np.uint64), np.zeros((len(bounds) - 1, SKETCH_WORDS), np.uint64)
        if len(some):
            samples = minima(hashes, bounds[some], bands * rows)
            keys[some], sketches[some] = keys_of_minima(samples, bands), odd_sketches(samples)
        sizes, ids, checks = [], [], []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.unique(hashes[a:b])
            sizes.append(len(own))
            ids.append(set_id(own))
            checks.append(set_id(~own))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, ids, checks)), _lists(keys), _lists(sketches)],
            ["doc_id", "n_shingles", "set_id", "set_check", "bands", "sketch"])


def _lists(values: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64).ravel()))


def _groups(sets: DataFrame, linked_bits: int) -> DataFrame:
    """(set_id, block) such that every two sets that share a band and may link have a block in common."""
    near = linked_bits // 2
    sketches = sets.select("set_id", "sketch")
    left = sets.select("set_id", F.explode("bands").alias("key"))
    blocks = None
    for _ in range(LEADERS):
        led = store(left.join(common_keys(left).select("key", "leader"), "key"), "led")
        bits = F.aggregate(F.zip_with("sketch", "leading", lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("int")),
                           F.lit(0), lambda total, x: total + x)
        apart = store(led.where("set_id <> leader").select("set_id", "leader").distinct().join(sketches, "set_id")
                      .join(sketches.select(F.col("set_id").alias("leader"), F.col("sketch").alias("leading")), "leader")
                      .select("set_id", "leader", bits.alias("bits")), "apart")
        close = apart.where(F.col("bits") <= near + linked_bits)
        own = close.select("set_id", F.col("leader").alias("block")).unionByName(
            close.select(F.col("leader").alias("set_id"), F.col("leader").alias("block")).distinct())
        blocks = own if blocks is None else blocks.unionByName(own)
        left = led.join(apart.where(F.col("bits") > near), ["set_id", "leader"]).select("set_id", "key")
    rest = left.join(common_keys(left).select("key"), "key").select("set_id", F.col("key").alias("block"))
    return blocks.unionByName(rest).distinct()
