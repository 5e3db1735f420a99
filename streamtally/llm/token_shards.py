"""Token ids in grammar-compressed blocks that any part can be read from.

Texts are encoded in the order of doc_id and compressed by Re-Pair: frequent
pairs of neighbouring symbols become a new symbol, again and again.  A block
stores its rules, the symbols of each document and the number of ids that each
rule stands for, so a reader expands only the symbols that it needs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from streamtally.llm.tables import map_batches
from streamtally.llm.words import hash_spans, mix, slices, text_bytes
from streamtally.session import ship_package

END_ID = 0
BLOCK_IDS = 1 << 19
MIN_USES = 24
LEAST_GAIN = 0.04
SLOTS = 1 << 18
PIECE_SLOTS = 1 << 21
MOST_PIECES = 2_000_000
PIECES_AT_ONCE = 2048
BLOCKS = ("shard int, block int, ids_before long, doc_ids array<long>, symbol_ends array<int>, id_ends array<int>, "
          "first_rule int, left_parts binary, right_parts binary, rule_lengths binary, symbols binary")


def _kind(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


_SPACE = _kind((0x09, 0x0D), (0x20, 0x20))
_LETTER = _kind((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_MARK = _kind((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_RARE = _kind((0x00, 0x08), (0x0E, 0x1F), (0x7F, 0x7F), (0xC0, 0xC2), (0xCA, 0xFF))


class Encoder:
    """Ids of whole texts by a byte-level BPE file of the tokenizers library.

    Such a tokenizer always splits a text where white space begins, where a
    word meets punctuation, and between a single line break and a word.  So texts
    are cut there, and equal pieces are encoded once.  A text with characters
    other than ASCII and Latin letters is one piece.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(PIECE_SLOTS, np.uint64)  # the hash of the piece in each slot
        self.numbers = np.zeros(PIECE_SLOTS, np.int32)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's end."""
        if len(self.starts) > MOST_PIECES:
            self._clear()
        data, offsets = text_bytes(texts)
        starts = self._cuts(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes = hash_spans(data, starts, ends)
        slots = (hashes % np.uint64(PIECE_SLOTS)).astype(np.int64)
        numbers = self.numbers[slots]
        missing = np.flatnonzero(self.known[slots] != hashes)
        if len(missing):
            new, first, place = np.unique(hashes[missing], return_index=True, return_inverse=True)
            pieces = [data[a:b].tobytes().decode() for a, b in zip(starts[missing[first]].tolist(), ends[missing[first]].tolist())]
            # The tokenizer's results hold far more than ids, so only few of them exist at a time.
            found = [x.ids for at in range(0, len(pieces), PIECES_AT_ONCE)
                     for x in self.tokenizer.encode_batch_fast(pieces[at:at + PIECES_AT_ONCE], add_special_tokens=False)]
            number = np.arange(len(new), dtype=np.int32) + len(self.starts) - 1
            numbers[missing] = number[place]
            into = (new % np.uint64(PIECE_SLOTS)).astype(np.int64)
            self.known[into] = new
            self.numbers[into] = number
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32)))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum([*map(len, found)])))
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.starts[numbers] - total[:-1], sizes)]
        return ids, total[np.searchsorted(starts, offsets[1:])]

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        space, letter = _SPACE[data], _LETTER[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (space[1:] & ~space[:-1]) | (_MARK[data[1:]] & letter[:-1])
        cut[2:-1] |= (data[1:-1] == 0x0A) & letter[2:] & ~space[:-2]
        rare = _RARE[data]
        rare[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # multiplication and division signs
        for text in np.unique(np.searchsorted(offsets, np.flatnonzero(rare), "right") - 1).tolist():
            cut[offsets[text]:offsets[text + 1]] = False
        cut[offsets[:-1]] = True
        return np.flatnonzero(cut[:-1])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The Python worker's encoder, which keeps its pieces from task to task."""
    return Encoder(definition)


def tokenizer_path() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_token_counts(docs: DataFrame, tokenizer_file: str, name: str = "n_tokens") -> DataFrame:
    """``docs`` and the number of token ids of each whole ``text``, 0 if it is null, in place of any column of that name."""
    docs = docs.drop(name)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are what runs side by side
        for part in slices(batch, "text"):
            _, ends = _encoder(definition.value).encode(part.column("text"))
            yield part.append_column(name, pa.array(np.diff(ends, prepend=0), pa.int64()))

    return map_batches(docs, run, StructType([*docs.schema.fields, StructField(name, LongType())]))


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """(symbols, ends of each document in them, left and right parts of the rules, the first rule's symbol).

    Each round counts all pairs in a table of slots, keeps a pair for each
    slot and replaces those used at least ``MIN_USES`` times, from left to
    right; it ends after a round that saves less than ``LEAST_GAIN`` of the
    symbols.  No pair crosses documents.
    """
    symbols, first = ids.astype(np.uint64), int(ids.max(initial=0)) + 1
    last = np.zeros(len(ids), bool)
    last[ends[ends > 0] - 1] = True
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    rules, pairs_of_slot = 0, np.zeros(SLOTS, np.uint64)
    gain = 1.0
    while len(symbols) > 1 and gain >= LEAST_GAIN:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        slots = (mix(pairs + np.uint64(rules)) % np.uint64(SLOTS)).astype(np.int64)
        inside = np.flatnonzero(~last[:-1])
        pairs_of_slot[slots[inside]] = pairs[inside]
        own = inside[pairs_of_slot[slots[inside]] == pairs[inside]]
        often = np.bincount(slots[own], minlength=SLOTS) >= MIN_USES
        at = own[often[slots[own]]]
        # Of places that overlap, take every other one.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))) % 2 == 0]
        used = np.bincount(slots[at], minlength=SLOTS)
        chosen = np.flatnonzero(used >= MIN_USES // 2)
        if not len(chosen):
            break
        at = at[used[slots[at]] >= MIN_USES // 2]
        number = np.zeros(SLOTS, np.uint64)
        number[chosen] = np.arange(len(chosen), dtype=np.uint64) + np.uint64(first + rules)
        left.append(pairs_of_slot[chosen] >> np.uint64(32))
        right.append(pairs_of_slot[chosen] & np.uint64(2 ** 32 - 1))
        rules += len(chosen)
        symbols[at] = number[slots[at]]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        gain = len(at) / len(symbols)
        symbols, last = symbols[keep], last[keep]
    filled = np.diff(ends, prepend=0) > 0
    symbol_ends = np.concatenate(([0], np.flatnonzero(last) + 1))[np.cumsum(filled)]
    return symbols, symbol_ends, np.concatenate(left), np.concatenate(right), first


def expansion_lengths(left: np.ndarray, right: np.ndarray, first: int) -> np.ndarray:
    """The number of ids that each rule stands for."""
    sizes = np.ones(first + len(left), np.int64)
    sizes[first:] = 0
    todo = np.arange(len(left))
    while len(todo):  # rules only use earlier rounds' symbols
        a, b = sizes[left[todo]], sizes[right[todo]]
        sizes[first + todo] = np.where((a > 0) & (b > 0), a + b, 0)
        todo = todo[sizes[first + todo] == 0]
    return sizes[first:]


class Block:
    """Reader of one stored block."""

    def __init__(self, row: dict):
        self.first = row["first_rule"]
        self.left, self.right, self.lengths, self.symbols = (
            np.frombuffer(row[k], "<u4").astype(np.int64) for k in ("left_parts", "right_parts", "rule_lengths", "symbols"))
        self.doc_ids = row["doc_ids"]
        self.symbol_ends = np.concatenate(([0], row["symbol_ends"])).astype(np.int64)
        self.id_ends = np.concatenate(([0], row["id_ends"])).astype(np.int64)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        while (rule := symbols >= self.first).any():
            place = np.cumsum(rule + 1) - rule - 1
            out = np.empty(len(symbols) + int(rule.sum()), np.int64)
            out[place] = np.where(rule, self.left[np.where(rule, symbols - self.first, 0)], symbols)
            out[place[rule] + 1] = self.right[symbols[rule] - self.first]
            symbols = out
        return symbols

    def read(self, document: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block's document of that number, end id included."""
        own = self.symbols[self.symbol_ends[document]:self.symbol_ends[document + 1]]
        rule = own >= self.first
        sizes = np.ones(len(own), np.int64)
        sizes[rule] = self.lengths[own[rule] - self.first]
        ends = np.cumsum(sizes)
        size = int(ends[-1]) if len(ends) else 0
        stop = size + 1 if stop is None else min(stop, size + 1)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, min(stop, size), "left") + 1
        ids = self.expand(own[low:high])[start - (ends[low - 1] if low else 0):]
        return np.append(ids, END_ID)[:max(0, stop - start)] if stop > size else ids[:max(0, stop - start)]


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encodes every whole ``text`` (null: empty) and writes the blocks to ``path`` as Parquet.

    Each document's ids are followed by the end id 0.  Documents are in
    ascending order of doc_id; rows without one come first, repeated ones
    stay side by side.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are what runs side by side
        encoder, shard = _encoder(definition.value), TaskContext.get().partitionId()
        waiting, held, number, before = [], 0, 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.encode(part.column("text"))
                waiting.append((part.column("doc_id").to_pylist(), ids, ends))
                held += len(ids)
                if held >= BLOCK_IDS:
                    yield _block(shard, number, before, waiting)
                    before += held + sum(len(docs) for docs, _, _ in waiting)
                    waiting, held, number = [], 0, number + 1
        if waiting:
            yield _block(shard, number, before, waiting)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def _block(shard: int, number: int, ids_before: int, parts: list[tuple[list[int], np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    before = np.cumsum([0, *(len(ids) for _, ids, _ in parts)])
    ends = np.concatenate([e + b for (_, _, e), b in zip(parts, before)])
    symbols, symbol_ends, left, right, first = compress(np.concatenate([ids for _, ids, _ in parts]), ends)
    row = {"shard": shard, "block": number, "ids_before": ids_before, "doc_ids": [x for docs, _, _ in parts for x in docs],
           "symbol_ends": symbol_ends.tolist(), "id_ends": ends.tolist(), "first_rule": first,
           "left_parts": left.astype("<u4").tobytes(), "right_parts": right.astype("<u4").tobytes(),
           "rule_lengths": expansion_lengths(left.astype(np.int64), right.astype(np.int64), first).astype("<u4").tobytes(),
           "symbols": symbols.astype("<u4").tobytes()}
    types = {"shard": pa.int32(), "block": pa.int32(), "ids_before": pa.int64(), "doc_ids": pa.list_(pa.int64()), "symbol_ends": pa.list_(pa.int32()),
             "id_ends": pa.list_(pa.int32()), "first_rule": pa.int32()}
    return pa.RecordBatch.from_pydict({k: pa.array([v], types.get(k, pa.binary())) for k, v in row.items()})


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, from its decoded ids.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id), ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    ids = F.col("ids_before") + F.element_at("id_ends", -1) + F.size("doc_ids")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task that wrote, so small enough to broadcast; the blocks stay where they are read.
    shards = blocks.groupBy("shard").agg(F.max(ids).alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            block = Block(row)
            ids = block.expand(block.symbols).astype("<u4")
            ends = block.id_ends
            sums = [zlib.crc32(b"\0\0\0\0", zlib.crc32(ids[a:b])) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            count = np.arange(len(sums))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.doc_ids, pa.int64()), pa.array(row["shard_start"] + row["ids_before"] + ends[:-1] + count),
                 pa.array(np.diff(ends) + 1), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(blocks.join(F.broadcast(shards), "shard"), run, "doc_id long, start long, n_tokens long, ids_crc32 long")
