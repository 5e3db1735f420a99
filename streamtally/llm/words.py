"""Word and shingle hashes of whole Arrow text columns, without a Python loop over words.

Texts are handled as the UTF-8 bytes of their Arrow column.  A word is a run
of bytes that a table of 256 flags calls word bytes, so a multi-byte letter
never splits.  Each word becomes a 64-bit hash, each run of ``n`` words a
64-bit shingle hash; two different shingles get the same hash with a chance
of about 2**-64.  Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
PIECE = 1 << 18

# Byte tables: what belongs to a word, and A-Z as a-z.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
for _low, _high in (("0", "9"), ("a", "z"), ("A", "Z")):
    ALPHANUMERIC[ord(_low):ord(_high) + 1] = True
ALPHANUMERIC[0x80:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(20260302).integers(1, 2 ** 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(0, np.uint64), np.ones(0, np.uint64))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most ``max_bytes`` of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the positions at which its texts begin and end."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with A-Z and the accented capitals from U+00C0 to U+00DE in lower case."""
    data = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[accented] += 0x20
    return data


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text (one more entry at the end)."""
    inside = is_word[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        _powers = tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                        for base in (_BASE, _BASE_INVERSE))
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span; the spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + PIECE, "right")))
        piece = data[base:ends[to - 1]]
        powers, inverses = _power_table(max(len(piece), PIECE))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece] * powers[:len(piece)], out=sums[1:])
        first, last = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[last] - sums[first]) * inverses[first]
        at = to
    return mix(out ^ (ends - starts).astype(np.uint64))


def hash_words(column: pa.Array, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the number of words before each text."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, is_word)
    return hash_spans(data, starts, ends), bounds


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text.

    A text of fewer words, but at least one, has its whole sequence as its
    only shingle.  Returns the hashes, the number of them before each text,
    and the index of each one's first word.
    """
    def run(first: np.ndarray | slice, count: int) -> np.ndarray:
        total = np.full(1, count, np.uint64)
        for k in range(count):
            part = words[k:len(words) - n + 1 + k] if isinstance(first, slice) else words[first + k]
            total = (total * np.uint64(_BASE)) + part
        return mix(total)

    counts = np.diff(bounds)
    hashes = np.zeros(len(words), np.uint64)
    if len(words) >= n:
        hashes[:len(words) - n + 1] = run(slice(None), n)
    keep = np.ones(len(words), bool)
    for k in range(1, n):
        keep[bounds[1:][counts >= k] - k] = False
    for k in range(1, n):
        short = bounds[:-1][counts == k]
        hashes[short] = run(short, k)
        keep[short] = True
    first = np.flatnonzero(keep)
    return hashes[first], np.searchsorted(first, bounds), first
