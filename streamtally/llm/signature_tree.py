"""A tree of token bitmaps that finds which sets of a collection are alike.

Leaves are sets of 64-bit tokens; every node holds the OR of its sets'
bitmaps, their range of sizes and the most tokens that share a bit in one of
them.  Two nodes can hold a pair with the wanted similarity only if

    common bits + shared-bit tokens >= the overlap that their smallest sets need

so the traversal compares node pairs from the root down and leaves the rest.
Pairs of nodes that are already one component are left too: what counts is
which sets are connected, not each pair.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 14


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent``."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate((x, y))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(x) + len(y) - common)


class _Forest:
    """Components of the sets, and the links that made them."""

    def __init__(self, size: int):
        self.parent = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent

    def join(self, x: int, y: int) -> None:
        self.parent[self.root(y)] = self.root(x)
        self.links.append((x, y))


def _bitmaps(sets: list[np.ndarray], words: int) -> np.ndarray:
    bits = np.zeros((len(sets), words * 64), bool)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits[owner, np.concatenate(sets) % np.uint64(words * 64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect exactly the sets that chains of similar pairs connect.

    ``sets`` are sorted arrays of distinct tokens, none empty.  Two sets are
    similar from a Jaccard similarity of ``percent`` on.
    """
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    forest = _Forest(len(sets))
    for i in range(1, len(sets)):
        if alike(sets[i - 1], sets[i], percent) or alike(sets[0], sets[i], percent) and forest.root(0) != forest.root(i):
            forest.join(i - 1 if alike(sets[i - 1], sets[i], percent) else 0, i)
    if len(np.unique(forest.roots())) > 1:
        _traverse(sets, percent, forest)
    return [(order[x], order[y]) for x, y in forest.links]


def _traverse(sets: list[np.ndarray], percent: int, forest: _Forest) -> None:
    sizes = np.array([len(s) for s in sets])
    words = int(min(64, 2 ** np.ceil(np.log2(max(1, 4 * np.median(sizes) / 64)))))
    bitmap = _bitmaps(sets, words)
    hidden = sizes - np.bitwise_count(bitmap).sum(axis=1)
    levels = [(bitmap, sizes, sizes, hidden)]
    while len(levels[-1][0]) > 1:
        low = levels[-1]
        at = np.arange(0, len(low[0]), FANOUT)
        levels.append((np.bitwise_or.reduceat(low[0], at), np.minimum.reduceat(low[1], at),
                       np.maximum.reduceat(low[2], at), np.maximum.reduceat(low[3], at)))
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, x, y = todo.pop()
        if len(x) > PAIRS_AT_ONCE:
            half = len(x) // 2
            todo += [(level, x[half:], y[half:]), (level, x[:half], y[:half])]
            continue
        keep = _may_link(levels[level], x, y, percent) & ~_connected(forest, level, x, y, len(sets))
        x, y = x[keep], y[keep]
        if not level:
            for i, j in zip(x.tolist(), y.tolist()):
                if forest.root(i) != forest.root(j) and alike(sets[i], sets[j], percent):
                    forest.join(i, j)
        elif len(x):
            below = len(levels[level - 1][0])
            step = np.arange(FANOUT)
            x = (x[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
            y = (y[:, None, None] * FANOUT + step + 0 * step[:, None]).ravel()
            inside = (x <= y) & (y < below) if level > 1 else (x < y) & (y < below)
            todo.append((level - 1, x[inside], y[inside]))


def _may_link(nodes: tuple[np.ndarray, ...], x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether the largest overlap that two nodes allow reaches the least that a link needs."""
    bitmap, least, most, hidden = nodes
    common = np.bitwise_count(bitmap[x] & bitmap[y]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[x], hidden[y])
    common = np.minimum(common, np.minimum(most[x], most[y]))
    return (100 + percent) * common >= percent * (least[x] + least[y])


def _connected(forest: _Forest, level: int, x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """Whether all sets below two nodes are one component already."""
    roots, span = forest.roots(), FANOUT ** level
    at = np.arange(0, size, span)
    low, high = np.minimum.reduceat(roots, at), np.maximum.reduceat(roots, at)
    return (low[x] == high[x]) & (low[y] == high[y]) & (low[x] == low[y])
