"""Walking the groups of a sorted partition inside ``mapInPandas``.

After ``repartition(keys)`` and ``sortWithinPartitions(keys, ...)`` every
group of rows with equal ``keys`` is contiguous in one partition, but Arrow
batches cut groups at arbitrary rows.  :func:`iter_group_blocks` re-assembles
blocks of complete groups from the batch iterator, so that vectorised code can
work on many small groups at once, while holding at most one block plus the
group still open in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def _starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Row positions where a new group begins (NULL equals NULL)."""
    n = len(frame)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        col = frame[k]
        cur, prev = col.iloc[1:].to_numpy(), col.iloc[:-1].to_numpy()
        cur_na, prev_na = pd.isna(cur), pd.isna(prev)
        with np.errstate(invalid="ignore"):
            differs = np.asarray(cur != prev, dtype=bool)
        differs = np.where(cur_na | prev_na, cur_na != prev_na, differs)
        change[1:] |= differs
    return np.flatnonzero(change)


def _same_group(a: pd.DataFrame, b: pd.DataFrame, keys: list[str]) -> bool:
    for k in keys:
        x, y = a[k].iloc[-1], b[k].iloc[0]
        if pd.isna(x) or pd.isna(y):
            if not (pd.isna(x) and pd.isna(y)):
                return False
        elif x != y:
            return False
    return True


def iter_group_blocks(batches: Iterator[pd.DataFrame], keys: list[str],
                      min_rows: int = 65_536) -> Iterator[pd.DataFrame]:
    """Yield blocks of complete groups, each of at least ``min_rows`` rows but the last.

    Blocks let a function work on many small groups at once with vectorised
    code; a group is never split between blocks.  Memory holds one block
    plus the group that is still open.
    """
    done: list[pd.DataFrame] = []
    done_rows = 0
    open_part: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch) == 0:
            continue
        batch = batch.reset_index(drop=True)
        starts = _starts(batch, keys)
        cont = bool(open_part) and _same_group(open_part[-1], batch, keys)
        if cont and len(starts) == 1:
            open_part.append(batch)
            continue
        if cont:
            open_part.append(batch.iloc[:starts[1]])
            rest, rest_starts = batch.iloc[starts[1]:], starts[1:] - starts[1]
        else:
            rest, rest_starts = batch, starts
        done.extend(open_part)
        done_rows += sum(len(p) for p in open_part)
        last = int(rest_starts[-1])
        if last > 0:
            done.append(rest.iloc[:last])
            done_rows += last
        open_part = [rest.iloc[last:]]
        if done_rows >= min_rows:
            yield pd.concat(done, ignore_index=True)
            done, done_rows = [], 0
    tail = done + open_part
    if tail:
        yield pd.concat(tail, ignore_index=True)


def group_index(block: pd.DataFrame, keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group id of every row, first row of every group, end row of every group)."""
    starts = _starts(block, keys)
    gid = np.zeros(len(block), dtype=np.int64)
    gid[starts[1:]] = 1
    gid = np.cumsum(gid)
    ends = np.append(starts[1:], len(block)).astype(np.int64)
    return gid, starts.astype(np.int64), ends
