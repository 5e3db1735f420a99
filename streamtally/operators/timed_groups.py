"""Timed group count: groups that open at a key's first event and last 64 s.

Per key, events are taken in time order.  The first event opens a group at
its time ``a``; the group holds every event of the key with time in
``[a, a + 64 s)``; the first later event opens the next group.  Groups are
never extended, so this is neither a tumbling window (which starts at fixed
boundaries) nor a session window (which extends on every event).  For one key
with events at seconds 10, 50, 73, 74, 100, 137, 138 and 300 the groups are
(10, 3), (74, 3), (138, 1) and (300, 1).

Each group's start depends on the previous group's, which no window frame
expresses, and a per-key scan would put a busy key in one task.  The job
therefore runs on (key, segment) groups, where a segment is a fixed stretch
of time of at least one group lifetime (``segment_seconds``):

1. **Segment maps.**  Within a segment, the only thing that depends on
   earlier segments is the deadline ``D`` of a group still open when the
   segment starts, and ``D`` lies within the first group lifetime of the
   segment.  The first event at or after ``D`` opens the segment's first
   group, so the segment's behaviour is fixed by which of its early events
   that is.  For every such candidate the chain of group starts is followed
   to the end of the segment at once (a vectorised pointer jump over the
   "next start" of every event), giving the deadline the segment hands on.
   Candidates that hand on the same deadline are merged into one interval of
   ``D``; chains of neighbouring candidates meet after a few groups, so a
   segment usually reduces to one or two intervals.
2. **Stitch.**  Per key, the segments' interval maps are walked in time order
   to find each segment's entry deadline.  Only the small maps are shuffled
   by key, never the events.
3. **Emit.**  Each (key, segment) replays its events from its entry
   deadline, emitting partial counts per group start; events before the
   deadline belong to the group opened in the previous segment.  Partial
   counts are summed per (key, group start).

The result is exact for any input order and partitioning.  A key's events
are spread over as many tasks as it has segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamtally.functions.timekeys import GROUP_SECONDS, instant_micros
from streamtally.operators.sorted_groups import group_index, iter_group_blocks
from streamtally.session import ship_package

_NEG_INF = np.iinfo(np.int64).min
_POS_INF = np.iinfo(np.int64).max
_MICROS = 1_000_000


class _Layout:
    """Rows of a block as one sorted int64 array ``group * shift + offset in segment``.

    Offsets plus one group lifetime stay below ``shift``, so a search for
    "first row at or after t + width" never leaves the row's own group.
    """

    def __init__(self, block: pd.DataFrame, seg_len: int, width: int):
        self.gid, self.gstart, self.gend = group_index(block, ["_key", "_seg"])
        self.t = block["_t"].to_numpy(dtype=np.int64)
        seg = block["_seg"].to_numpy(dtype=np.int64)
        self.seg_start = seg * seg_len
        self.shift = 1 << int(np.ceil(np.log2(seg_len + width + 1)))
        if len(self.gstart) * self.shift >= (1 << 62):
            raise ValueError("block too large for the segment length")
        self.comb = self.gid * self.shift + (self.t - self.seg_start)
        self.nxt = np.searchsorted(self.comb, self.comb + width, side="left")
        w = block["_w"].to_numpy(dtype=np.int64) if "_w" in block.columns else np.ones(len(self.t), dtype=np.int64)
        self.cumw = np.concatenate(([0], np.cumsum(w)))

    def group_base(self, groups: np.ndarray) -> np.ndarray:
        return groups * self.shift

    def last_starts(self) -> np.ndarray:
        """Per row, the row of the last group start of the chain that starts there."""
        own = np.arange(len(self.t))
        jump = np.where(self.nxt < self.gend[self.gid], self.nxt, own)
        while True:
            nj = jump[jump]
            if np.array_equal(nj, jump):
                return jump
            jump = nj


def _segment_maps_block(block: pd.DataFrame, seg_len: int, width: int) -> pd.DataFrame:
    """Interval maps ``(lo, hi] -> exit`` of every (key, segment) of a block.

    Candidates are the distinct times in a segment's first group lifetime
    and the first time after it; an entry deadline D selects the first
    candidate at or after D.  Neighbouring candidates with the same handed-on
    deadline are merged, and every group gets a last interval for entries
    after all its candidates.
    """
    lay = _Layout(block, seg_len, width)
    n = len(lay.t)
    groups = np.arange(len(lay.gstart))
    off = lay.t - lay.seg_start
    first_of_time = np.ones(n, dtype=bool)
    first_of_time[1:] = lay.comb[1:] != lay.comb[:-1]
    early = first_of_time & (off < width)
    first_late = np.searchsorted(lay.comb, lay.group_base(groups) + width, side="left")
    late = first_late[first_late < lay.gend]
    cand = np.union1d(np.flatnonzero(early), late)
    last = lay.last_starts()
    exits = lay.t[last[cand]] + width
    has_exit = exits > lay.seg_start[cand] + seg_len
    cg = lay.gid[cand]
    hi = lay.t[cand]
    new_group = np.ones(len(cand), dtype=bool)
    new_group[1:] = cg[1:] != cg[:-1]
    lo = np.full(len(cand), _NEG_INF, dtype=np.int64)
    lo[1:] = np.where(new_group[1:], _NEG_INF, hi[:-1])
    exit_key = np.where(has_exit, exits, _NEG_INF)
    new_run = new_group.copy()
    new_run[1:] |= exit_key[1:] != exit_key[:-1]
    run_first = np.flatnonzero(new_run)
    run_last = np.append(run_first[1:], len(cand)) - 1
    group_last = np.append(np.flatnonzero(new_group)[1:], len(cand)) - 1
    keys = block["_key"].to_numpy()
    segs = block["_seg"].to_numpy(dtype=np.int64)
    rg, fg = cg[run_first], cg[group_last]
    out_exit = np.where(has_exit[run_first], exits[run_first].astype(np.float64), np.nan)
    return pd.DataFrame({
        "_key": np.concatenate((keys[lay.gstart[rg]], keys[lay.gstart[fg]])),
        "_seg": np.concatenate((segs[lay.gstart[rg]], segs[lay.gstart[fg]])),
        "_lo": np.concatenate((lo[run_first], hi[group_last])),
        "_hi": np.concatenate((hi[run_last], np.full(len(fg), _POS_INF, dtype=np.int64))),
        "_exit": np.concatenate((out_exit, np.full(len(fg), np.nan))),
    })


def _stitch_block(block: pd.DataFrame, seg_len: int) -> pd.DataFrame:
    """Entry deadline of every (key, segment) that starts with a group still open.

    Walks each key's segments in time order: a segment's entry is the
    deadline handed on by the segment just before it, when that deadline is
    later than the segment's start.
    """
    gid, _, _ = group_index(block, ["_key"])
    keys = block["_key"].to_numpy()
    segs = block["_seg"].to_numpy(dtype=np.int64).tolist()
    los = block["_lo"].to_numpy(dtype=np.int64).tolist()
    his = block["_hi"].to_numpy(dtype=np.int64).tolist()
    exits = block["_exit"].to_numpy(dtype=np.float64).tolist()
    gids = gid.tolist()
    out_k, out_s, out_e = [], [], []
    n = len(segs)
    i = 0
    while i < n:
        g = gids[i]
        deadline, prev_seg = None, None
        while i < n and gids[i] == g:
            seg = segs[i]
            if deadline is not None and (prev_seg != seg - 1 or deadline <= seg * seg_len):
                deadline = None
            if deadline is not None:
                out_k.append(keys[i])
                out_s.append(seg)
                out_e.append(deadline)
            d = _NEG_INF + 1 if deadline is None else deadline
            found, handed = False, None
            while i < n and gids[i] == g and segs[i] == seg:
                if not found and los[i] < d <= his[i]:
                    found = True
                    e = exits[i]
                    handed = None if e != e else int(e)
                i += 1
            deadline, prev_seg = handed, seg
    return pd.DataFrame({"_key": pd.Series(out_k, dtype=object), "_seg": pd.Series(out_s, dtype=np.int64),
                         "_entry": pd.Series(out_e, dtype=np.int64)})


def _emit_block(block: pd.DataFrame, seg_len: int, width: int) -> pd.DataFrame:
    """Partial (key, group start, rows) of every (key, segment), replayed from its entry deadline."""
    lay = _Layout(block, seg_len, width)
    groups = np.arange(len(lay.gstart))
    entry = block["_entry"].to_numpy(dtype=np.float64)[lay.gstart]
    has = ~np.isnan(entry)
    cur = lay.gstart.copy()
    ent = entry[has].astype(np.int64)
    cur[has] = np.searchsorted(lay.comb, lay.group_base(groups[has]) + (ent - lay.seg_start[lay.gstart[has]]),
                               side="left")
    out_g = [groups[has]]
    out_start = [ent - width]
    out_n = [lay.cumw[cur[has]] - lay.cumw[lay.gstart[has]]]
    active = np.flatnonzero(cur < lay.gend)
    while len(active):
        c = cur[active]
        nx = lay.nxt[c]
        out_g.append(active)
        out_start.append(lay.t[c])
        out_n.append(lay.cumw[nx] - lay.cumw[c])
        cur[active] = nx
        active = active[nx < lay.gend[active]]
    g = np.concatenate(out_g)
    start = np.concatenate(out_start)
    n = np.concatenate(out_n)
    keep = n > 0
    keys = block["_key"].to_numpy()
    return pd.DataFrame({"_key": keys[lay.gstart[g[keep]]], "_start": start[keep], "n": n[keep]})


def timed_group_count(df: DataFrame, key: str, time_col: str, group_seconds: int = GROUP_SECONDS,
                      segment_seconds: int = 600, key_name: str = "key", weight: str | None = None) -> DataFrame:
    """Count ``df`` rows per ``key`` in timed groups of ``group_seconds``.

    Returns ``key_name``, ``opened_at`` (TIMESTAMP of the group's first event)
    and ``n`` (rows in the group, repeats included).  Rows with a NULL time
    are not counted; a NULL key forms its own key.  With ``weight``, each row
    stands for that many events (a compacted log of (key, time, count)).
    """
    ship_package(df.sparkSession)
    if segment_seconds < group_seconds:
        raise ValueError("segment_seconds must be at least group_seconds")
    width = int(group_seconds) * _MICROS
    seg_len = int(segment_seconds) * _MICROS
    key_type = df.schema[key].dataType

    weights = [F.col(weight).cast("bigint").alias("_w")] if weight else []
    events = (df.select(F.col(key).alias("_key"), instant_micros(df, time_col).alias("_t"), *weights)
              .where(F.col("_t").isNotNull())
              .withColumn("_seg", ((F.col("_t") - F.pmod(F.col("_t"), F.lit(seg_len))) / F.lit(seg_len))
                          .cast("bigint")))
    by_segment = events.repartition("_key", "_seg").sortWithinPartitions("_key", "_seg", "_t")

    map_schema = StructType([
        StructField("_key", key_type), StructField("_seg", LongType()),
        StructField("_lo", LongType()), StructField("_hi", LongType()), StructField("_exit", LongType()),
    ])

    def segment_maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in iter_group_blocks(batches, ["_key", "_seg"]):
            yield _segment_maps_block(block, seg_len, width)

    maps = by_segment.mapInPandas(segment_maps, map_schema)

    entry_schema = StructType([
        StructField("_key", key_type), StructField("_seg", LongType()), StructField("_entry", LongType()),
    ])

    def stitch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in iter_group_blocks(batches, ["_key"]):
            yield _stitch_block(block, seg_len)

    entries = (maps.repartition("_key").sortWithinPartitions("_key", "_seg", "_lo")
               .mapInPandas(stitch, entry_schema))

    part_schema = StructType([
        StructField("_key", key_type), StructField("_start", LongType()), StructField("n", LongType()),
    ])

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in iter_group_blocks(batches, ["_key", "_seg"]):
            yield _emit_block(block, seg_len, width)

    # NULL-safe on the key: a NULL key is a key like any other.
    entry = entries.withColumnRenamed("_key", "_ekey").withColumnRenamed("_seg", "_eseg")
    cond = by_segment["_key"].eqNullSafe(entry["_ekey"]) & (by_segment["_seg"] == entry["_eseg"])
    placed = (by_segment.join(entry, on=cond, how="left").drop("_ekey", "_eseg")
              .sortWithinPartitions("_key", "_seg", "_t"))
    parts = placed.mapInPandas(emit, part_schema)
    return (parts.groupBy("_key", "_start").agg(F.sum("n").alias("n"))
            .select(F.col("_key").alias(key_name),
                    F.timestamp_micros(F.col("_start")).alias("opened_at"),
                    F.col("n").cast("bigint").alias("n")))


def timed_group_count_sequential(times: list[int], group_seconds: int = GROUP_SECONDS) -> list[tuple[int, int]]:
    """Sequential definition over one key's times (any unit, seconds here): (start, n) pairs."""
    out: list[tuple[int, int]] = []
    start = None
    for t in sorted(times):
        if start is None or t >= start + group_seconds:
            out.append((t, 0))
            start = t
        out[-1] = (out[-1][0], out[-1][1] + 1)
    return out
