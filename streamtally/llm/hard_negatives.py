"""Hard negatives of anchor vectors, from blocks along a Hilbert curve.

Rows near each other on the curve are near each other in the dimensions that
vary most.  Blocks of successive rows, stored as Parquet, therefore span small
boxes, and a zone map keeps each block's lowest and highest value in every
dimension.  Interval arithmetic over a box bounds the scores that an anchor can
have with the rows inside, and so which blocks hold rows for the range of
scores that it asks for.  Only these are read and scored, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.tables import map_batches, store

BLOCK_ROWS = 4096
PAGE_ANCHORS = 1024
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
ANY_SCORE = 2 ** 62


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label that score clearly less.

    ``vectors`` has ``vec_id`` (long), ``label`` (int) and ``embedding``
    (numbers); other columns are ignored.  ``is_anchor`` is an SQL condition on
    vec_id.  A component x counts as floor(scale * x), a missing one as 0; a
    score is the inner product with the anchor.  Higher scores come first, equal
    ones by the smaller vec_id.

    An anchor's positives are its first rows of the same label.  A negative's
    score is ``least_percent`` to ``most_percent`` hundredths of the positive's.
    Rows with a null vec_id, label, vector or component, or a component that
    isn't finite, take no part.  Rows of one vec_id count as one: the least by
    label, then by components.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.
    """
    blocks = store(_along_curve(_whole_numbers(vectors, scale)), "curve-blocks")
    total = blocks.count()
    anchors = blocks.where(is_anchor)
    span = max(BLOCK_ROWS, PAGE_ANCHORS * total // max(1, anchors.count()))
    anchors = anchors.withColumn("page", F.expr(f"place div {span}"))
    zones = store(_zone_maps(blocks), "zone-maps")

    # Within its own block an anchor finds scores that its positives reach at least.
    home = _on_groups(anchors, blocks, ["block"], lambda a, c: {
        "vec_id": a["vec_id"], "least": _best_of_same_label(a, c, positives)}, "vec_id long, least long")
    asking = store(anchors.join(home, "vec_id").withColumn("wanted", F.array(F.array("least", F.lit(ANY_SCORE)))), "asking")
    scored = _on_visited(asking, blocks, zones, lambda a, c: _chosen_positives(a, c, positives),
                         "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = store(scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives).drop("n"), "positives")

    # Whole-number limits of the scores from least_percent to most_percent hundredths.
    low = F.expr(f"-((-{least_percent} * positive_score) div 100) + CAST(({least_percent} * positive_score) % 100 > 0 AS INT)")
    high = F.expr(f"({most_percent} * positive_score) div 100")
    limits = pairs.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score", low.alias("low"), high.alias("high"))).alias("p"))
    asking = anchors.join(limits, "vec_id").select(
        "vec_id", "label", "weights", "page", F.transform("p", lambda x: F.array(x.low, x.high)).alias("wanted"),
        F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores"))
    scored = _on_visited(store(asking, "asking"), blocks, zones, lambda a, c: _chosen_negatives(a, c, negatives),
                         "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hilbert_codes(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of ``cells``, whole numbers of so many ``bits``."""
    axes = cells.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & low)
            axis ^= swapped
            axes[0] ^= np.where(turned, low, swapped)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], np.int64)
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    code = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            code = code << 1 | axis >> bit & 1
    return code


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (vectors.where(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("int").alias("label"), weights.alias("weights"))).alias("row"))
            .select("vec_id", "row.*"))


def _along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` in the order of the curve, with ``place`` (from 0) and ``block``."""
    rows = store(rows, "whole-numbers")

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = _matrix(batch.column("weights")).astype(float)
        yield pa.RecordBatch.from_pydict({
            "dimension": np.arange(values.shape[1]), "rows": np.full(values.shape[1], len(values)), "total": values.sum(axis=0),
            "squares": (values ** 2).sum(axis=0), "low": values.min(axis=0), "high": values.max(axis=0)})

    ranges = map_batches(rows, measure, "dimension long, rows long, total double, squares double, low double, high double").groupBy(
        "dimension").agg(F.min("low").alias("low"), F.max("high").alias("high"),
                         (F.sum("squares") / F.sum("rows") - (F.sum("total") / F.sum("rows")) ** 2).alias("spread")
                         ).orderBy(F.desc("spread"), "dimension").limit(CURVE_DIMENSIONS).collect()
    chosen = [r.dimension for r in ranges]
    low, high = np.array([r.low for r in ranges]), np.array([r.high for r in ranges])

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = _matrix(batch.column("weights"), max(chosen, default=-1) + 1)[:, chosen]
        cells = np.floor((values - low) / np.maximum(high - low, 1) * ((1 << CURVE_BITS) - 1))
        codes = hilbert_codes(cells, CURVE_BITS) if chosen else np.zeros(len(values), np.int64)
        yield batch.append_column("code", pa.array(codes))

    schema = "vec_id long, label int, weights array<long>, code long"
    sorted_rows = store(map_batches(rows, place, schema).repartitionByRange("code", "vec_id").sortWithinPartitions("code", "vec_id")
                        .withColumn("id", F.monotonically_increasing_id()), "curve")
    # One row per task that wrote: how many rows come before its own.
    part = F.shiftright("id", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sorted_rows.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    placed = sorted_rows.withColumn("part", part).join(F.broadcast(parts), "part").withColumn(
        "place", F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1))
    return placed.select("vec_id", "label", "weights", "place", F.expr(f"place div {BLOCK_ROWS}").alias("block"))


def _zone_maps(blocks: DataFrame) -> DataFrame:
    """``block`` and the lowest and highest value in every dimension; a block may have several such boxes."""
    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values, owner = _matrix(batch.column("weights")), batch.column("block").to_numpy()
        order = np.argsort(owner, kind="stable")
        numbers, at = np.unique(owner[order], return_index=True)
        low, high = (f.reduceat(values[order], at, axis=0) for f in (np.minimum, np.maximum))
        yield pa.RecordBatch.from_pydict({"block": numbers, "low": list(low), "high": list(high)})

    return map_batches(blocks.select("block", "weights"), measure, "block long, low array<long>, high array<long>")


def _on_groups(anchors: DataFrame, rows: DataFrame, keys: list[str], function: Callable, schema: str) -> DataFrame:
    """``function`` over the anchors and rows of each group, given as arrays by column, in batches of anchors."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table({c: [] for c in names}, schema=empty)
        return pa.table(function(_columns(left), _columns(right)))

    names = [part.split()[0] for part in schema.split(", ")]
    empty = pa.schema([(c, pa.int64()) for c in names])
    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(run, schema)


def _on_visited(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``function`` over every page of ``anchors`` and every block that one of them must read."""
    pages = anchors.select(F.col("page").alias("number")).distinct().toDF("page")
    parts = max(1, -(-zones.count() // BLOCK_ROWS))
    dealt = zones.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)))
    numbers = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    # Every page of anchors meets every part of the zone maps.
    page_parts = pages.withColumn("part", numbers)
    visits = store(_on_groups(anchors.select("page", "weights", "wanted", numbers.alias("part")), dealt.join(page_parts, "part"),
                              ["page", "part"], _needed, "page long, block long").distinct(), "visits")
    return _on_groups(anchors.drop("block").join(visits, "page"), blocks.join(visits, "block"), ["page", "block"], function, schema)


def _needed(anchors: dict, zones: dict) -> dict:
    """The blocks whose bounds reach into a wanted range of some anchor."""
    (own, low), (_, high) = _same_width(anchors["weights"], zones["low"]), _same_width(anchors["weights"], zones["high"])
    up, down = np.maximum(own, 0), np.minimum(own, 0)
    least, most = _scores(up, low) + _scores(down, high), _scores(up, high) + _scores(down, low)
    found = np.zeros(len(low), bool)
    for a, ranges in enumerate(anchors["wanted"]):
        for start, end in ranges:
            found |= (most[a] >= start) & (least[a] <= end)
    blocks = np.unique(zones["block"][found])
    return {"page": np.full(len(blocks), anchors["page"][0]), "block": blocks}


def _best_of_same_label(anchors: dict, rows: dict, k: int) -> np.ndarray:
    """The ``k``-th highest score of each anchor with another row of its label, or a value below all."""
    least = np.full(len(anchors["vec_id"]), -ANY_SCORE)
    for a, scores in enumerate(_scores(*_same_width(anchors["weights"], rows["weights"]))):
        own = scores[(rows["label"] == anchors["label"][a]) & (rows["vec_id"] != anchors["vec_id"][a])]
        if len(own) >= k:
            least[a] = np.partition(own, len(own) - k)[len(own) - k]
    return least


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by the smaller id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.arange(len(scores))


def _chosen_positives(anchors: dict, rows: dict, k: int) -> dict:
    found = [np.zeros((3, 0), np.int64)]
    for a, scores in enumerate(_scores(*_same_width(anchors["weights"], rows["weights"]))):
        own = np.flatnonzero((rows["label"] == anchors["label"][a]) & (rows["vec_id"] != anchors["vec_id"][a]))
        own = own[_first(scores[own], rows["vec_id"][own], k)]
        found.append(np.stack((np.full(len(own), anchors["vec_id"][a]), rows["vec_id"][own], scores[own])))
    return dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, axis=1)))


def _chosen_negatives(anchors: dict, rows: dict, k: int) -> dict:
    found = [np.zeros((5, 0), np.int64)]
    for a, scores in enumerate(_scores(*_same_width(anchors["weights"], rows["weights"]))):
        others = np.flatnonzero(rows["label"] != anchors["label"][a])
        own, ids = scores[others], rows["vec_id"][others]
        for positive, score, (low, high) in zip(anchors["positive_ids"][a], anchors["positive_scores"][a], anchors["wanted"][a]):
            inside = np.flatnonzero((own >= low) & (own <= high))
            inside = inside[_first(own[inside], ids[inside], k)]
            names = (np.full(len(inside), x) for x in (anchors["vec_id"][a], positive))
            found.append(np.stack((*names, ids[inside], np.full(len(inside), score), own[inside])))
    return dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), np.concatenate(found, axis=1)))


def _columns(table: pa.Table) -> dict:
    out = {}
    for name in table.column_names:
        column = table.column(name).combine_chunks()
        if name in ("weights", "low", "high"):
            out[name] = _matrix(column)
        else:
            out[name] = column.to_pylist() if pa.types.is_list(column.type) else column.to_numpy(zero_copy_only=False)
    return out


def _matrix(lists: pa.ListArray, width: int = 0) -> np.ndarray:
    """A row per list, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _same_width(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(x.shape[1], y.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, y))


def _scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All inner products of the rows of ``x`` and ``y``, exactly."""
    largest = int(np.abs(x).max(initial=0)) * int(np.abs(y).max(initial=0)) * x.shape[1]
    if largest < 2 ** 53:  # doubles hold every sum, and multiply faster
        return (x.astype(float) @ y.T.astype(float)).astype(np.int64)
    return x @ y.T
