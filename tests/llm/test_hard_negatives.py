"""Hard negatives against a plain loop, and the curve that orders their blocks."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from streamtally.llm import hard_negatives as module
from streamtally.llm.hard_negatives import hilbert_codes, mine_hard_negatives

ROW = "vec_id long, label int, embedding array<float>, score string"


def mined(rows: list[tuple], every: int) -> list[tuple]:
    sound = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, own) in sound.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(own, w)), i) for i, (_, w) in sound.items() if i != a)
        for p, positive in [s for s in scores if sound[s[1]][0] == label][:5]:
            hard = [s for s in scores if sound[s[1]][0] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows, page_anchors", [(4096, 1024), (16, 5)])
def test_equals_a_loop_over_all_rows(spark, monkeypatch, block_rows, page_anchors):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "PAGE_ANCHORS", page_anchors)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.4) for _ in range(12)] for _ in range(6)]
    rows = [(i, i % 4 if i % 9 else 7, [x + rng.gauss(0, 0.1) for x in centres[i % 6]], "x") for i in range(300)]
    rows += [(300 + i, i % 3, rows[3][2], "y") for i in range(40)]  # many equal vectors
    rows += [(400, None, centres[0], "x"), (402, 1, None, "x"), (404, 1, [0.1, None], "x"), (406, 1, [float("nan")], "x"),
             (408, 1, [float("inf")] * 12, "x"), (None, 1, centres[0], "x"), (410, 5, [0.0] * 12, "x"), (0, *rows[0][1:])]
    found = mine_hard_negatives(spark.createDataFrame(rows, ROW).repartition(3), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == mined(rows, 10)


def test_empty_tables(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROW), "vec_id % 10 = 0").count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [0.5], "x")], ROW), "vec_id % 10 = 0").count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(10, 1, [], "x"), (20, 1, [], "x")], ROW), "vec_id % 10 = 0").count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_successive_places_are_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    codes = hilbert_codes(cells, bits)
    assert sorted(codes.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(codes)], axis=0)).sum(axis=1) == 1).all()
