"""Near-duplicate documents and repeated paragraphs against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm.components import _to_smallest, connected_components
from streamtally.llm.minhash import band_shape
from streamtally.llm.paragraph_dedup import repeated_paragraphs, without_repetitions
from streamtally.llm.signature_tree import links

from .texts import ODD_TEXTS, changed, components, sentence, shingle_set


def alike(x, y, percent):
    return bool(x and y) and 100 * len(x & y) >= percent * len(x | y)


@pytest.fixture(scope="module")
def rows():
    common = sentence(1, 60)
    texts = list(ODD_TEXTS) + ["one two", "a " * 30_000]
    for k in range(12):
        base = sentence(100 + k, 20 + 15 * k)
        texts += [base, base.upper(), *(changed(base, j, share) for j, share in enumerate((0.01, 0.03, 0.03, 0.08)))]
        texts.append(f"{common}\n{base}")
    return [(5 * k, t) for k, t in enumerate(texts)]


def test_components_of_chains_loops_and_nulls(spark):
    pairs = [(k + 1, k) for k in range(40)] + [(50, 50), (None, 3), (60, 61), (61, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, 60: 60, 61: 60}


def test_a_step_of_components_reads_the_joined_edges_once(spark):
    edges = spark.createDataFrame([(5, 2), (5, 3), (9, 5), (7, 6)], "a long, b long")
    moved = _to_smallest(edges, F.lit(True))
    assert sorted(map(tuple, moved.collect())) == [(3, 2), (5, 2), (7, 6), (9, 5)]
    assert "Union" not in moved._jdf.queryExecution().executedPlan().toString()


def test_tree_links_what_brute_force_links():
    rng = np.random.default_rng(7)
    base = [rng.integers(0, 2 ** 64, n, dtype=np.uint64) for n in (3, 20, 60, 200)]
    sets = []
    for k in range(160):
        own = base[k % 4].copy()
        own[rng.integers(0, len(own), rng.integers(0, len(own) // 6 + 1))] = rng.integers(0, 2 ** 64, dtype=np.uint64)
        sets.append(np.unique(own))
    edges = [(i, j) for i in range(160) for j in range(i) if alike(set(sets[i].tolist()), set(sets[j].tolist()), 85)]
    assert components(list(range(160)), links(sets, 85)) == components(list(range(160)), edges)


def test_paragraphs_equal_brute_force(spark):
    passages = [sentence(k, 60) for k in range(6)]
    rows = [(k, "\n".join([sentence(1000 + k, 45), passages[k % 6] if k % 2 else changed(passages[k % 6], k, 0.02), "short line"]))
            for k in range(30)] + [(100 + k, t) for k, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in rows], "doc_id long, text string, n_chars long, first string")
    sets = {(i, k): shingle_set(line, 5) for i, t in rows for k, line in enumerate((t or "").split("\n")) if len(line.split()) >= 40}
    label = components(list(sets), [(x, y) for x in sets for y in sets if x < y and alike(sets[x], sets[y], 80)])
    removed = {x for x in sets if label[x] != x}
    assert removed and removed == {(r.doc_id, r.paragraph) for r in repeated_paragraphs(docs).where("repeated").collect()}
    left = {r.doc_id: r for r in without_repetitions(docs).collect()}
    for i, text in rows:
        kept = text if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in removed)
        assert left[i].text == kept and left[i].n_chars == len(kept or "") and left[i].first == "x"


def test_bands_reach_their_recall():
    bands, hashes = band_shape(0.8, 0.9999, 48)
    assert bands * hashes <= 48 and 1 - (1 - 0.8 ** hashes) ** bands >= 0.9999
    with pytest.raises(ValueError):
        band_shape(0.1, 0.9999, 8)
