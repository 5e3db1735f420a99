"""Passages that repeat inside longer lines, across lines and between unlike texts."""

from __future__ import annotations

import re

from streamtally.llm.passages import repeated_passages, without_repeated_passages

from .texts import ODD_TEXTS, sentence


def wrapped(text: str, every: int) -> str:
    words = text.split()
    return "\n".join(" ".join(words[k:k + every]) for k in range(0, len(words), every))


def common_run(x: list[str], y: list[str]) -> int:
    """The longest run of words that two texts share."""
    best, ends = 0, {}
    places = {}
    for j, w in enumerate(y):
        places.setdefault(w, []).append(j)
    for w in x:
        ends = {j: ends.get(j - 1, 0) + 1 for j in places.get(w, [])}
        best = max(best, *ends.values(), 0) if ends else best
    return best


def test_finds_passages_wherever_they_stand(spark):
    rows = []
    for k in range(40):
        passage = sentence(k, 51 + k % 30)
        own = [sentence(1000 + 3 * k + j, 30 + k) for j in range(3)]
        rows += [(3 * k, f"{own[0]} {passage} {sentence(5000 + k, 20)}"), (3 * k + 1, f"{own[1]}\n{wrapped(passage.upper(), 7)}\n{sentence(6000 + k, 20)}"),
                 (3 * k + 2, own[2] + " " + " ".join(passage.split()[:30]))]
    rows += [(1000 + k, t) for k, t in enumerate(ODD_TEXTS)] + [(None, rows[0][1]), (0, rows[0][1])]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in rows], "doc_id long, text string, n_chars long, first_word string")
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found if r.repeated} == {3 * k + 1 for k in range(40)}
    assert {r.doc_id for r in found if not r.repeated} == {3 * k for k in range(40)}
    words = {i: (t or "").lower().split() for i, t in rows if i is not None}
    for r in found:
        if r.repeated:
            assert common_run(words[r.doc_id], words[r.doc_id - 1]) >= r.n_words >= 35
    left = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    for i, text in rows[:-2]:
        cut = [r for r in found if r.repeated and r.doc_id == i]
        if cut:
            kept = [w for k, w in enumerate(text.split()) if not any(r.first_word <= k < r.first_word + r.n_words for r in cut)]
            assert left[i].text.split() == kept and common_run(left[i].text.lower().split(), words[i - 1]) < 35
        else:
            assert left[i].text == text
        assert left[i].n_chars == len(left[i].text or "") and left[i].first_word == "x"
    assert without_repeated_passages(docs).count() == len(rows)


def test_a_text_that_repeats_itself_keeps_its_first_part(spark):
    passage = sentence(1, 90)
    docs = spark.createDataFrame([(1, f"{passage} {passage}"), (2, "")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert left[1].startswith(passage) and len(left[1].split()) < 110 and left[2] == ""


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(docs).count() == without_repeated_passages(docs).count() == 0


def python_workers(plan: str) -> int:
    """The most Python workers that one task of a printed plan needs at a time."""
    above, most = [], 0
    for line in plan.splitlines():
        indent, name = re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w*)", line).groups()
        above = [(depth, workers) for depth, workers in above if depth < len(indent)]
        workers = 0 if name.endswith("Exchange") else (above[-1][1] if above else 0) + (name == "MapInArrow")
        above.append((len(indent), workers))
        most = max(most, workers)
    return most


def test_cutting_needs_one_python_worker_a_task(spark, capsys):
    passage = sentence(1, 60)
    docs = spark.createDataFrame([(k, f"{sentence(10 + k, 20)} {passage}") for k in range(4)], "doc_id long, text string")
    without_repeated_passages(docs).explain()
    assert python_workers(capsys.readouterr().out) == 1
