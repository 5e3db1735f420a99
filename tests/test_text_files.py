"""Reading landed event files keeps every line, its ending and its number."""

from __future__ import annotations

import os
import re
import time

from landing import fresh_dir
from streamtally.sources.text_files import event_file_stream, read_event_files
from streamtally.streaming.runner import await_backlog

# File contents made up for the test: CRLF endings, blank lines, no final newline.
FILES = {
    "day1/a.tsv": "Date\tSource\tTarget\n20260301\tA\tB\n\n20260301\tC\tD\n",
    "day1/b.tsv": "20260301\tE\tF\r\n20260301\tG\tH\r\n",
    "day2/c.tsv": "x\ty\tz",
    "day2/skip.txt": "not an event file\n",
}


def _write(root):
    for i, (name, text) in enumerate(FILES.items()):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))


def _expected():
    out = []
    for name, text in FILES.items():
        if not name.endswith(".tsv"):
            continue
        # Event lines end only at a line feed (a lone carriage return does not end one).
        pieces, cur = [], ""
        for ch in text:
            cur += ch
            if ch == "\n":
                pieces.append(cur)
                cur = ""
        if cur:
            pieces.append(cur)
        out += [(name, i + 1, p) for i, p in enumerate(pieces)]
    return sorted(out)


def test_batch_read_keeps_lines_whole(spark):
    root = fresh_dir()
    _write(root)
    got = read_event_files(spark, root, root=root).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == _expected()
    assert all(r.file_modified_at is not None for r in got)


def test_stream_read_takes_every_file_once(spark):
    root = fresh_dir()
    _write(root)
    out = fresh_dir()
    lines = event_file_stream(spark, os.path.join(root, "day1"), root=root, max_files_per_trigger=1)
    q = (lines.writeStream.format("parquet").option("path", f"{out}/t").option("checkpointLocation", f"{out}/cp")
         .trigger(availableNow=True).start())
    await_backlog(q)
    got = spark.read.parquet(f"{out}/t").collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == [e for e in _expected() if e[0].startswith("day1")]


def test_landing_listing_round_trip(spark, tiny_dir):
    """Files rebuilt from a landing listing read back as the same lines."""
    import pandas as pd
    listing = pd.read_parquet(os.path.join(tiny_dir, "news_lines.parquet"))
    listing = listing.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    root = fresh_dir()
    for name, grp in listing.groupby("file_name"):
        assert list(grp["line_no"]) == list(range(1, len(grp) + 1))
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(grp["line"]))
    got = read_event_files(spark, root, root=root).toPandas()
    want = sorted(zip(listing["file_name"], listing["line_no"], listing["line"]))
    assert sorted(zip(got["file_name"], got["line_no"], got["line"])) == want


def test_a_file_of_several_splits_keeps_its_line_numbers_and_ends(spark):
    root = fresh_dir()
    texts = {"a.tsv": "".join(f"{k}\t{'é' * (k % 50)}\r\n" for k in range(3000)), "b.tsv": "\n" * 700 + "end",
             "c.tsv": "\ufeffx\ny\n", "d.tsv": "\ufeffx\ny", "e.tsv": ""}
    for name, text in texts.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "4000")
        lines = read_event_files(spark, root, root=root)
        assert lines.rdd.getNumPartitions() > 20
        got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == sorted((n, k, line) for n, t in texts.items() for k, line in enumerate(re.findall(r"[^\n]*\n|[^\n]+", t), 1))
