"""Surges decided exactly, and the daily pair summary as files land, land again and change."""

from __future__ import annotations

import glob
from datetime import datetime, timedelta, timezone

from landing import fresh_dir
from streamtally.plans.actors import add_to_pair_summary, read_pair_summary, surges

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_hours_at_exactly_three_deviations_do_not_surge(spark):
    # Made-up counts: 12 hours of 4 and 12 of 8 have a mean of 6 and a deviation of 2, so a surge is over 12.
    rows = [(key, T0 + timedelta(hours=h, seconds=k)) for key, last in (("at", 12), ("above", 13))
            for h, n in enumerate([4, 8] * 12 + [last]) for k in range(n)]
    rows += [("new", T0 + timedelta(hours=24))] * 10 + [("few", T0 + timedelta(hours=24))] * 9 + [("early", T0 + timedelta(hours=23))] * 99
    found = surges(spark.createDataFrame(rows, "partition_key string, arrived_at timestamp")).collect()
    assert sorted(map(tuple, found)) == [("above", "2026030300", 13, 6.0, 2.0), ("new", "2026030300", 10, 0.0, 0.0)]


def test_pair_summary_follows_its_files(spark):
    path = fresh_dir()

    def line(day, source, events, tone):
        return "\t".join(["202603" + day, source, "B", "010", str(events), "1", "1", tone, *["x"] * 9]) + "\n"

    def land(batch_id, **files):
        rows = [(name, k, text) for name, lines in files.items() for k, text in enumerate(lines, 1)]
        add_to_pair_summary(spark.createDataFrame(rows, "file_name string, line_no long, line string"), path, batch_id)
        return {(r.event_date.day, r.source): (r.lines, r.events, r.avg_tone) for r in read_pair_summary(spark, path).collect()}

    def files(day):
        return set(glob.glob(f"{path}/days/event_date=2026-03-{day}/*.parquet"))

    one, two = [line("01", " a ", 2, "5"), line("02", "A", 0, "1"), "junk\n"], [line("02", "A", 3, "-1.5"), line("02", "A", 1, "2.5")]
    assert land(0, one=one) == {(1, "A"): (1, 2, 5.0), (2, "A"): (1, 0, None)}
    first, second = files("01"), files("02")
    after = {(1, "A"): (1, 2, 5.0), (2, "A"): (3, 4, -0.5)}
    assert land(1, two=two) == after and files("01") == first and files("02") != second
    second = files("02")
    assert land(2, one=one, two=two) == after and files("01") == first and files("02") == second
    assert land(3, one=one[1:]) == {(2, "A"): (3, 4, -0.5)}  # the file lost its line of the first day
