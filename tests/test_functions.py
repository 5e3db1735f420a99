"""Parsing, JSON, hashing and time keys on small hand-built rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from streamtally.functions.hashing import random_key, synthetic_payload
from streamtally.functions.json_codec import decode_event_columns, encode_json, parse_variant
from streamtally.functions.timekeys import minute_key
from streamtally.functions.tsv import EVENT_FIELDS, parse_events, typed_events
from streamtally.operators.validation import line_problems

# Ragged lines, made up for the test: every case of the parsing rules.
RAGGED = [
    ("complete", "a\tb\tc\n"),
    ("empty_field", "a\t\tc\n"),
    ("short", "a\n"),
    ("blank", "\n"),
    ("long", "\t".join(str(i) for i in range(20)) + "\n"),
    ("quotes", '"a\tb"\tc\n'),
    ("crlf", "a\tb\tc\r\n"),
    ("no_final_newline", "x\ty\tz"),
    ("inner_newline", "a\nb\tc\n"),
]


def _parse(spark, rows):
    df = spark.createDataFrame(rows, "case string, line string")
    return {r["case"]: r for r in parse_events(df, keep=["case"]).collect()}


def test_ragged_lines_follow_the_literal_split(spark):
    got = _parse(spark, RAGGED)
    first_four = {
        "complete": ("a", "b", "c", None), "empty_field": ("a", "", "c", None), "short": ("a", None, None, None),
        "blank": ("", None, None, None), "long": ("0", "1", "2", "3"), "quotes": ('"a', 'b"', "c", None),
        "crlf": ("a", "b", "c\r", None), "no_final_newline": ("x", "y", "z", None), "inner_newline": ("ab", "c", None, None)}
    assert {case: tuple(row[name] for name in EVENT_FIELDS[:4]) for case, row in got.items()} == first_four
    assert got["long"][EVENT_FIELDS[16]] == "16"
    assert got["blank"]["Date"] == "" and got["blank"]["Source"] is None
    assert got["crlf"]["Target"] == "c\r"
    assert got["quotes"]["Date"] == '"a' and got["quotes"]["Source"] == 'b"'


def test_typed_view_turns_misfits_into_null(spark):
    line = "\t".join(["20260230", "A", "B", "010", " 7\r", "n/a", "+3", "-2.", "1", "45", ".5",
                      "x", "1e5", "", "0", "-0.0", "NaN"])
    df = spark.createDataFrame([(line,)], "line string")
    r = typed_events(parse_events(df), keep=[]).collect()[0]
    assert r["Date"] is None and r["CAMEOCode"] == "010"
    assert r["NumEvents"] == 7 and r["NumArts"] is None and r["QuadClass"] == 3
    assert r["Goldstein"] == -2.0 and r["SourceGeoLat"] == 45.0 and r["SourceGeoLong"] == 0.5
    assert r["TargetGeoType"] is None and r["TargetGeoLat"] is None and r["TargetGeoLong"] is None
    assert r["ActionGeoType"] == 0 and r["ActionGeoLong"] is None


def test_json_round_trip_keeps_every_character(spark):
    # Field values made up for the test, with control and non-ASCII characters.
    line = "2026é\t\"q\"\\\t\x01\x1f\tZ\r"
    df = spark.createDataFrame([(line,)], "line string")
    enc = parse_events(df).select(encode_json(EVENT_FIELDS).alias("v")).collect()[0]["v"]
    assert json.loads(enc) == {"Date": "2026é", "Source": '"q"\\', "Target": "\x01\x1f", "CAMEOCode": "Z\r"}
    back = spark.createDataFrame([(enc,)], "data string").select(parse_variant(F.col("data")).alias("_v"))
    row = back.select(*decode_event_columns(F.col("_v"))).collect()[0]
    assert [row[n] for n in EVENT_FIELDS[:4]] == line.split("\t")[:4] and row["corrupt"] is False


def test_decoding_is_strict_about_types_and_never_fails(spark):
    rows = [('{"Target": 5, "id": "7", "data": "x"}',), ('{"Target": "A", "id": 7}',), ("[1, 2]",),
            ('{"Target": "A"',), ('"text"',), ('{"id": 7.0}',), ('{"id": 99999999999999999999}',)]
    df = spark.createDataFrame(rows, "data string").select("data", parse_variant(F.col("data")).alias("_v"))
    got = {r["data"]: r for r in df.select("data", *decode_event_columns(F.col("_v"))).collect()}
    assert got[rows[0][0]]["Target"] is None and got[rows[0][0]]["id"] is None and got[rows[0][0]]["payload"] == "x"
    assert got[rows[1][0]]["Target"] == "A" and got[rows[1][0]]["id"] == 7
    for bad in (rows[2][0], rows[3][0], rows[4][0]):
        assert got[bad]["corrupt"] is True and got[bad]["Target"] is None
    assert got[rows[5][0]]["id"] is None and got[rows[6][0]]["id"] is None


def test_synthetic_payload_and_random_key_are_reproducible(spark):
    df = spark.range(0, 100).select(F.col("id"), synthetic_payload(F.col("id")).alias("data"),
                                    random_key(F.col("id")).alias("key"))
    got = {r["id"]: r for r in df.collect()}
    assert got[0]["data"] == "UNQJ2I6UME5OF706DYWSK5QA3AVWZ8RQ"
    assert got[1]["data"] == "H3OD0A3XYQ8MTD55FCVWIL0580C1ZPJJ"
    assert got[0]["key"] == 821 and got[1]["key"] == 283
    assert len({r["key"] for r in got.values()}) == 94
    assert all(0 <= r["key"] <= 1000 for r in got.values())
    again = {r["id"]: r["data"] for r in df.repartition(7).collect()}
    assert again == {k: v["data"] for k, v in got.items()}


def test_synthetic_payload_builds_the_hashed_text_of_an_event_once(spark):
    import hashlib
    ids = [None, 0, -7, 2 ** 63 - 1]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").select("id", synthetic_payload(F.col("id"), seed=5, length=12).alias("data"))

    def symbol(event_id, i):
        text = ":".join(str(x) for x in (5, event_id, i) if x is not None)
        return "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"[int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 36]

    assert {r.id: r.data for r in df.collect()} == {x: "".join(symbol(x, i) for i in range(1, 13)) for x in ids}
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("concat_ws") < plan.index("lambdafunction")


def test_minute_key_is_utc_whatever_the_session_zone(spark):
    ts = datetime(2026, 3, 3, 6, 29, 48, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(minute_key(df, "t").alias("m")).collect()[0]["m"] == "202603030629"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_line_validation_reports_the_first_failing_rule(spark):
    good = "\t".join(["20260303", "A", "B", "0101", "1", "2", "4", "-10.0"] + ["1"] * 9)
    rows = [
        ("good", good + "\r\n"),
        ("fields", "a\tb\n"),
        ("date", good.replace("20260303", "20260230")),
        ("actor", good.replace("\tA\t", "\t\t")),
        ("cameo", good.replace("0101", "01")),
        ("quad", good.replace("\t4\t", "\t5\t")),
        ("gold", good.replace("-10.0", "-10.5")),
    ]
    df = spark.createDataFrame(rows, "case string, line string")
    got = {r["case"]: r["reason"] for r in line_problems(df).collect()}
    assert got == {"good": None, "fields": "field_count", "date": "date", "actor": "actor", "cameo": "cameo",
                   "quad": "number", "gold": "number"}


def test_hash_hex_to_decimal_is_exact(spark):
    import hashlib
    import random
    from streamtally.functions.hashing import hex_to_decimal
    rng = random.Random(11)
    vals = ["0" * 32, "f" * 32, "0" * 31 + "1", "1" + "0" * 31, "8ac7230489e80000" + "0" * 16]
    vals += [hashlib.md5(str(rng.random()).encode()).hexdigest() for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "h string")
    got = df.select("h", hex_to_decimal(F.col("h")).alias("d")).collect()
    assert all(r.d == str(int(r.h, 16)) for r in got)


def test_hash_hex_to_decimal_needs_no_decimal_arithmetic(spark):
    from streamtally.functions.hashing import hex_to_decimal
    # Texts made up for the test: a missing one, too short ones and one without hex digits.
    df = spark.createDataFrame([(None,), ("",), ("12",), ("z" * 32,), ("0" * 24 + "3b9aca00",)], "h string").select(
        "h", hex_to_decimal(F.col("h")).alias("d"))
    assert {r.h: r.d for r in df.collect()} == {
        None: None, "": None, "12": None, "z" * 32: "0", "0" * 24 + "3b9aca00": "1000000000"}
    assert "decimal(" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_payload_comparison_is_exact(spark):
    from streamtally.plans.publish import payload_matches_line
    # Payloads made up for the test, against the line "a<TAB>b<TAB>c".
    cases = [
        ('{"Target": "c", "Date": "a", "Source": "b"}', True),
        ('{"Date":"\\u0061","Source":"b","Target":"c"}', True),
        ('{"Date": "a", "Source": "b", "Target": "c", "x": "y"}', False),
        ('{"Date": "a", "Source": "b"}', False),
        ('{"Date": "a", "Source": "b", "Target": null}', False),
        ('{"Date": "a", "Source": "b", "Target": "c "}', False),
        ('{"Date": "a", "Source": "b", "Target": "c"', False),
        ('["a", "b", "c"]', False),
    ]
    df = spark.createDataFrame([(d, "a\tb\tc\n") for d, _ in cases] + [('{"Date": "a", "Source": "b", "Target": 5}', None)],
                               "data string, line string")
    got = [r.m for r in df.select(payload_matches_line(F.col("data"), F.col("line")).alias("m")).collect()]
    assert got == [want for _, want in cases] + [False]
    numbers = spark.createDataFrame([('{"Date": "a", "Source": "b", "Target": 5}', "a\tb\t5")], "data string, line string")
    assert numbers.select(payload_matches_line(F.col("data"), F.col("line"))).first()[0] is False


def test_payload_decoding_in_steps_equals_column_decoding(spark):
    from streamtally.functions.json_codec import decode_payloads
    rows = [('{"Target": 5, "id": "7", "data": "x"}',), ('{"Target": "A", "id": 7, "data": "QQ"}',), ("[1, 2]",),
            ('{"Target": "A"',), ('"text"',), ('{"Date": "", "Source": null, "o": {"Target": "y"}}',)]
    df = spark.createDataFrame(rows, "data string")
    stepped = sorted(map(tuple, decode_payloads(df, "data", ["data"]).collect()), key=str)
    columns = sorted(map(tuple, df.select("data", parse_variant(F.col("data")).alias("_v"))
                         .select("data", *decode_event_columns(F.col("_v"))).collect()), key=str)
    assert stepped == columns


def test_a_repeated_name_is_valid_in_a_plain_session(spark):
    from streamtally.functions.json_codec import decode_payloads

    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    df = spark.createDataFrame([('{"data": "a", "id": 1, "data": "b"}',), ('{"id": 2} more',)], "data string")
    found = decode_payloads(df, "data", []).select("id", "payload", "corrupt").collect()
    assert [tuple(row) for row in found] == [(1, "b", False), (None, None, True)]
