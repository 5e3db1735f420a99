"""Tab-separated news event lines.

A news event line holds up to 17 tab-separated fields.  Parsing is
deliberately literal: every ``\\n`` is deleted, the rest is split at each tab,
pieces are paired with the field names in order, extra pieces are dropped,
missing ones are NULL and nothing is trimmed, unquoted or cast.  Spark's CSV
reader would merge quoted fields, drop blank lines and strip ``\\r``, so the
split is written with ``split`` and ``get``, which also never fail on short
rows in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 17 field names of a news event line, in file order.
EVENT_FIELDS = [
    "Date", "Source", "Target", "CAMEOCode", "NumEvents", "NumArts", "QuadClass", "Goldstein",
    "SourceGeoType", "SourceGeoLat", "SourceGeoLong",
    "TargetGeoType", "TargetGeoLat", "TargetGeoLong",
    "ActionGeoType", "ActionGeoLat", "ActionGeoLong",
]

# The header line some files start with: the field names joined by tabs.
HEADER_LINE = "\t".join(EVENT_FIELDS)

INT_FIELDS = ["NumEvents", "NumArts", "QuadClass", "SourceGeoType", "TargetGeoType", "ActionGeoType"]
DOUBLE_FIELDS = ["Goldstein", "SourceGeoLat", "SourceGeoLong", "TargetGeoLat", "TargetGeoLong",
                 "ActionGeoLat", "ActionGeoLong"]

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_EIGHT_DIGITS = r"^[0-9]{8}$"


def split_line(line: Column) -> Column:
    """Array of the tab-separated pieces of ``line`` with every ``\\n`` deleted."""
    return F.split(F.replace(line, F.lit("\n"), F.lit("")), "\t", -1)


def event_field_columns(pieces: Column) -> list[Column]:
    """The 17 named fields taken from an array of pieces (NULL when absent)."""
    return [F.get(pieces, i).alias(name) for i, name in enumerate(EVENT_FIELDS)]


def parse_events(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` followed by the 17 text fields parsed from ``line``."""
    keep = list(keep or [])
    pieces = df.select(*keep, split_line(F.col(line)).alias("_pieces"))
    return pieces.select(*keep, *event_field_columns(F.col("_pieces")))


def strip_final_line_feed(line: Column) -> Column:
    """``line`` without one final ``\\n``; a carriage return before it stays."""
    return F.regexp_replace(line, r"\n\z", "")


def strip_line_end(line: Column) -> Column:
    """``line`` without one final ``\\n`` and then one final ``\\r``."""
    return F.regexp_replace(F.regexp_replace(line, r"\n\z", ""), r"\r\z", "")


# White space ignored around numbers: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = " \t\n\x0b\f\r"


def _trimmed(c: Column) -> Column:
    return F.trim(c, F.lit(_SPACE))


def typed_int(c: Column) -> Column:
    """INT when the trimmed text is an optionally signed integer, else NULL."""
    t = _trimmed(c)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def typed_double(c: Column) -> Column:
    """DOUBLE when the trimmed text is a plain decimal number, else NULL."""
    t = _trimmed(c)
    return F.when(t.rlike(_DOUBLE_PATTERN), t.try_cast("double"))


def typed_date(c: Column) -> Column:
    """DATE when the text is exactly 8 digits ``yyyyMMdd`` forming a real date."""
    return F.when(c.rlike(_EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))


def typed_events(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Give parsed event fields their natural types; misfits become NULL."""
    cols = [F.col(k) for k in keep]
    for name in EVENT_FIELDS:
        if name == "Date":
            cols.append(typed_date(F.col(name)).alias(name))
        elif name in INT_FIELDS:
            cols.append(typed_int(F.col(name)).alias(name))
        elif name in DOUBLE_FIELDS:
            cols.append(typed_double(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return parsed.select(*cols)
