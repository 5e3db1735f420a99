"""Validation rules that route bad input to quarantine with a reason.

Each rule set adds ``valid`` and ``reason`` (the first rule that fails, NULL
when none does) so that one pass splits input into a clean table and a
quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.hashing import PAYLOAD_LENGTH
from streamtally.functions.json_codec import integer_member, is_object, parse_variant, string_member
from streamtally.functions.tsv import strip_line_end

_UNSIGNED = r"^[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def line_problems(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``valid`` and ``reason`` for raw event lines.

    After removing one final ``\\n`` and then one final ``\\r`` the line must
    have exactly 17 tab-separated pieces ('field_count'), a real
    ``yyyyMMdd`` Date ('date'), non-empty Source and Target ('actor'), a
    CAMEOCode of 3 or 4 digits ('cameo'), unsigned integer NumEvents,
    NumArts and QuadClass with QuadClass 1 to 4, and a decimal Goldstein
    from -10 to 10 ('number').  Geo fields are not checked.
    """
    f = F.split(strip_line_end(F.col(line)), "\t", -1)

    def piece(i: int) -> Column:
        return F.get(f, i)

    date_ok = piece(0).rlike(r"^[0-9]{8}\z") & F.try_to_date(piece(0), "yyyyMMdd").isNotNull()
    quad = piece(6)
    numbers_ok = (piece(4).rlike(_UNSIGNED) & piece(5).rlike(_UNSIGNED) & quad.rlike(_UNSIGNED)
                  & quad.try_cast("decimal(38,0)").between(1, 4)
                  & piece(7).rlike(_DECIMAL) & piece(7).try_cast("double").between(-10.0, 10.0))
    reason = (F.when(F.size(f) != 17, F.lit("field_count"))
              .when(~date_ok, F.lit("date"))
              .when((piece(1) == "") | (piece(2) == ""), F.lit("actor"))
              .when(~piece(3).rlike(r"^[0-9]{3,4}\z"), F.lit("cameo"))
              .when(~numbers_ok, F.lit("number")))
    return lines.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def record_problems(records: DataFrame, data: str = "data", stream: str = "stream_name") -> DataFrame:
    """Add ``valid`` and ``reason`` for stream payloads.

    'not_json' when the payload is not a JSON object; for ``news-events``
    'no_target' unless member Target is a non-empty string; for
    ``random-events`` 'bad_payload' unless member id is an integer and member
    data is exactly 32 symbols from A-Z and 0-9.  Other streams are not
    checked further.
    """
    parsed = records.withColumn("_v", parse_variant(F.col(data)))
    v = F.col("_v")
    target = string_member(v, "Target")
    payload_re = r"^[A-Z0-9]{%d}\z" % PAYLOAD_LENGTH
    payload_ok = integer_member(v, "id").isNotNull() & F.coalesce(string_member(v, "data").rlike(payload_re), F.lit(False))
    reason = (F.when(~is_object(v), F.lit("not_json"))
              .when((F.col(stream) == "news-events") & F.coalesce(target == "", F.lit(True)), F.lit("no_target"))
              .when((F.col(stream) == "random-events") & ~payload_ok, F.lit("bad_payload")))
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_v")
