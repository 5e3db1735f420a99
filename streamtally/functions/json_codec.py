"""JSON encoding and strict decoding of event payloads.

Encoding uses ``to_json`` over a struct, which omits NULL fields, so a short
line's missing fields are absent keys rather than nulls.

Decoding must tell a string member from a number, keep unreadable payloads
and never fail.  ``from_json`` turns a number into its text, so payloads are
parsed once into a ``VARIANT`` with ``try_parse_json`` and every member is
type-checked before it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.tsv import EVENT_FIELDS

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def encode_json(fields: list[str]) -> Column:
    """JSON object of the non-NULL ``fields``, name to value."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


def parse_variant(text: Column) -> Column:
    """``text`` as a VARIANT, NULL when it is not one JSON value and nothing else.

    The JSON parser stops after the first value, so the text is parsed as the
    first element of an array that must end with a marker right after it.
    Of a name that an object repeats, the last value counts; Spark rejects
    such objects unless the session allows them, so this allows them there.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", True)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end~"]')))
    ends = F.try_variant_get(whole, "$[1]", "string") == "~end~"
    alone = F.variant_get(whole, "$[2]", "variant").isNull()
    return F.when(ends & alone, F.variant_get(whole, "$[0]", "variant"))


def variant_kind(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``OBJECT<...>``, ``STRING``, ...)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant") if path != "$" else v)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (NULL input gives false)."""
    return F.coalesce(variant_kind(v).startswith("OBJECT"), F.lit(False))


def _member_path(name: str) -> str:
    return "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"


def string_member(v: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string, else NULL.

    A member is a string exactly when its JSON text starts with a quote;
    that test is cheaper than naming the member's type.
    """
    member = F.variant_get(v, _member_path(name), "variant")
    return F.when(F.to_json(member).startswith('"'), F.variant_get(member, "$", "string"))


def integer_member(v: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON integer that fits a BIGINT, else NULL."""
    path = _member_path(name)
    return F.when(variant_kind(v, path).isin(_INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))


def decode_event_columns(v: Column) -> list[Column]:
    """The 17 news fields, ``id``, ``payload`` and ``corrupt`` of a parsed payload.

    ``v`` is the payload as a VARIANT (see :func:`parse_variant`), selected as
    its own column first so that each payload is parsed once.  ``corrupt`` is
    true when the payload is not a JSON object; all other columns are then
    NULL.
    """
    obj = is_object(v)
    cols = [F.when(obj, string_member(v, name)).alias(name) for name in EVENT_FIELDS]
    cols.append(F.when(obj, integer_member(v, "id")).alias("id"))
    cols.append(F.when(obj, string_member(v, "data")).alias("payload"))
    cols.append((~obj).alias("corrupt"))
    return cols


def decode_payloads(df: DataFrame, data: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the decoded event fields of JSON column ``data``.

    Same result as :func:`decode_event_columns`, in three projections: the
    payload is parsed once, each member is taken out once, and each member is
    then type-checked and read, so no member is extracted twice.
    """
    members = ["data" if n == "payload" else n for n in EVENT_FIELDS + ["payload"]]
    parsed = df.select(*keep, parse_variant(F.col(data)).alias("_v"))
    taken = parsed.select(*keep, "_v", *[F.variant_get("_v", _member_path(m), "variant").alias("_m_" + m)
                                         for m in members])
    obj = is_object(F.col("_v"))

    def string_of(m: str) -> Column:
        c = F.col("_m_" + m)
        return F.when(F.to_json(c).startswith('"'), F.variant_get(c, "$", "string"))

    cols = [F.when(obj, string_of(n)).alias(n) for n in EVENT_FIELDS]
    cols.append(F.when(obj, integer_member(F.col("_v"), "id")).alias("id"))
    cols.append(F.when(obj, string_of("data")).alias("payload"))
    cols.append((~obj).alias("corrupt"))
    return taken.select(*keep, *cols)
