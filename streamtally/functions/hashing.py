"""Reproducible hashing: random keys, synthetic payloads and routing hashes.

``h(a, b, ...)`` is the unsigned integer given by the first 8 hex digits of the
MD5 of the arguments written in decimal and joined by ``:``.  It replaces
unseeded randomness, so a value maps to the same key or payload in every run
and under any partitioning.  Everything here is a JVM-side column expression
except the conversion of shard-map boundaries from decimal text to hex, a
pandas function over a table of a few rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Symbols of a synthetic payload: A to Z followed by 0 to 9.
PAYLOAD_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
PAYLOAD_LENGTH = 32
DEFAULT_SEED = 42
RANDOM_KEY_SPACE = 1001  # keys 0 to 1000 inclusive
CONSTANT_KEY = "one-key"


def h(*args: Column) -> Column:
    """First 32 bits of ``md5(concat_ws(':', args))`` as a BIGINT."""
    return _first_bits(F.concat_ws(":", *[a.cast("string") for a in args]))


def _first_bits(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def random_key(value: Column, seed: int = DEFAULT_SEED, space: int = RANDOM_KEY_SPACE) -> Column:
    """Reproducible uniform key ``h(seed, value) mod space``."""
    return F.pmod(h(F.lit(seed), value), F.lit(space))


def synthetic_payload(event_id: Column, seed: int = DEFAULT_SEED, length: int = PAYLOAD_LENGTH) -> Column:
    """``length`` symbols; symbol i is ``h(seed, id, i) mod 36`` of the alphabet."""
    alphabet = F.array(*[F.lit(c) for c in PAYLOAD_ALPHABET])
    # All symbols of an event hash the same text up to their position, so it is built once.
    start = F.concat(F.concat_ws(":", F.lit(str(seed)), event_id.cast("string")), F.lit(":"))

    def symbol(start: Column, position: Column) -> Column:
        number = _first_bits(F.concat(start, (position + 1).cast("string")))
        return F.get(alphabet, (number % len(PAYLOAD_ALPHABET)).cast("int"))

    return F.array_join(F.transform(F.array_repeat(start, length), symbol), "")


def routing_hash_hex(partition_key: Column) -> Column:
    """MD5 of the key's UTF-8 bytes as 32 lowercase hex digits.

    Fixed-width hex compares as text exactly as the 128-bit integers compare
    as numbers, so hash ranges can be matched without leaving the JVM.
    """
    return F.md5(partition_key.cast("string"))


# Powers of two of the four 32-bit limbs of a 128-bit number (2**96, 2**64, 2**32 and 1),
# each in groups of nine decimal digits, the lowest group first.
_LIMB_POWERS = [[2 ** bits // 10 ** (9 * group) % 10 ** 9 for group in range(4)] for bits in (96, 64, 32, 0)]


def hex_to_decimal(hex_text: Column) -> Column:
    """32 hex digits (a 128-bit unsigned number) as decimal text, exactly, on the JVM.

    The number is the sum of its 32-bit limbs times their powers of two, added
    up by groups of nine decimal digits, with a carry from group to group.  No
    sum exceeds 7 * 10**18, so BIGINT holds them all; DECIMAL arithmetic takes
    several times as long.
    """
    limbs = [F.conv(F.substring(hex_text, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    carry, groups = F.lit(0), []
    for group in range(4):
        total = sum((limb * power[group] for limb, power in zip(limbs, _LIMB_POWERS) if power[group]), carry)
        groups.insert(0, F.lpad((total % 10 ** 9).cast("string"), 9, "0"))
        carry = F.call_function("div", total, F.lit(10 ** 9))
    digits = F.ltrim(F.concat(carry.cast("string"), *groups), F.lit("0"))
    return F.when(digits == "", "0").otherwise(digits)


@F.pandas_udf(StringType())
def decimal_to_hex(decimal_text: pd.Series) -> pd.Series:
    """Unsigned decimal text to 32 hex digits (NULL for anything else)."""
    def convert(s):
        if s is None or not s.isdigit():
            return None
        v = int(s)
        return format(v, "032x") if v < (1 << 128) else None
    return decimal_text.map(convert)
