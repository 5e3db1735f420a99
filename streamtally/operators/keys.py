"""Key builders: tag every event with the key it is counted under.

Each builder is a ``DataFrame -> DataFrame`` function that adds a ``key``
column and works on batch and streaming input alike.  :func:`key_by` takes a
user-supplied builder, either a column expression or a plain Python function
of one row (run as an Arrow-batched pandas function on the executors).
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from streamtally.functions.hashing import CONSTANT_KEY, DEFAULT_SEED, RANDOM_KEY_SPACE, random_key
from streamtally.functions.timekeys import minute_key
from streamtally.session import ship_package


def key_by_minute(df: DataFrame, time_col: str | None = None, key: str = "minute_key") -> DataFrame:
    """Add the UTC minute (``yyyyMMddHHmm``) of ``time_col`` as ``key``.

    Without ``time_col`` the minute is the processing clock,
    ``current_timestamp()``, as a consumer that stamps events on receipt.
    """
    if time_col is None:
        df = df.withColumn("_processed_at", F.current_timestamp())
        return df.withColumn(key, minute_key(df, "_processed_at")).drop("_processed_at")
    return df.withColumn(key, minute_key(df, time_col))


def key_by_random(df: DataFrame, value_col: str, key: str = "key", seed: int = DEFAULT_SEED,
                  space: int = RANDOM_KEY_SPACE) -> DataFrame:
    """Add a reproducible uniform key in ``[0, space)`` derived from ``value_col``."""
    return df.withColumn(key, random_key(F.col(value_col), seed, space))


def key_by_constant(df: DataFrame, key: str = "key", value: str = CONSTANT_KEY) -> DataFrame:
    """Tag every event with the same key, so that all events count together."""
    return df.withColumn(key, F.lit(value))


def key_by(df: DataFrame, builder: Callable[..., object], key: str = "key",
           inputs: list[str] | None = None, return_type: DataType = StringType()) -> DataFrame:
    """Add ``key`` computed by a user-supplied key builder.

    ``builder`` is either a function of the DataFrame returning a Column
    (preferred: it stays inside whole-stage codegen) or, when ``inputs`` are
    given, a plain Python function of those column values, evaluated per
    Arrow batch.
    """
    if inputs is None:
        out = builder(df)
        if not isinstance(out, Column):
            raise TypeError("a key builder without inputs must return a Column")
        return df.withColumn(key, out)

    ship_package(df.sparkSession)

    @F.pandas_udf(return_type)
    def apply(*series: pd.Series) -> pd.Series:
        return pd.Series([builder(*vals) for vals in zip(*series)], dtype=object)

    return df.withColumn(key, apply(*[F.col(c) for c in inputs]))
