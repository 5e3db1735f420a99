"""Bounded-memory summaries.

:func:`heavy_hitters` finds the keys holding at least a given share of each
group's rows in one pass with the Misra-Gries summary.  Every task keeps at
most ``counters`` keys per group: it counts an Arrow batch exactly, adds the
counts to its summary and, when the summary grows beyond ``counters`` keys,
subtracts the (counters+1)-th largest count from all and drops the keys that
reach zero.  Each kept count underestimates the true count by at most
``rows / (counters + 1)`` for the rows that task saw, so the summed summaries
of all tasks underestimate by at most ``N / (counters + 1)`` for a group of N
rows.  Only the summaries (at most ``counters`` rows per task and group) are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from streamtally.session import ship_package


def _reduce(summary: dict, counters: int) -> dict:
    if len(summary) <= counters:
        return summary
    counts = np.fromiter(summary.values(), dtype=np.int64, count=len(summary))
    cut = np.partition(counts, len(counts) - counters - 1)[len(counts) - counters - 1]
    return {k: c - cut for k, c in summary.items() if c > cut}


def heavy_hitters(df: DataFrame, group: str, key: str, min_share: float = 0.01,
                  max_exclusive_share: float = 0.005, counters: int | None = None) -> DataFrame:
    """Keys with at least ``min_share`` of their group's rows, with ``est_share``.

    Every key at or above ``min_share`` is returned; no key below
    ``max_exclusive_share`` is.  ``est_share`` errs by at most
    ``1 / (counters + 1)``; the default number of counters keeps that
    within a tenth of ``max_exclusive_share``.
    """
    ship_package(df.sparkSession)
    if counters is None:
        counters = int(np.ceil(10.0 / max_exclusive_share))
    bound = 1.0 / (counters + 1)
    threshold = (min_share + max_exclusive_share) / 2.0
    schema = StructType([StructField("_group", StringType()), StructField("_key", StringType()),
                         StructField("_count", LongType()), StructField("_rows", LongType()),
                         StructField("_is_total", BooleanType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict = {}
        rows: dict = {}
        for b in batches:
            if len(b) == 0:
                continue
            counts = b.groupby(["_group", "_key"], dropna=False, sort=False).size()
            for (g, k), c in counts.items():
                s = summaries.setdefault(g, {})
                s[k] = s.get(k, 0) + int(c)
            for g, c in b.groupby("_group", dropna=False, sort=False).size().items():
                rows[g] = rows.get(g, 0) + int(c)
            for g in list(summaries):
                summaries[g] = _reduce(summaries[g], counters)
        out = []
        for g, s in summaries.items():
            out.append((g, None, 0, rows[g], True))
            out.extend((g, k, c, 0, False) for k, c in s.items())
        if out:
            yield pd.DataFrame(out, columns=["_group", "_key", "_count", "_rows", "_is_total"])

    parts = df.select(F.col(group).cast("string").alias("_group"),
                      F.col(key).cast("string").alias("_key")).mapInPandas(summarise, schema)
    merged = parts.groupBy("_group", "_key", "_is_total").agg(
        F.sum("_count").alias("_c"), F.sum("_rows").alias("_r"))
    per_group = Window.partitionBy("_group")
    # Report the middle of the error band [c, c + N / (counters + 1)].
    est = (F.col("_c") / F.sum("_r").over(per_group)) + F.lit(bound / 2.0)
    return (merged.withColumn("est_share", est).where(~F.col("_is_total"))
            .select(F.col("_group").alias(group), F.col("_key").alias(key), "est_share")
            .where(F.col("est_share") >= threshold))
