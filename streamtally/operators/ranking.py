"""Distributed ranking within groups, and top-k per group.

A window ``partitionBy(group).orderBy(...)`` puts a whole group in one task.
Groups here are shards or streams, each of which may hold a large share of
all records, so neither operator ranks a whole group in one place:

* :func:`position_within` cuts each group into ``buckets`` ranges of its
  order key at approximate quantiles, ranks rows inside each (group, bucket)
  with a window, and adds the row count of all earlier buckets of the group,
  taken from a small table of per-bucket counts.  The result is the exact
  1-based position.  Its input is checkpointed once, since three passes read
  it; the session needs a checkpoint folder (``spark.checkpoint.dir``).
* :func:`top_k_per_group` keeps the best ``k`` rows of each (group, salt)
  first, where the salt spreads a group over ``spread`` tasks, and ranks the
  at most ``k * spread`` survivors of each group at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import checkpoint_root


BUCKET_ROWS = 200_000
MAX_CUTS = 10_000_000


def position_within(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                    bucket_key: Column, name: str = "position", buckets: int | None = None,
                    accuracy: int = 10_000) -> DataFrame:
    """Add ``name``, the 1-based rank of each row within its group.

    ``order_cols`` must order the rows of a group totally.  ``bucket_key`` is
    a DOUBLE that never decreases along that order (the leading order column
    as a number); it only decides where groups are cut, so rounding is
    harmless, as long as the values differ.  The number of cuts follows the
    largest group unless ``buckets`` is given.
    """
    # Three passes read the input (cuts, bucket counts, ranks): materialise it once in
    # the shared checkpoint folder rather than recompute its shuffles three times.
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("_bk", bucket_key.cast("double")).checkpoint(eager=True)
    groups, largest = keyed.groupBy(*group_cols).count().agg(F.count("*"), F.max("count")).first()
    if buckets is None:
        buckets = max(64, -(-(largest or 0) // BUCKET_ROWS))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = keyed.groupBy(*group_cols).agg(
        F.percentile_approx("_bk", fractions, accuracy).alias("_cuts"))
    if groups * buckets <= MAX_CUTS:  # a join by group would bring all rows of a group to one task
        cuts = F.broadcast(cuts)
    bucketed = keyed.join(cuts, on=group_cols, how="left").withColumn(
        "_bucket", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_bk")))
    ).drop("_cuts", "_bk")

    counts = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")

    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    ranked = bucketed.withColumn("_local", F.row_number().over(local))
    return (ranked.join(offsets, on=[*group_cols, "_bucket"], how="inner")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_offset", "_local"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    salt_col: str, name: str = "rank", spread: int = 256) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_cols`` and number them.

    ``order_cols`` must be a total order.  ``salt_col`` names a column whose
    hash spreads a group's rows over ``spread`` sub-groups (any column that
    varies within a group, such as the ranked key).
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(spread)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (survivors.drop("_salt", "_r")
            .withColumn(name, F.row_number().over(final).cast("int"))
            .where(F.col(name) <= k))
