"""Evaluation of page captures against dated URL lists, as the lists were when a page was fetched.

Dated entries become intervals in which a pattern is listed; an as-of join
finds the intervals that hold each capture's fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listed_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, valid_from, valid_to) from dated changes of lists.

    ``entries`` has list_name, pattern, dated (timestamp) and listed (true:
    added, false: removed).  A change holds until the next one of the same
    pattern in the same list; the last one has no end (null).  Of changes at
    one time, an addition wins.  Rows with a null in any column don't count.
    Patterns lose their case, a leading ``www.`` and a final slash.
    """
    pattern = F.regexp_replace(F.lower("pattern"), r"^www\.|/+$", "")
    changes = entries.dropna(subset=["list_name", "pattern", "dated", "listed"]).groupBy(
        "list_name", pattern.alias("pattern"), "dated").agg(F.max("listed").alias("listed"))
    later = F.lead("dated").over(Window.partitionBy("list_name", "pattern").orderBy("dated"))
    return changes.withColumn("valid_to", later).where("listed").select(
        "list_name", "pattern", F.col("dated").alias("valid_from"), "valid_to")


# Taken apart without a URL parser, which rejects many URLs that crawlers fetch: with a space, |, { or a bare % in them,
# an underscore in the host, or letters beyond ASCII.
_SCHEME = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//"
HOST = _SCHEME + r"(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"
PATH = _SCHEME + r"[^/?#]*([^?#]*)"


def url_patterns(url: str) -> F.Column:
    """Every pattern that covers a URL: its host, the domains above it, and the host with each part of the path."""
    host = F.regexp_replace(F.nullif(F.trim(F.regexp_extract(F.lower(url), HOST, 1)), F.lit("")), r"^www\.|\.$", "")
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.regexp_extract(F.lower(url), PATH, 1), "/"), lambda x: x != "")
    domains = F.transform(labels, lambda _, k: F.array_join(F.slice(labels, k + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, k: F.concat_ws("/", host, F.slice(steps, F.lit(1), k + 1)))
    return F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with the ``lists`` that cover each one's URL at its fetch time, and ``blocked``.

    ``captures`` has url and fetched_at, and keeps its other columns and all
    of its rows.  ``entries`` is as in :func:`listed_intervals`.  ``lists`` is
    sorted, and empty if none applies or the URL or time is null or malformed.
    Columns of ``captures`` with these two names are replaced.
    """
    captures = captures.drop("lists", "blocked")
    # Each URL and time is looked up once, however many captures share it.
    lookups = captures.select(F.col("url").alias("__url"), F.col("fetched_at").alias("__at")).dropna().distinct()
    patterns = lookups.select("__url", "__at", F.explode(url_patterns("__url")).alias("pattern"))
    active = (F.col("valid_from") <= F.col("__at")) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to")))
    found = (patterns.join(listed_intervals(entries), "pattern").where(active)
             .groupBy("__url", "__at").agg(F.sort_array(F.collect_set("list_name")).alias("__lists")))
    joined = captures.join(found, (F.col("url") == F.col("__url")) & (F.col("fetched_at") == F.col("__at")), "left")
    return joined.select(*(captures[f"`{c}`"] for c in captures.columns),
                         F.coalesce("__lists", F.array().cast("array<string>")).alias("lists"),
                         F.col("__lists").isNotNull().alias("blocked"))
