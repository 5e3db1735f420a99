"""Jobs over the generic ``events`` table (event type, timestamp, user)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.timekeys import minute_key
from streamtally.sources.tables import EVENTS, read_table

EVENTS_PER_TYPE_MINUTE_SQL = """
SELECT event_type, strftime(ts, '%Y%m%d%H%M') AS minute_key, count(*) AS n FROM events GROUP BY 1, 2
"""


def type_minute_counts(events: DataFrame, type_col: str = "event_type", time_col: str = "ts") -> DataFrame:
    """Rows per event type and UTC minute; NULL type and NULL time form their own groups."""
    return events.groupBy(F.col(type_col).alias("event_type"), minute_key(events, time_col).alias("minute_key")).agg(
        F.count(F.lit(1)).alias("n"))


def events_per_type_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events per type and minute of their timestamp."""
    return type_minute_counts(read_table(spark, sf_dir, EVENTS))
