"""Reading landed event files as raw lines, batch or streaming.

A line keeps its own ending: ``\\n``, ``\\r\\n``, or nothing for a last line
without one.  Blank lines stay (as ``"\\n"``), and line numbers count from 1 in
file order.  The result has the columns of a landing listing: ``file_name``
(relative to ``root`` when given), ``line_no``, ``line`` and
``file_modified_at``.

The batch reader takes a large file in splits, one task each.  A first pass
counts the lines of every split, and the lines in the splits before it give
each line its number.  The streaming reader takes each file whole, which suits
event files (thousands of lines) that land one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators.routing import broadcast_if_small
from streamtally.session import new_work_dir

MOST_BROADCAST_SPLITS = 500_000
BYTE_ORDER_MARK = "\ufeff"  # three bytes, which the line reader drops from the start of a file


def _file_name(path: Column, root: str | None) -> Column:
    """What follows the root folder in the file's URI."""
    return F.substring_index(path, root.rstrip("/") + "/", -1) if root else path


def read_event_files(spark: SparkSession, path: str, root: str | None = None,
                     glob: str = "*.tsv") -> DataFrame:
    """Every line of every event file under ``path``.  The files must not be compressed."""
    split = ["file_path", "file_block_start"]
    lines = (spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(path)
             .select("value", *(f"_metadata.{c}" for c in (*split, "file_size", "file_modification_time")),
                     F.monotonically_increasing_id().alias("id")))
    one_file = Window.partitionBy("file_path")
    before = one_file.orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy(*split, "file_size").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    # With a line feed after every line, a file would have so many bytes more than it has.
    surplus = F.sum("bytes").over(one_file) - F.col("file_size")
    places = counts.select(*split, (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"),
                           F.sum("lines").over(one_file).alias("last"), surplus.alias("surplus"))
    stored = new_work_dir(spark, "file-splits") + "/places"
    places.write.parquet(stored)
    places = broadcast_if_small(spark.read.schema(places.schema).parquet(stored), MOST_BROADCAST_SPLITS)

    number = F.col("id") + F.col("offset")
    mark = F.when((number == 1) & (F.col("surplus") < 0), BYTE_ORDER_MARK).otherwise("")
    end = F.when((number == F.col("last")) & F.col("surplus").isin(1, -2), "").otherwise("\n")
    return lines.join(places, split).select(
        _file_name(F.col("file_path"), root).alias("file_name"), number.alias("line_no"),
        F.concat(mark, "value", end).alias("line"), F.col("file_modification_time").alias("file_modified_at"))


def event_file_stream(spark: SparkSession, path: str, root: str | None = None, glob: str = "*.tsv",
                      max_files_per_trigger: int = 10) -> DataFrame:
    """Event files landing under ``path`` as a stream of lines, oldest files first."""
    files = (spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", glob)
             .option("maxFilesPerTrigger", max_files_per_trigger).option("latestFirst", False).load(path))
    exploded = files.select(_file_name(F.col("_metadata.file_path"), root).alias("file_name"),
                            F.col("_metadata.file_modification_time").alias("file_modified_at"),
                            F.posexplode(F.split(F.col("value"), r"(?<=\n)", -1)).alias("_pos", "line"))
    # Cutting after the final line feed leaves one empty piece, which is not a line.
    return (exploded.where(F.col("line") != "")
            .select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line", "file_modified_at"))
