"""Jobs about the actors of news events: who acts on whom, and who suddenly gets attention."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.timekeys import hour_key, instant_micros
from streamtally.functions.tsv import strip_line_end, typed_date
from streamtally.plans.news import unique_lines
from streamtally.session import new_work_dir
from streamtally.sinks.tables import merge_batch
from streamtally.sources.tables import NEWS_LINES, STREAM_RECORDS, read_table

HOUR = 3_600_000_000
HOURS_BEFORE = 24

TARGET_SURGES_SQL = """
WITH r AS (SELECT min(partition_key) AS k, min(arrived_at) AS t FROM stream_records WHERE stream_name = 'news-events'
           GROUP BY stream_name, shard_id, sequence_number),
c AS (SELECT k, epoch_us(t) // 3600000000 AS h, count(*) AS n FROM r GROUP BY 1, 2),
w AS (SELECT k, h, n, coalesce(sum(n) OVER p, 0)::HUGEINT AS s, coalesce(sum(n * n) OVER p, 0)::HUGEINT AS q
      FROM c WINDOW p AS (PARTITION BY k ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT k AS partition_key, strftime(make_timestamp(h * 3600000000), '%Y%m%d%H') AS hour_key, n, s / 24 AS mean_before,
       sqrt(24 * q - s * s) / 24 AS sd_before
FROM w WHERE n >= 10 AND 24 * n > s AND (24 * n - s) * (24 * n - s) > 9 * (24 * q - s * s) AND h - 24 >= (SELECT min(h) FROM c)
"""


def surges(records: DataFrame, least: int = 10, deviations: int = 3) -> DataFrame:
    """Hours in which a target has far more ``records`` than its 24 hours before suggest.

    ``records`` has a row per record: partition_key and arrived_at.  An hour
    counts from ``least`` records on, if they exceed the mean of the hours
    before by more than ``deviations`` population standard deviations.  With
    the sum s and the sum of squares q of 24 hourly counts, that is
    ``24 n - s > deviations * sqrt(24 q - s * s)``, decided in whole numbers.
    """
    timed = records.select("partition_key", instant_micros(records, "arrived_at").alias("t"))
    hourly = timed.groupBy("partition_key", F.expr(f"(t - pmod(t, {HOUR})) div {HOUR}").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("partition_key").orderBy("hour").rangeBetween(-HOURS_BEFORE, -1)
    whole = "decimal(38,0)"

    def total(value: str) -> Column:
        return F.coalesce(F.sum(F.expr(value).cast("decimal(28,0)")).over(before), F.lit(0)).cast(whole)

    counts = hourly.select("*", total("n").alias("s"), total("n * n").alias("q"))
    above = (HOURS_BEFORE * F.col("n") - F.col("s")).cast(whole)
    spread = (HOURS_BEFORE * F.col("q") - F.col("s") * F.col("s")).cast(whole)
    first = hourly.agg(F.min("hour")).scalar()
    found = counts.where((F.col("n") >= least) & (above > 0) & (above * above > deviations ** 2 * spread)
                         & (F.col("hour") - HOURS_BEFORE >= first))
    found = found.withColumn("start", F.timestamp_micros(F.col("hour") * HOUR))
    return found.select("partition_key", hour_key(found, "start").alias("hour_key"), "n",
                        (F.col("s").cast("double") / HOURS_BEFORE).alias("mean_before"),
                        (F.sqrt(spread.cast("double")) / HOURS_BEFORE).alias("sd_before"))


def target_surges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surges among the targets of the news stream, every record counted once."""
    records = read_table(spark, sf_dir, STREAM_RECORDS).where("stream_name = 'news-events'")
    return surges(records.groupBy("shard_id", "sequence_number").agg(
        F.min("partition_key").alias("partition_key"), F.min("arrived_at").alias("arrived_at")))


ACTOR_PAIR_DAILY_SUMMARY_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) string_split(regexp_replace(regexp_replace(line, '\n\z', ''), '\r\z', ''), chr(9)) AS f
           FROM news_lines),
v AS (SELECT try_strptime(f[1], '%Y%m%d')::DATE AS event_date, translate(trim(f[2], ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS source,
             translate(trim(f[3], ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS target,
             try_cast(f[5] AS BIGINT) AS e, try_cast(f[6] AS BIGINT) AS a, try_cast(f[8] AS DOUBLE) AS tone
      FROM l WHERE len(f) = 17 AND regexp_full_match(f[1], '[0-9]{8}') AND regexp_full_match(f[5], '[0-9]{1,9}')
        AND regexp_full_match(f[6], '[0-9]{1,9}') AND regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?'))
SELECT event_date, source, target, count(*) AS lines, sum(e)::BIGINT AS events, sum(a)::BIGINT AS articles,
       sum(tone * e) / nullif(sum(e), 0) AS avg_tone
FROM v WHERE event_date IS NOT NULL AND source <> '' AND target <> '' AND tone BETWEEN -10 AND 10 GROUP BY 1, 2, 3
"""

_PARTS = "file_name string, source string, target string, lines long, events long, articles long, tone decimal(38,10), event_date date, batch_id long"
_FILES = "file_name string, content long, batch_id long"
_SUMMARY = "source string, target string, lines long, events long, articles long, avg_tone double, event_date date"


def pair_events(lines: DataFrame) -> DataFrame:
    """The valid events of ``lines``: file_name, event_date, source, target, events, articles, tone.

    Valid lines have exactly 17 fields, a real date, two actors, whole numbers
    of events and articles and a tone from -10 to 10.  Actors lose surrounding
    spaces and are in upper case.
    """
    def field(k: int) -> Column:
        return F.get("f", k - 1)

    def actor(k: int) -> Column:
        letters = "abcdefghijklmnopqrstuvwxyz"
        return F.translate(F.trim(field(k)), letters, letters.upper())

    tone = F.when(field(8).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), field(8).try_cast("decimal(20,10)"))
    whole = [F.when(field(k).rlike(r"\A[0-9]{1,9}\z"), field(k).try_cast("long")) for k in (5, 6)]
    split = unique_lines(lines).select("file_name", F.split(strip_line_end(F.col("line")), "\t", -1).alias("f")).where(F.size("f") == 17)
    return split.select("file_name", typed_date(field(1)).alias("event_date"), actor(2).alias("source"), actor(3).alias("target"),
                        whole[0].alias("events"), whole[1].alias("articles"), tone.alias("tone")).where(
        "event_date IS NOT NULL AND source <> '' AND target <> '' AND events IS NOT NULL AND articles IS NOT NULL AND tone BETWEEN -10 AND 10")


def add_to_pair_summary(lines: DataFrame, path: str, batch_id: int) -> None:
    """Bring the daily table of actor pairs at ``path`` up to date with files that landed.

    ``lines`` has whole files: file_name, line_no, line.  Each file's sums are
    kept, so a file that lands again with the same lines changes nothing, and
    one with other lines replaces its earlier sums.  Only the dates that new or
    changed files touch are written again.  ``batch_id`` grows from call to call;
    a retry takes the same one.
    """
    spark = lines.sparkSession
    known = _stored(spark, f"{path}/files", _FILES).where(F.col("batch_id") < batch_id)
    latest = known.groupBy("file_name").agg(F.max_by("content", "batch_id").alias("content"))
    landed = unique_lines(lines).groupBy("file_name").agg(F.bit_xor(F.xxhash64("line_no", "line")).alias("content"))
    merge_batch(landed.join(latest, ["file_name", "content"], "left_anti"), f"{path}/files", batch_id)
    files = _stored(spark, f"{path}/files", _FILES).where(F.col("batch_id") <= batch_id)
    changed = files.where(F.col("batch_id") == batch_id).select("file_name")

    sums = pair_events(lines.join(changed, "file_name", "left_semi")).groupBy("file_name", "event_date", "source", "target").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("events").alias("events"), F.sum("articles").alias("articles"),
        F.sum(F.col("tone") * F.col("events")).cast("decimal(38,10)").alias("tone"))
    merge_batch(sums, f"{path}/sums", batch_id, ["event_date"])
    parts = _stored(spark, f"{path}/sums", _PARTS).where(F.col("batch_id") <= batch_id)
    dates = [r.event_date for r in parts.join(changed, "file_name", "left_semi").select("event_date").distinct().collect()]
    if not dates:
        return
    valid = files.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    daily = parts.where(F.col("event_date").isin(dates)).join(valid, ["file_name", "batch_id"], "left_semi").groupBy(
        "event_date", "source", "target").agg(
        F.sum("lines").alias("lines"), F.sum("events").alias("events"), F.sum("articles").alias("articles"),
        F.try_divide(F.sum("tone").cast("double"), F.sum("events").cast("double")).alias("avg_tone"))
    # A date that lost its last line gets a row without a pair, so that its old rows go.
    empty = spark.createDataFrame([(d,) for d in dates], "event_date date").withColumn("lines", F.lit(0).cast("long"))
    (daily.unionByName(empty, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(f"{path}/days"))


def read_pair_summary(spark: SparkSession, path: str) -> DataFrame:
    """The daily table of actor pairs."""
    return _stored(spark, f"{path}/days", _SUMMARY).where("lines > 0").select(
        "event_date", "source", "target", "lines", "events", "articles", "avg_tone")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing there yet
        return spark.createDataFrame([], schema)


def actor_pair_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily table of actor pairs over all landed files."""
    path = new_work_dir(spark, "actor_pair_daily_summary")
    add_to_pair_summary(read_table(spark, sf_dir, NEWS_LINES), path, batch_id=0)
    return read_pair_summary(spark, path)
