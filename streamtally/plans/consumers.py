"""Jobs over the read log of workers that stop and start again (``consumer_reads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.timekeys import seconds_between
from streamtally.sources.tables import CONSUMER_READS, read_table

WORKER = ["stream_name", "shard_id", "worker_id"]

CONSUMER_RESTART_GAPS_SQL = """
WITH r AS (SELECT stream_name, shard_id, worker_id, start_no, sequence_number, min(read_at) AS a, max(read_at) AS b
           FROM consumer_reads GROUP BY ALL),
f AS (SELECT *, start_no = min(start_no) OVER (PARTITION BY stream_name, shard_id, worker_id, sequence_number) AS new FROM r),
s AS (SELECT stream_name, shard_id, worker_id, start_no, min(a) AS restarted_at, max(b) AS last_at,
             count(*) FILTER (WHERE NOT new) AS reread_records, min(a) FILTER (WHERE new) AS resumed_at FROM f GROUP BY ALL),
p AS (SELECT *, lag(last_at) OVER (PARTITION BY stream_name, shard_id, worker_id ORDER BY start_no) AS stopped_at FROM s)
SELECT stream_name, shard_id, worker_id, start_no, stopped_at, restarted_at, reread_records, resumed_at,
       (epoch_us(coalesce(resumed_at, last_at)) - epoch_us(stopped_at)) / 1000000 AS lost_s
FROM p WHERE stopped_at IS NOT NULL
"""


def restart_gaps(reads: DataFrame) -> DataFrame:
    """For each restart of a worker, the records it read again and the time until it read a new one.

    ``reads`` has a row per read: the columns of ``WORKER``, start_no,
    sequence_number and read_at.  A record is new in the first start that reads
    it.  Without a new record, the time runs to the restart's last read.
    """
    once = reads.groupBy(*WORKER, "sequence_number", "start_no").agg(F.min("read_at").alias("first"), F.max("read_at").alias("last"))
    one_record = Window.partitionBy(*WORKER, "sequence_number")
    known = once.withColumn("new", F.col("start_no") == F.min("start_no").over(one_record))
    starts = known.groupBy(*WORKER, "start_no").agg(
        F.min("first").alias("restarted_at"), F.max("last").alias("last"), F.count_if(~F.col("new")).alias("reread_records"),
        F.min(F.when(F.col("new"), F.col("first"))).alias("resumed_at"))
    before = F.lag("last").over(Window.partitionBy(*WORKER).orderBy("start_no"))
    lost = seconds_between(F.coalesce("resumed_at", "last"), F.col("stopped_at"))
    return starts.withColumn("stopped_at", before).where("stopped_at IS NOT NULL").select(
        *WORKER, "start_no", "stopped_at", "restarted_at", "reread_records", "resumed_at", lost.alias("lost_s"))


def consumer_restart_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restart gaps of every worker in the read log."""
    return restart_gaps(read_table(spark, sf_dir, CONSUMER_READS))
