"""Jobs over the shard map of the sharded streams (``stream_shards``).

The shard map changes when a shard splits in two or two shards merge; the
closed parents and the new children all stay in the map.  A consumer must
finish a parent before reading its children, so it needs every shard's
ancestry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.hashing import hex_to_decimal, routing_hash_hex
from streamtally.operators.routing import broadcast_if_small, shard_ranges
from streamtally.session import checkpoint_root, new_work_dir
from streamtally.sinks.tables import write_table
from streamtally.sources.tables import STREAM_RECORDS, STREAM_SHARDS, read_table

SHARD_LINEAGE_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT * FROM stream_shards),
e AS (SELECT stream_name, shard_id AS child, parent_shard_id AS parent FROM s WHERE parent_shard_id IS NOT NULL
      UNION SELECT stream_name, shard_id, adjacent_parent_shard_id FROM s WHERE adjacent_parent_shard_id IS NOT NULL),
p(stream_name, child, anc, d) AS (
  SELECT stream_name, child, parent, 1 FROM e
  UNION SELECT p.stream_name, p.child, e.parent, p.d + 1 FROM p JOIN e ON e.stream_name = p.stream_name AND e.child = p.anc)
SELECT s.stream_name, s.shard_id, CAST(coalesce(max(p.d), 0) AS INTEGER) AS depth,
       coalesce(list_sort(list(DISTINCT p.anc) FILTER (WHERE p.anc IS NOT NULL)), []) AS ancestors,
       s.closed_at IS NULL AS is_open
FROM s LEFT JOIN p ON p.stream_name = s.stream_name AND p.child = s.shard_id
GROUP BY s.stream_name, s.shard_id, s.closed_at
"""


def parent_edges(shards: DataFrame) -> DataFrame:
    """(stream_name, child, parent) for every non-NULL parent of every shard."""
    parents = F.array_compact(F.array(F.col("parent_shard_id"), F.col("adjacent_parent_shard_id")))
    return (shards.select("stream_name", F.col("shard_id").alias("child"), F.explode(parents).alias("parent"))
            .distinct())


def ancestor_paths(edges: DataFrame) -> DataFrame:
    """(stream_name, child, ancestor, d): the longest parent path from child to ancestor.

    Paths are extended by one parent per round until a round adds nothing;
    the number of rounds is the depth of the deepest shard, a handful of
    resharding generations.  A shard that is its own ancestor is an error.
    """
    paths = edges.select("stream_name", "child", F.col("parent").alias("anc"), F.lit(1).alias("d"))
    size = paths.count()
    while True:
        if not paths.where("child = anc").isEmpty():
            raise RuntimeError("the parent links of the shards form a cycle")
        step = (paths.alias("p").join(edges.alias("e"), (F.col("p.stream_name") == F.col("e.stream_name"))
                                      & (F.col("p.anc") == F.col("e.child")))
                .select(F.col("p.stream_name"), F.col("p.child"), F.col("e.parent").alias("anc"),
                        (F.col("p.d") + 1).alias("d")))
        grown = paths.unionByName(step).groupBy("stream_name", "child", "anc").agg(F.max("d").alias("d"))
        checkpoint_root(grown.sparkSession)
        grown = grown.checkpoint(eager=True)
        new_size = grown.count()
        changed = new_size != size or grown.agg(F.sum("d")).first()[0] != paths.agg(F.sum("d")).first()[0]
        paths, size = grown, new_size
        if not changed:
            return paths


def lineage(shards: DataFrame) -> DataFrame:
    """Per shard: depth, sorted distinct ancestors and whether it is open."""
    shards = shards.dropDuplicates(["stream_name", "shard_id"])
    paths = ancestor_paths(parent_edges(shards))
    per_shard = paths.groupBy("stream_name", F.col("child").alias("shard_id")).agg(
        F.max("d").alias("_depth"), F.array_sort(F.collect_set("anc")).alias("_anc"))
    return (shards.join(per_shard, ["stream_name", "shard_id"], "left")
            .select("stream_name", "shard_id", F.coalesce("_depth", F.lit(0)).cast("int").alias("depth"),
                    F.coalesce("_anc", F.array().cast("array<string>")).alias("ancestors"),
                    F.col("closed_at").isNull().alias("is_open")))


def shard_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every shard's ancestry through splits and merges."""
    return lineage(read_table(spark, sf_dir, STREAM_SHARDS))


CHILD_BEFORE_PARENT_READS_SQL = """
WITH s AS (SELECT DISTINCT stream_name, shard_id, parent_shard_id, adjacent_parent_shard_id FROM stream_shards
           WHERE parent_shard_id IS NOT NULL OR adjacent_parent_shard_id IS NOT NULL),
p AS (SELECT s.stream_name, s.shard_id, max(r.read_at) AS parents_done_at
      FROM s LEFT JOIN stream_records r
        ON r.stream_name = s.stream_name AND (r.shard_id = s.parent_shard_id OR r.shard_id = s.adjacent_parent_shard_id)
      GROUP BY 1, 2)
SELECT p.stream_name, p.shard_id, count(r.read_at) AS reads,
       count(r.read_at) FILTER (WHERE r.read_at < p.parents_done_at) AS early_reads, p.parents_done_at
FROM p LEFT JOIN stream_records r ON r.stream_name = p.stream_name AND r.shard_id = p.shard_id
GROUP BY p.stream_name, p.shard_id, p.parents_done_at
"""


def child_before_parent_reads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per child shard: its reads, and those made before its parents' last read.

    A consumer should finish a split or merged parent before reading its
    children, or per-key order is lost.  Reads are reduced to one row per
    shard (its last read) before they meet the shard map, and the child
    shards, a table of at most a few thousand rows, are broadcast after a
    size check to count each child's early reads in one pass.
    """
    shards = read_table(spark, sf_dir, STREAM_SHARDS).dropDuplicates(["stream_name", "shard_id"])
    records = read_table(spark, sf_dir, STREAM_RECORDS).select("stream_name", "shard_id", "read_at")
    edges = parent_edges(shards)
    last_read = records.groupBy("stream_name", "shard_id").agg(F.max("read_at").alias("_last"))
    done = (edges.join(last_read, (edges["stream_name"] == last_read["stream_name"])
                       & (edges["parent"] == last_read["shard_id"]), "left")
            .groupBy(edges["stream_name"], edges["child"].alias("shard_id"))
            .agg(F.max("_last").alias("parents_done_at")))
    children = broadcast_if_small(done, 100_000)
    counted = (records.join(children, ["stream_name", "shard_id"])
               .groupBy("stream_name", "shard_id").agg(
                   F.count(F.lit(1)).alias("reads"),
                   F.count(F.when(F.col("read_at") < F.col("parents_done_at"), True)).alias("early_reads")))
    return (done.join(counted, ["stream_name", "shard_id"], "left")
            .select("stream_name", "shard_id", F.coalesce("reads", F.lit(0)).alias("reads"),
                    F.coalesce("early_reads", F.lit(0)).alias("early_reads"), "parents_done_at"))


SHARD_SPLIT_PLAN_SQL = """
WITH o AS (SELECT DISTINCT stream_name, shard_id, starting_hash_key::UHUGEINT AS a, ending_hash_key::UHUGEINT AS b
           FROM stream_shards WHERE closed_at IS NULL),
r AS (SELECT stream_name, shard_id, ('0x' || md5(min(partition_key)))::UHUGEINT AS h FROM stream_records
      GROUP BY stream_name, shard_id, sequence_number),
k AS (SELECT o.stream_name, o.shard_id, h, count(*) AS c FROM r JOIN o USING (stream_name, shard_id) WHERE h BETWEEN a AND b GROUP BY ALL),
w AS (SELECT *, (sum(c) OVER p - c)::BIGINT AS lower_records, (sum(c) OVER (PARTITION BY stream_name, shard_id))::BIGINT AS total
      FROM k WINDOW p AS (PARTITION BY stream_name, shard_id ORDER BY h)),
best AS (SELECT * FROM w WHERE lower_records > 0
         QUALIFY row_number() OVER (PARTITION BY stream_name, shard_id ORDER BY greatest(lower_records, total - lower_records), h) = 1)
SELECT o.stream_name, o.shard_id, coalesce((SELECT sum(c) FROM k WHERE k.stream_name = o.stream_name AND k.shard_id = o.shard_id), 0)::BIGINT AS records,
       best.h::VARCHAR AS split_hash_key, best.lower_records, total - best.lower_records AS upper_records
FROM o LEFT JOIN best USING (stream_name, shard_id)
"""

SHARD = ["stream_name", "shard_id"]
HASH_DIGITS = 32
PREFIX_STEP = 4  # hex digits: at most 65,536 prefixes of a shard are put in order at once


def split_plan(records: DataFrame, shards: DataFrame) -> DataFrame:
    """For each open shard, the hash key at which a split leaves the most even load.

    ``records`` has a row per record: stream_name, shard_id, partition_key.
    The median record's hash is found digit by digit: the records of each
    prefix are counted, and only the prefix in which half of the records is
    reached goes on.  So no task puts all keys of a busy shard in order.
    """
    open_shards = shard_ranges(shards.where("closed_at IS NULL")).select(*SHARD, "start_hex", "end_hex").distinct()
    keys = records.groupBy(*SHARD, routing_hash_hex(F.col("partition_key")).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    keys = keys.join(open_shards, SHARD).where("hash BETWEEN start_hex AND end_hex").select(*SHARD, "hash", "n")
    path = new_work_dir(records.sparkSession, "split-plan") + "/keys"
    write_table(keys, path)
    keys = records.sparkSession.read.schema(keys.schema).parquet(path)

    totals = keys.groupBy(*SHARD).agg(F.sum("n").alias("records"))
    middle = totals.select(*SHARD, "records", F.lit("").alias("prefix"), F.lit(0).cast("long").alias("before"))
    in_order = Window.partitionBy(*SHARD).orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    for digits in range(PREFIX_STEP, HASH_DIGITS + 1, PREFIX_STEP):
        inside = keys.join(middle, SHARD).where(F.col("hash").startswith(F.col("prefix")))
        counts = inside.groupBy(*SHARD, "records", "before", F.substring("hash", 1, digits).alias("next")).agg(F.sum("n").alias("n"))
        below = counts.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(in_order), F.lit(0)))
        middle = below.where("2 * before <= records AND records < 2 * (before + n)").select(
            *SHARD, "records", F.col("next").alias("prefix"), "before", "n")
        middle = middle if digits == HASH_DIGITS else middle.drop("n")
    # The split is at the median record's key or at the next one.
    after = keys.join(middle.select(*SHARD, "prefix"), SHARD).where("hash > prefix").groupBy(*SHARD).agg(F.min("hash").alias("after"))
    halves = middle.join(after, SHARD, "left")
    own = F.when(F.col("before") > 0, F.struct((F.col("records") - F.col("before")).alias("larger"), F.col("prefix").alias("hash"),
                                               F.col("before").alias("lower")))
    following = F.when(F.col("after").isNotNull(), F.struct((F.col("before") + F.col("n")).alias("larger"), F.col("after").alias("hash"),
                                                            (F.col("before") + F.col("n")).alias("lower")))
    chosen = halves.select(*SHARD, F.array_min(F.array_compact(F.array(own, following))).alias("split"))
    return open_shards.select(*SHARD).join(totals, SHARD, "left").join(chosen, SHARD, "left").select(
        *SHARD, F.coalesce("records", F.lit(0)).alias("records"), hex_to_decimal(F.col("split.hash")).alias("split_hash_key"),
        F.col("split.lower").alias("lower_records"), (F.col("records") - F.col("split.lower")).alias("upper_records"))


def shard_split_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where to split each open shard, by the records that it has received."""
    records = read_table(spark, sf_dir, STREAM_RECORDS).groupBy("stream_name", "shard_id", "sequence_number").agg(
        F.min("partition_key").alias("partition_key"))
    return split_plan(records, read_table(spark, sf_dir, STREAM_SHARDS))
