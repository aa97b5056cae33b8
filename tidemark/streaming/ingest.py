"""Continuous ingestion of the change topics.

``start_ingest`` runs a Structured Streaming query whose micro-batches are
decoded, typed against each record's own table and written in one pass (see
``tidemark.sinks.changelog``).  Progress is recorded in the checkpoint only
after ``foreachBatch`` returns, i.e. after every output is written.

Exactly-once output:

* a retried micro-batch overwrites its own ``batch_id`` directories;
* a record delivered again in a later micro-batch (overlapping dumps) is
  dropped by its offset.  What was seen is kept as ranges of offsets, not as
  one row per record, and only ranges that meet the batch's own offsets are
  looked at, so the lookup costs the same however old the stream is;
* a restart resumes from the checkpoint with the same batch numbering.

Running counts per table and operation are kept alongside, updated from the
batch's newly written events only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.decode import decode
from tidemark.operators.routing import with_typing_errors
from tidemark.session import path_exists, run_clock
from tidemark.sinks.changelog import read_records, write_batch
from tidemark.sources.messages import POSITION, distinct_messages

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


RANGE_SCHEMA = "topic string, partition int, lo long, hi long"
# Offsets are handled in blocks of this many, so that one busy partition is many tasks' work.
OFFSET_BLOCK = 100_000


def offset_ranges(positions: DataFrame) -> DataFrame:
    """The stretches of consecutive offsets (lo to hi) per topic partition, cut at block borders."""
    block = F.expr(f"offset div {OFFSET_BLOCK}")
    within = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    numbered = positions.select(*POSITION).dropDuplicates(POSITION).withColumn("_block", block)
    numbered = numbered.withColumn("_stretch", F.col("offset") - F.row_number().over(within))
    found = numbered.groupBy("topic", "partition", "_block", "_stretch").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    return found.select("topic", "partition", "lo", "hi")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap made one."""
    before = Window.partitionBy("topic", "partition").orderBy("lo", "hi")
    reach = F.max("hi").over(before.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("_new", F.when(F.col("lo") <= reach + 1, 0).otherwise(1))
    marked = marked.withColumn("_range", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("topic", "partition", "_range").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_range")


def _seen_path(root: str, batch_id: int) -> str:
    return f"{root}/seen_offsets/batch_id={batch_id}"


def seen_ranges(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """All offsets seen up to ``batch_id``, as ranges."""
    if not path_exists(spark, _seen_path(root, batch_id)):
        return spark.createDataFrame([], RANGE_SCHEMA)
    return spark.read.schema(RANGE_SCHEMA).parquet(_seen_path(root, batch_id))


def unseen(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The batch's records, one per position, whose offsets lie in none of the ranges ``seen``."""
    extent = batch.groupBy("topic", "partition").agg(F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    near = seen.join(extent, ["topic", "partition"]).where("lo <= _last and hi >= _first")
    near = near.select("topic", "partition", F.greatest("lo", "_first").alias("lo"), F.least("hi", "_last").alias("hi"))
    blocks = near.withColumn("_block", F.explode(F.expr(f"sequence(lo div {OFFSET_BLOCK}, hi div {OFFSET_BLOCK})")))
    records = distinct_messages(batch).withColumn("_block", F.expr(f"offset div {OFFSET_BLOCK}"))
    same = [records[c] == blocks[c] for c in ("topic", "partition", "_block")]
    inside = records["offset"].between(blocks["lo"], blocks["hi"])
    return records.join(blocks, [*same, inside], "left_anti").drop("_block")


def counts_path(root: str) -> str:
    return f"{root}/running_counts"


def read_running_counts(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The running (table, op) counts after ``batch_id`` (latest when None)."""
    path = counts_path(root)
    full = T.StructType(list(COUNTS_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", path).parquet(f"{path}/batch_id=*")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], COUNTS_SCHEMA)
        raise
    if batch_id is None:
        latest = df.agg(F.max("batch_id")).scalar()
        return df.where(F.col("batch_id") == latest).drop("batch_id")
    return df.where(F.col("batch_id") == batch_id).drop("batch_id")


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Decode, type and write one micro-batch; idempotent per ``batch_id``."""
    spark = batch.sparkSession
    seen = seen_ranges(spark, root, batch_id - 1)
    fresh = unseen(batch, seen) if batch_id > 0 else distinct_messages(batch)
    write_batch(with_typing_errors(decode(fresh)), root, batch_id, run_clock())
    # What follows reads a few narrow columns of what was just written.
    written = read_records(spark, root, [batch_id])
    positions = written.select(*[F.col(f"kafka_{c}").alias(c) for c in POSITION])
    added = offset_ranges(positions)
    merged_ranges(seen.unionByName(added)).coalesce(1).write.mode("overwrite").parquet(_seen_path(root, batch_id))
    counts = written.where(F.col("source_table").isNotNull()).groupBy("source_table", "op").agg(F.count(F.lit(1)).alias("events"))
    if batch_id > 0:
        counts = read_running_counts(spark, root, batch_id - 1).unionByName(counts)
    running = counts.groupBy("source_table", "op").agg(F.sum("events").cast("bigint").alias("events"))
    running.coalesce(1).write.mode("overwrite").parquet(f"{counts_path(root)}/batch_id={batch_id}")


def start_ingest(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingestion stream over a streaming DataFrame of change messages.

    A new checkpoint counts batches from 0 again and would overwrite those
    already under ``root``, so it needs a new root.
    """
    spark = messages.sparkSession
    if path_exists(spark, counts_path(root)) and not path_exists(spark, checkpoint):
        raise ValueError(f"{root} holds batches of another checkpoint; continue with that one or take a new root")

    def process(batch: DataFrame, batch_id: int) -> None:
        # The JVM never compiles methods of more than 8000 bytes, which typing all tables in one would exceed.
        batch.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
        process_batch(batch, batch_id, root)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
