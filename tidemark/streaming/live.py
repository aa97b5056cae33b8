"""Continuously maintained current-state views.

The per-key winner is kept by a stateful streaming aggregation
(``max_by`` over (version, offset)) in the checkpointed state store, so late
or repeated older versions never replace a newer one and a restart resumes
with its state.  Update mode emits only keys whose winner changed; each
micro-batch appends those winners to ``<root>/winners/batch_id=<n>`` (an
idempotent, per-batch directory).  The live view is the latest winner per
key over that log, and downstream marts are recomputed from it after each
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.decode import decode_events
from tidemark.operators.state import latest_state, typed_versions
from tidemark.plans.marts import mart_payment_monitoring
from tidemark.session import path_exists
from tidemark.specs import spec as spec_of


def latest_versions_stream(messages: DataFrame, table: str) -> DataFrame:
    """Streaming per-key winners of ``table`` (update mode)."""
    s = spec_of(table)
    versions = typed_versions(decode_events(messages, [table]), s)
    cols = s.state_schema.fieldNames()
    winner = F.max_by(F.struct(*cols), F.struct("version", "kafka_offset")).alias("w")
    return versions.groupBy(s.key).agg(winner).select("w.*")


def winners_path(root: str) -> str:
    return f"{root}/winners"


def read_live_view(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Latest winner per key over everything the stream has written."""
    s = spec_of(table)
    if not path_exists(spark, winners_path(root)):
        return spark.createDataFrame([], s.state_schema)
    df = spark.read.schema(s.state_schema).parquet(f"{winners_path(root)}/batch_id=*")
    return latest_state(df, s.key)


def start_live_table(
    messages: DataFrame,
    table: str,
    root: str,
    checkpoint: str,
    on_batch=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the latest row per key of ``table``; ``on_batch(spark, batch_id)`` runs after each write."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{winners_path(root)}/batch_id={batch_id}")
        if on_batch is not None:
            on_batch(batch.sparkSession, batch_id)

    writer = (
        latest_versions_stream(messages, table)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def payment_monitoring_path(root: str) -> str:
    return f"{root}/mart_payment_monitoring"


def start_payment_monitoring(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep the payments-per-status mart current as the stream flows."""

    def refresh(spark: SparkSession, batch_id: int) -> None:
        mart = mart_payment_monitoring(read_live_view(spark, root, "payments"))
        mart.coalesce(1).write.mode("overwrite").parquet(f"{payment_monitoring_path(root)}/batch_id={batch_id}")

    return start_live_table(messages, "payments", root, checkpoint, on_batch=refresh, available_now=available_now)


def read_payment_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """The most recent mart snapshot written by the stream."""
    path = payment_monitoring_path(root)
    df = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")
    latest = df.agg(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == latest).drop("batch_id")
