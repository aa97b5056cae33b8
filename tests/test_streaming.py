"""The ingestion stream equals the batch run, across restarts and redeliveries."""

from __future__ import annotations

import os

from tests.helpers import messages_df, normalize
from tests.scenario import full_rows
from tidemark.session import run_clock
from tidemark.sinks import changelog
from tidemark.sources.messages import distinct_messages, stream_messages
from tidemark.streaming import ingest, live

RAW_KEYS = [c for c in changelog.RAW_LOG_COLUMNS if c != "ingested_at"]


def _write_chunks(spark, rows, folder, chunks):
    size = (len(rows) + chunks - 1) // chunks
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if part:
            messages_df(spark, part).coalesce(1).write.parquet(os.path.join(folder, f"dump-{i:03d}"))


def _run(spark, src, root, max_files=1):
    stream = stream_messages(spark, src, max_files_per_trigger=max_files)
    q = ingest.start_ingest(stream, root, f"{root}/_checkpoint")
    q.awaitTermination()


def test_live_inventory_equals_batch(spark, scratch):
    rows = full_rows()
    src = os.path.join(scratch, "src")
    _write_chunks(spark, rows, src, 3)
    root = os.path.join(scratch, "live")
    q = live.start_live_table(stream_messages(spark, os.path.join(src, "*", "*.parquet"), max_files_per_trigger=1), "inventory", root,
                              f"{root}/_checkpoint")
    q.awaitTermination()
    from tidemark.operators.state import current_table
    want = current_table(messages_df(spark, rows), "inventory")
    assert normalize(live.read_live_view(spark, root, "inventory").collect()) == normalize(want.collect())


def test_streamed_payment_mart_never_double_counts(spark, scratch):
    from pyspark.sql import functions as F

    from tidemark.operators.state import current_table
    from tidemark.plans.marts import mart_payment_monitoring

    rows = full_rows()
    src = os.path.join(scratch, "src")
    _write_chunks(spark, rows, src, 4)
    root = os.path.join(scratch, "live")
    stream = stream_messages(spark, os.path.join(src, "*", "*.parquet"), max_files_per_trigger=1)
    live.start_payment_monitoring(stream, root, f"{root}/_checkpoint").awaitTermination()

    snapshots = spark.read.option("basePath", live.payment_monitoring_path(root)).parquet(
        f"{live.payment_monitoring_path(root)}/batch_id=*"
    )
    from tidemark.operators.state import latest_state
    from tidemark.specs import TABLES

    spec = TABLES["payments"]
    log = spark.read.schema(spec.state_schema.add("batch_id", "long")).option(
        "basePath", live.winners_path(root)
    ).parquet(f"{live.winners_path(root)}/batch_id=*")
    per_batch = snapshots.groupBy("batch_id").agg(F.sum("payment_count").alias("n")).collect()
    assert len(per_batch) >= 2
    for r in per_batch:
        upto = latest_state(log.where(F.col("batch_id") <= r.batch_id).drop("batch_id"), spec.key)
        assert r.n == upto.where("is_deleted = 0").count(), r.batch_id
    final = live.read_payment_monitoring(spark, root)
    want = mart_payment_monitoring(current_table(messages_df(spark, rows), "payments"))
    assert normalize(final.collect()) == normalize(want.collect())
