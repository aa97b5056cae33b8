"""Jobs on an empty change log, on a log stored as part files, and on text that only resembles JSON or times."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import queries as q
from tidemark.functions.envelope import parse_document
from tidemark.functions.typing import converted
from tidemark.plans.history import late_arrivals
from tidemark.sources.messages import MESSAGE_SCHEMA
from tidemark.streaming.ingest import start_ingest


@pytest.fixture(scope="module")
def empty_log(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{folder}/change_messages.parquet")
    return folder


def test_overview_and_checks_on_an_empty_log(spark, empty_log):
    (overview,) = q.mart_executive_overview(spark, empty_log).collect()
    assert not any(v for k, v in overview.asDict().items() if isinstance(v, int))
    references = q.check_references(spark, empty_log).collect()
    assert len(references) == 12
    assert len(q.run_quality_checks(spark, empty_log).collect()) == 5
    (alerts,) = q.stock_alert_counts(spark, empty_log).collect()
    assert set(alerts) == {0}


@pytest.mark.parametrize(
    "job",
    ["mart_realtime_inventory", "mart_seller_performance", "inventory_by_product", "top_products", "check_unique"],
)
def test_no_rows_on_an_empty_log(spark, empty_log, job):
    assert getattr(q, job)(spark, empty_log).collect() == []


def test_quality_log_keeps_all_runs(spark, empty_log):
    first, second = (q.run_quality_checks(spark, empty_log).select("checked_at").distinct().collect() for _ in range(2))
    assert len(first) == len(second) == 1 and first != second


def test_new_checkpoint_on_a_used_root_is_refused(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    start_ingest(q.message_stream(spark, folder), f"{tmp_path}/root", f"{tmp_path}/first").awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        start_ingest(q.message_stream(spark, folder), f"{tmp_path}/root", f"{tmp_path}/second")


def test_only_whole_json_objects_are_documents(spark):
    # Made up for the test: complete, spoilt and foreign texts.
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} \n', "{}"]
    bad = ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1},{}]', "{'a':1}", '{"a":NaN}', '{"a":', "[1]", "null", "", "7"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_document(F.col("t")).alias("m"))
    assert {r.t for r in rows.collect() if r.m is not None} == set(good)


def test_only_instants_are_times(spark):
    good = ["2024-05-01T10:00:00Z", "2024-05-01T10:00:00.123456Z", "2024-05-01T12:00:00+02:00"]
    bad = ["12:30", "2024", "2024-05-01", "2024-05-01T10:00:00", "yesterday", "2024-13-01T10:00:00Z"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = rows.select("t", converted(F.col("t"), T.TimestampType()).alias("v")).collect()
    assert {r.t for r in found if r.v is not None} == set(good)


def test_late_events_of_a_long_history(spark):
    # One key with 80,000 buckets of versions; every hundredth event arrives after the next one.
    n = 80_000
    events = spark.range(n).select(
        F.lit("inventory").alias("source_table"), F.lit("k").alias("primary_key"),
        (F.col("id") * 100_000_000 + 5).alias("version"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id") * 10 + F.when(F.col("id") % 100 == 0, 15).otherwise(0)).alias("timestamp"),
    )
    (row,) = late_arrivals(events).collect()
    assert (row.events, row.late_events) == (n, n // 100)
