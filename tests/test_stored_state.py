"""State from stored versions, daily loads and running totals."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import messages_df, normalize
from tests.scenario import full_rows
from tidemark.operators.state import current_state, current_table
from tidemark.plans import warehouse
from tidemark.plans.marts import mart_executive_overview
from tidemark.sinks import changelog
from tidemark.sources.messages import stream_messages
from tidemark.streaming import ingest, totals

TABLES = ["orders", "payments", "refunds", "sellers"]


@pytest.fixture
def days(spark):
    """The scenario dealt over five days against its order, so that older versions arrive later."""
    rows = full_rows()
    start = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    return messages_df(spark, [(*r[:3], start + dt.timedelta(days=(i * 7) % 5), *r[4:]) for i, r in enumerate(rows)])


def test_daily_loads_end_in_the_state_of_the_whole_log(spark, days, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "COMPACT_EVERY_DAYS", 2)
    loaded = warehouse.load_days(days, scratch).orderBy("load_date").collect()
    assert [r.load_date for r in loaded] == [dt.date(2024, 3, d) for d in range(1, 6)]
    assert sum(r.events for r in loaded) == 38 and sum(r.failures for r in loaded) == 0
    whole = current_state(days, TABLES)
    overview = mart_executive_overview(*[whole[t] for t in TABLES]).first()
    assert tuple(loaded[-1])[3:9] == tuple(overview) == (3, 1, 1, Decimal("79.00"), Decimal("97.00"), 3)
    for table in TABLES:
        assert normalize(changelog.read_current(spark, scratch, table).collect()) == normalize(whole[table].collect())

    # Loading a day that is already part of a compaction changes nothing.
    def stored():
        results = spark.read.parquet(warehouse.quality_log_path(scratch)).drop("checked_at")
        return normalize(changelog.read_records(spark, scratch).drop("ingested_at", "ingest_month").collect()), normalize(results.collect())

    before = stored()
    assert len(before[1]) == 25
    again = warehouse.load_days(days, scratch, [dt.date(2024, 3, 2)]).collect()
    assert again == [loaded[1]] and stored() == before


def test_a_daily_load_opens_the_files_of_its_day_only(spark, days, scratch, monkeypatch):
    given, load_day = [], warehouse.load_day

    def watched(messages, root, day, clock):
        given.append((day, {r.day for r in messages.select(F.to_date("timestamp").alias("day")).collect()}))
        return load_day(messages, root, day, clock)

    monkeypatch.setattr(warehouse, "load_day", watched)
    wanted = [dt.date(2024, 3, 2), dt.date(2024, 3, 4)]
    warehouse.load_days(days, scratch, wanted)
    assert given == [(day, {day}) for day in wanted]


def test_hourly_sales_take_back_old_shares(spark, scratch, data_root, monkeypatch):
    monkeypatch.setattr(totals, "COMPACT_EVERY", 2)
    log = spark.read.parquet(os.path.join(data_root, "odd", "change_messages.parquet")).where("topic like '%order_items'")
    source, root, sales = os.path.join(scratch, "in"), os.path.join(scratch, "out"), totals.hourly_sales()
    middle = log.agg(F.expr("percentile_approx(offset, 0.5)")).first()[0]

    def run():
        stream = stream_messages(spark, os.path.join(source, "*", "*.parquet"), max_files_per_trigger=1)
        totals.start_totals(stream, root, f"{root}/_checkpoint", sales).awaitTermination()

    # Later offsets first, then a restart with the earlier ones and a repeated delivery.
    log.where(F.col("offset") > middle).coalesce(1).write.parquet(os.path.join(source, "a"))
    run()
    log.where(F.col("offset") <= middle).coalesce(1).write.parquet(os.path.join(source, "b"))
    log.where(F.col("offset") % 3 == 0).coalesce(1).write.parquet(os.path.join(source, "c"))
    run()
    live = current_table(log, "order_items").where("is_deleted = 0 and created_at is not null")
    want = live.groupBy(F.date_trunc("hour", "created_at"), "product_id").agg(
        F.count(F.lit(1)), F.sum("quantity"), F.sum("line_total").cast("decimal(22,2)")
    )
    want = normalize(want.collect())
    assert len(want) > 100 and normalize(totals.read_totals(spark, root, sales).collect()) == want
    # A retried batch leaves the totals as they are.
    totals.update_totals(log.where(F.col("offset") % 3 == 0), 2, root, sales)
    assert normalize(totals.read_totals(spark, root, sales).collect()) == want


def test_offset_ranges(spark, monkeypatch):
    monkeypatch.setattr(ingest, "OFFSET_BLOCK", 4)
    found = [("t", 0, o) for o in (0, 1, 2, 3, 4, 5, 9, 10, 10)] + [("t", 1, 7)]
    seen = ingest.merged_ranges(ingest.offset_ranges(spark.createDataFrame(found, "topic string, partition int, offset long")))
    assert sorted(map(tuple, seen.collect())) == [("t", 0, 0, 5), ("t", 0, 9, 10), ("t", 1, 7, 7)]
    batch = spark.createDataFrame([("t", 0, o) for o in (5, 6, 8, 9, 11, 11)] + [("t", 1, 6), ("u", 0, 5)], "topic string, partition int, offset long")
    assert sorted(map(tuple, ingest.unseen(batch, seen).collect())) == [("t", 0, 6), ("t", 0, 8), ("t", 0, 11), ("t", 1, 6), ("u", 0, 5)]
