"""Plan shape: no Python in the data path, top-k reports, partial group limits."""

from __future__ import annotations

from tidemark import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_state_limits_before_the_shuffle(spark, sf_small):
    plan = q.current_inventory(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 1


def test_parquet_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(q.current_payments(spark, sf_small))
    assert "ReadSchema: struct<topic:string,offset:bigint,value:binary>" in plan


def test_top_k_reports(spark, sf_small):
    for job in (q.recent_orders, q.recent_payments, q.top_products):
        plan = q.__dict__[job.__name__](spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
        assert "TakeOrderedAndProject" in plan, job.__name__
