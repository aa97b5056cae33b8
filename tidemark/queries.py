"""Ready-to-run jobs over a folder of captured data.

Each function takes a SparkSession and a data folder holding the captured
change records (``change_messages.parquet``), the batch extracts
(``order_extract``, ``seller_extract``, ``product_extract``), consumer
offset snapshots (``offset_commits``) and earlier quality results
(``check_history``), and returns a DataFrame.  Jobs that write datasets put
them in a fresh folder under ``spark.checkpoint.dir`` and return what they
wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session
from tidemark.operators import state as st
from tidemark.operators.routing import route_counts, split_failures as split_failures_of, with_typing_errors
from tidemark.plans import health, history, marts, periods, profile, quality, reports, stock, views, warehouse
from tidemark.sinks import changelog
from tidemark.sources import messages as msgs
from tidemark.sources.snapshot import snapshot_to_changes as encode_snapshot
from tidemark.specs import FOREIGN_KEYS, TABLES, UNIQUE_CONSTRAINTS
from tidemark.streaming import ingest, live, totals


# ---------------------------------------------------------------- inputs


# Change records inside a data folder, single files or folders of part files.
CHANGE_FILES = "change_messages*.parquet"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msgs.load_messages(spark, f"{data_dir}/change_messages.parquet")


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return msgs.stream_messages(spark, f"{data_dir}/{CHANGE_FILES}")


def extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def state(spark: SparkSession, data_dir: str, tables: list[str], columns: list[str] | None = None) -> dict[str, DataFrame]:
    """Current state of ``tables``, for jobs that combine several; of its columns only ``columns`` and the keys.

    The winners are written once under the checkpoint root and each table's
    readers scan only its partition, instead of every reader re-sorting the
    whole shuffle output.
    """
    target = f"{session.fresh_root(spark, 'state')}/current"
    return st.current_state(messages(spark, data_dir), tables, target, columns)


# ---------------------------------------------------------------- sources and decoding


def read_changes(spark, data_dir):
    return msgs.distinct_messages(messages(spark, data_dir)).select(*msgs.MESSAGE_COLUMNS)


def snapshot_to_changes(spark, data_dir, ts_ms: int | None = None):
    """Snapshot envelopes for the order, seller and product extracts.

    ``ts_ms`` defaults to the latest ``updated_at`` across the extracts; the
    topic prefix is the one the captured topics use.
    """
    prefix = messages(spark, data_dir).select(
        F.min(F.substring_index("topic", ".public.", 1))
    ).scalar()
    parts = []
    tables = {"orders": "order_extract", "sellers": "seller_extract", "products": "product_extract"}
    if ts_ms is None:
        latest = [
            extract(spark, data_dir, name).agg(F.unix_millis(F.max("updated_at"))).first()[0]
            for name in tables.values()
        ]
        ts_ms = max([x for x in latest if x is not None], default=0)
    for table, name in tables.items():
        parts.append(encode_snapshot(extract(spark, data_dir, name), table, ts_ms, prefix))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- current state


def _current(table):
    def job(spark, data_dir):
        return st.current_table(messages(spark, data_dir), table)

    job.__name__ = f"current_{table}"
    job.__doc__ = f"Current state of {table}: latest version per key, deletes included."
    return job


current_customers = _current("customers")
current_sellers = _current("sellers")
current_products = _current("products")
current_inventory = _current("inventory")
current_orders = _current("orders")
current_order_items = _current("order_items")
current_stock_movements = _current("stock_movements")
current_payments = _current("payments")
current_shipments = _current("shipments")
current_refunds = _current("refunds")


# ---------------------------------------------------------------- dimensions and facts


def dim_sellers(spark, data_dir):
    return views.dim_sellers(current_sellers(spark, data_dir))


def dim_products(spark, data_dir):
    return views.dim_products(current_products(spark, data_dir))


def fact_orders(spark, data_dir):
    return views.fact_orders(current_orders(spark, data_dir))


def fact_payments(spark, data_dir):
    return views.fact_payments(current_payments(spark, data_dir))


def fact_inventory_movements(spark, data_dir):
    return views.fact_inventory_movements(current_stock_movements(spark, data_dir))


def fact_refunds(spark, data_dir):
    return views.fact_refunds(current_refunds(spark, data_dir))


# ---------------------------------------------------------------- marts


def mart_realtime_inventory(spark, data_dir):
    s = state(spark, data_dir, ["inventory", "products", "sellers"], [
        "product_id", "quantity_on_hand", "reserved_quantity", "low_stock_threshold", "updated_at",
        "seller_id", "sku", "product_name", "category", "deleted_at", "seller_name",
    ])
    return marts.mart_realtime_inventory(s["inventory"], s["products"], s["sellers"], F.lit(session.run_clock()))


SELLER_FIGURES = [
    "seller_id", "seller_name", "order_id", "order_status", "payment_status", "amount", "refund_status", "refund_amount",
]


def mart_seller_performance(spark, data_dir):
    s = state(spark, data_dir, ["sellers", "orders", "payments", "refunds"], SELLER_FIGURES)
    return marts.mart_seller_performance(s["sellers"], s["orders"], s["payments"], s["refunds"])


def mart_seller_performance_literal(spark, data_dir):
    s = state(spark, data_dir, ["sellers", "orders", "payments", "refunds"], SELLER_FIGURES)
    return marts.mart_seller_performance_literal(s["sellers"], s["orders"], s["payments"], s["refunds"])


def mart_payment_monitoring(spark, data_dir):
    return marts.mart_payment_monitoring(current_payments(spark, data_dir))


OVERVIEW_TABLES = ["orders", "payments", "refunds", "sellers"]
OVERVIEW_FIGURES = [
    "order_id", "order_status", "payment_status", "amount", "refund_status", "refund_amount", "status", "deleted_at",
]


def mart_executive_overview(spark, data_dir):
    s = state(spark, data_dir, OVERVIEW_TABLES, OVERVIEW_FIGURES)
    return marts.mart_executive_overview(s["orders"], s["payments"], s["refunds"], s["sellers"])


# ---------------------------------------------------------------- reports


def recent_orders(spark, data_dir, n: int = 20):
    return reports.recent_orders(fact_orders(spark, data_dir), n)


def current_order_count(spark, data_dir):
    return reports.current_order_count(fact_orders(spark, data_dir))


def stock_alert_counts(spark, data_dir):
    return reports.stock_alert_counts(mart_realtime_inventory(spark, data_dir))


def inventory_by_product(spark, data_dir):
    return reports.inventory_by_product(mart_realtime_inventory(spark, data_dir))


def stock_movement_audit(spark, data_dir, n: int = 50):
    return reports.stock_movement_audit(fact_inventory_movements(spark, data_dir), dim_products(spark, data_dir), n)


def seller_leaderboard(spark, data_dir):
    return reports.seller_leaderboard(mart_seller_performance(spark, data_dir))


def top_products(spark, data_dir, n: int = 20):
    s = state(spark, data_dir, ["order_items", "products", "sellers"])
    return reports.top_products(
        s["order_items"], views.dim_products(s["products"]), views.dim_sellers(s["sellers"]), n
    )


def payment_status_report(spark, data_dir):
    return reports.payment_status_report(mart_payment_monitoring(spark, data_dir))


def recent_payments(spark, data_dir, n: int = 30):
    return reports.recent_payments(fact_payments(spark, data_dir), n)


# ---------------------------------------------------------------- quality


CHECK_TABLES = list(dict.fromkeys(t for c in quality.CRITICAL_CHECKS for t in c.tables))
CHECK_COLUMNS = list(dict.fromkeys(name for c in quality.CRITICAL_CHECKS for name in c.columns))


def _check(name):
    def job(spark, data_dir):
        check = quality.CHECKS_BY_NAME[name]
        return quality.check_result(check, state(spark, data_dir, list(check.tables), list(check.columns)))

    job.__name__ = name
    job.__doc__ = quality.CHECKS_BY_NAME[name].details
    return job


orders_non_negative_total = _check("orders_non_negative_total")
inventory_non_negative = _check("inventory_non_negative")
successful_payment_has_paid_at = _check("successful_payment_has_paid_at")
stock_movement_non_zero = _check("stock_movement_non_zero")
cancelled_orders_excluded_from_revenue = _check("cancelled_orders_excluded_from_revenue")


def run_quality_checks(spark, data_dir):
    """Run the five critical checks on one state, append the results to the lasting log and return them."""
    log = f"{session.checkpoint_root(spark)}/tidemark/data_quality_results"
    return quality.run_checks(state(spark, data_dir, CHECK_TABLES, CHECK_COLUMNS), checked_at=session.run_clock(), path=log)


def check_not_null(spark, data_dir):
    return quality.check_not_null(state(spark, data_dir, list(TABLES)))


def check_domains(spark, data_dir):
    return quality.check_domains(state(spark, data_dir, list(TABLES)))


def check_unique(spark, data_dir):
    columns = [c for _, names in UNIQUE_CONSTRAINTS.values() for c in names]
    return quality.check_unique(state(spark, data_dir, ["customers", "products", "inventory"], columns))


def check_references(spark, data_dir):
    return quality.check_references(state(spark, data_dir, list(TABLES), [column for _, column, _ in FOREIGN_KEYS]))


def quality_failure_count(spark, data_dir):
    return quality.quality_failure_count(extract(spark, data_dir, "check_history"))


def recent_quality_results(spark, data_dir, n: int = 50):
    return quality.recent_quality_results(extract(spark, data_dir, "check_history"), n)


def quality_summary(spark, data_dir):
    return quality.quality_summary(extract(spark, data_dir, "check_history"))


# ---------------------------------------------------------------- written logs


def ingest_changes_stream(spark, data_dir):
    """Run the ingestion stream over the captured records until caught up; return the raw log."""
    root = session.fresh_root(spark, "stream")
    q = ingest.start_ingest(
        message_stream(spark, data_dir), root, f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return changelog.read_raw_log(spark, root)


# ---------------------------------------------------------------- pipeline health


def batch_vs_cdc(spark, data_dir):
    return health.batch_vs_cdc(extract(spark, data_dir, "order_extract"), fact_orders(spark, data_dir))


def consumer_lag(spark, data_dir):
    return health.consumer_lag(messages(spark, data_dir), extract(spark, data_dir, "offset_commits"))


# ---------------------------------------------------------------- change-log analytics


def order_settlement(spark, data_dir):
    """Per order the ordered, received, refunded and kept money side by side."""
    s = state(spark, data_dir, ["orders", "order_items", "payments", "refunds"], [
        "order_id", "order_status", "order_total", "line_total", "payment_status", "amount", "refund_status", "refund_amount",
    ])
    return marts.order_settlement(s["orders"], s["order_items"], s["payments"], s["refunds"])


def _extract_time_ms(spark, data_dir):
    """The extract's time as a scalar: its greatest updated_at in epoch millis."""
    return extract(spark, data_dir, "order_extract").select(F.unix_millis(F.max("updated_at"))).scalar()


# ---------------------------------------------------------------- continuously maintained views


def stream_payment_monitoring(spark, data_dir):
    root = session.fresh_root(spark, "payments-live")
    q = live.start_payment_monitoring(
        message_stream(spark, data_dir), root, f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return live.read_payment_monitoring(spark, root)


def stream_latest_inventory(spark, data_dir):
    root = session.fresh_root(spark, "inventory-live")
    q = live.start_live_table(
        message_stream(spark, data_dir), "inventory", root, f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return live.read_live_view(spark, root, "inventory")


def stream_events_by_table_op(spark, data_dir):
    root = session.fresh_root(spark, "counts-live")
    q = ingest.start_ingest(
        message_stream(spark, data_dir), root, f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return ingest.read_running_counts(spark, root)


def stream_hourly_sales(spark, data_dir):
    """Units and amount sold per product and hour of ordering, kept current from the stream."""
    root = session.fresh_root(spark, "sales-live")
    sales = totals.hourly_sales()
    totals.start_totals(message_stream(spark, data_dir), root, f"{root}/_checkpoint", sales).awaitTermination()
    return totals.read_totals(spark, root, sales)


def daily_warehouse_load(spark, data_dir):
    """Load the log day by day into stored versions; overview and failing checks after each day."""
    return warehouse.load_days(messages(spark, data_dir), session.fresh_root(spark, "warehouse"))
