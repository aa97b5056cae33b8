"""Dimensions and facts: live current rows of one table, declared columns only.

Each takes the resolved current state of its table (deletes included) and
filters *after* resolution, so an older version can never resurface.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators import state
from tidemark.operators.state import live_rows

DIM_SELLERS_COLUMNS = ["seller_id", "seller_name", "status", "created_at", "updated_at"]
DIM_PRODUCTS_COLUMNS = [
    "product_id", "seller_id", "sku", "product_name", "category", "price", "status", "created_at", "updated_at",
]
FACT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "seller_id", "order_status", "order_total", "currency",
    "created_at", "updated_at", "cancelled_at",
]
FACT_PAYMENTS_COLUMNS = [
    "payment_id", "order_id", "payment_status", "payment_method", "amount",
    "paid_at", "failed_at", "created_at", "updated_at",
]
FACT_MOVEMENTS_COLUMNS = [
    "movement_id", "product_id", "movement_type", "quantity_delta", "reason", "order_id", "created_at",
]
FACT_REFUNDS_COLUMNS = [
    "refund_id", "payment_id", "order_id", "refund_status", "refund_amount", "reason",
    "refunded_at", "created_at", "updated_at",
]


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers neither physically nor softly deleted."""
    return live_rows(sellers, "deleted_at").select(*DIM_SELLERS_COLUMNS)


def dim_products(products: DataFrame) -> DataFrame:
    """Products neither physically nor softly deleted."""
    return live_rows(products, "deleted_at").select(*DIM_PRODUCTS_COLUMNS)


def fact_orders(orders: DataFrame) -> DataFrame:
    """Orders neither physically nor softly deleted."""
    return live_rows(orders, "deleted_at").select(*FACT_ORDERS_COLUMNS)


def fact_payments(payments: DataFrame) -> DataFrame:
    """Payments not physically deleted."""
    return live_rows(payments).select(*FACT_PAYMENTS_COLUMNS)


def fact_inventory_movements(stock_movements: DataFrame) -> DataFrame:
    """Stock movements not physically deleted."""
    return live_rows(stock_movements).select(*FACT_MOVEMENTS_COLUMNS)


def fact_refunds(refunds: DataFrame) -> DataFrame:
    """Refunds not physically deleted."""
    return live_rows(refunds).select(*FACT_REFUNDS_COLUMNS)


def _view_sql(state_sql: str, columns: list[str], soft_delete: bool) -> str:
    extra = " AND deleted_at IS NULL" if soft_delete else ""
    return f"SELECT {', '.join(columns)} FROM ({state_sql}) s WHERE is_deleted = 0{extra}"


# Reference SQL (DuckDB) for the dimensions and facts.
DIM_SELLERS_SQL = _view_sql(state.CURRENT_SELLERS_SQL, DIM_SELLERS_COLUMNS, True)
DIM_PRODUCTS_SQL = _view_sql(state.CURRENT_PRODUCTS_SQL, DIM_PRODUCTS_COLUMNS, True)
FACT_ORDERS_SQL = _view_sql(state.CURRENT_ORDERS_SQL, FACT_ORDERS_COLUMNS, True)
FACT_PAYMENTS_SQL = _view_sql(state.CURRENT_PAYMENTS_SQL, FACT_PAYMENTS_COLUMNS, False)
FACT_INVENTORY_MOVEMENTS_SQL = _view_sql(state.CURRENT_STOCK_MOVEMENTS_SQL, FACT_MOVEMENTS_COLUMNS, False)
FACT_REFUNDS_SQL = _view_sql(state.CURRENT_REFUNDS_SQL, FACT_REFUNDS_COLUMNS, False)
