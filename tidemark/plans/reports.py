"""Dashboard reports over facts and marts.

Limited reports are top-k sorts with a unique tie-breaker, so results are
deterministic; Spark plans ``orderBy().limit()`` as a per-partition top-k
followed by a merge, never a full sort.  Nulls sort last in both
directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import state
from tidemark.plans import marts, views
from tidemark.specs import MONEY_SUM


def recent_orders(fact_orders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently updated live orders."""
    return (
        fact_orders.orderBy(F.col("updated_at").desc_nulls_last(), F.col("order_id").asc_nulls_last())
        .limit(n)
        .select("order_id", "order_status", "order_total", "currency", "created_at", "updated_at")
    )


def current_order_count(fact_orders: DataFrame) -> DataFrame:
    """Number of live, not soft-deleted orders."""
    return fact_orders.agg(F.count(F.lit(1)).alias("orders"))


def stock_alert_counts(inventory_mart: DataFrame) -> DataFrame:
    """Low-stock and out-of-stock counts in one pass."""
    return inventory_mart.agg(
        F.count_if(F.col("is_low_stock")).alias("low_stock_count"),
        F.count_if(F.col("is_out_of_stock")).alias("out_of_stock_count"),
    )


def inventory_by_product(inventory_mart: DataFrame) -> DataFrame:
    """Inventory list: low-stock first, then quantity ascending."""
    return inventory_mart.orderBy(
        F.col("is_low_stock").desc_nulls_last(),
        F.col("quantity_on_hand").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
    ).select(
        "product_id", "seller_name", "sku", "product_name", "category",
        "quantity_on_hand", "low_stock_threshold", "is_low_stock",
    )


def stock_movement_audit(fact_movements: DataFrame, dim_products: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest stock movements labelled with product names.

    The top-k runs first, so only ``n`` rows meet the product dimension.
    """
    order = [F.col("created_at").desc_nulls_last(), F.col("movement_id").asc_nulls_last()]
    newest = fact_movements.orderBy(*order).limit(n)
    names = dim_products.select("product_id", "product_name")
    return (
        newest.join(names, "product_id", "left")
        .orderBy(*order)
        .select("movement_id", "created_at", "product_name", "movement_type", "quantity_delta", "reason", "order_id")
    )


def seller_leaderboard(seller_performance: DataFrame) -> DataFrame:
    """Sellers ranked by net revenue."""
    return seller_performance.orderBy(
        F.col("net_revenue").desc_nulls_last(),
        F.col("seller_name").asc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
    ).select("seller_name", "total_orders", "cancelled_orders", "gross_revenue", "refund_amount", "net_revenue")


def top_products(
    order_items: DataFrame, dim_products: DataFrame, dim_sellers: DataFrame, n: int = 20
) -> DataFrame:
    """Best sellers by units over live order lines, labelled by product, category and seller.

    Lines are summed per product first: a flash-sale product with a huge
    share of all lines is reduced map-side before any join, and the joins
    then see one row per product.
    """
    per_product = (
        order_items.where(F.col("is_deleted") == 0)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("amount"))
    )
    products = dim_products.select("product_id", "product_name", "category", F.col("seller_id").alias("p_seller_id"))
    sellers = dim_sellers.select(F.col("seller_id").alias("s_seller_id"), "seller_name")
    labelled = (
        per_product.join(products, "product_id", "left")
        .join(sellers, F.col("p_seller_id") == F.col("s_seller_id"), "left")
        .select(
            F.coalesce("product_name", F.lit("Unknown product")).alias("product_name"),
            F.coalesce("category", F.lit("Unknown category")).alias("category"),
            F.coalesce("seller_name", F.lit("Unknown seller")).alias("seller_name"),
            "units",
            "amount",
        )
    )
    grouped = labelled.groupBy("product_name", "category", "seller_name").agg(
        F.sum("units").cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("ordered_amount"),
    )
    return grouped.orderBy(
        F.col("units_sold").desc_nulls_last(),
        F.col("ordered_amount").desc_nulls_last(),
        "product_name",
        "category",
        "seller_name",
    ).limit(n)


def payment_status_report(payment_monitoring: DataFrame) -> DataFrame:
    """Payment monitoring rows by status."""
    return payment_monitoring.orderBy(F.col("payment_status").asc_nulls_last())


def recent_payments(fact_payments: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` most recently updated live payments."""
    return (
        fact_payments.orderBy(F.col("updated_at").desc_nulls_last(), F.col("payment_id").asc_nulls_last())
        .limit(n)
        .select(
            "payment_id", "order_id", "payment_status", "payment_method", "amount", "paid_at", "failed_at", "updated_at"
        )
    )


# Reference SQL (DuckDB) for the reports, written from their definitions.
RECENT_ORDERS_SQL = f"""
SELECT order_id, order_status, order_total, currency, created_at, updated_at
FROM ({views.FACT_ORDERS_SQL}) f ORDER BY updated_at DESC NULLS LAST, order_id LIMIT 20
"""

CURRENT_ORDER_COUNT_SQL = f"SELECT count(*) AS orders FROM ({views.FACT_ORDERS_SQL}) f"

STOCK_ALERT_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE is_low_stock) AS low_stock_count,
       count(*) FILTER (WHERE is_out_of_stock) AS out_of_stock_count
FROM ({marts.MART_REALTIME_INVENTORY_SQL}) m
"""

INVENTORY_BY_PRODUCT_SQL = f"""
SELECT product_id, seller_name, sku, product_name, category, quantity_on_hand, low_stock_threshold, is_low_stock
FROM ({marts.MART_REALTIME_INVENTORY_SQL}) m
ORDER BY is_low_stock DESC, quantity_on_hand, product_id NULLS LAST
"""

STOCK_MOVEMENT_AUDIT_SQL = f"""
SELECT m.movement_id, m.created_at, p.product_name, m.movement_type, m.quantity_delta, m.reason, m.order_id
FROM ({views.FACT_INVENTORY_MOVEMENTS_SQL}) m LEFT JOIN ({views.DIM_PRODUCTS_SQL}) p ON p.product_id = m.product_id
ORDER BY m.created_at DESC NULLS LAST, m.movement_id LIMIT 50
"""

SELLER_LEADERBOARD_SQL = f"""
SELECT seller_name, total_orders, cancelled_orders, gross_revenue, refund_amount, net_revenue
FROM ({marts.MART_SELLER_PERFORMANCE_SQL}) s ORDER BY net_revenue DESC, seller_name, seller_id
"""

TOP_PRODUCTS_SQL = f"""
SELECT COALESCE(p.product_name, 'Unknown product') AS product_name,
       COALESCE(p.category, 'Unknown category') AS category,
       COALESCE(s.seller_name, 'Unknown seller') AS seller_name,
       sum(i.quantity) AS units_sold, CAST(COALESCE(sum(i.line_total), 0) AS DECIMAL(22,2)) AS ordered_amount
FROM ({state.CURRENT_ORDER_ITEMS_SQL}) i
LEFT JOIN ({views.DIM_PRODUCTS_SQL}) p ON p.product_id = i.product_id
LEFT JOIN ({views.DIM_SELLERS_SQL}) s ON s.seller_id = p.seller_id
WHERE i.is_deleted = 0
GROUP BY 1, 2, 3
ORDER BY units_sold DESC, ordered_amount DESC, product_name, category, seller_name
LIMIT 20
"""

PAYMENT_STATUS_REPORT_SQL = f"SELECT * FROM ({marts.MART_PAYMENT_MONITORING_SQL}) m ORDER BY payment_status"

RECENT_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, payment_status, payment_method, amount, paid_at, failed_at, updated_at
FROM ({views.FACT_PAYMENTS_SQL}) f ORDER BY updated_at DESC NULLS LAST, payment_id LIMIT 30
"""
