"""Business marts over current state.

Inputs are resolved current-state DataFrames (one row per key, deletes
included); each mart applies its own delete filters after resolution.

Scale notes: every aggregate is pre-aggregated to the grain of the join key
before joining (payments and refunds to order grain, orders to seller grain),
so a popular seller or product never funnels its raw rows through one join
task, and partial aggregation collapses hot keys map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import state as state_sql
from tidemark.operators.state import live_rows
from tidemark.specs import MONEY_SUM

def zero_money():
    return F.lit(0).cast(MONEY_SUM)


def _money_sum(col) -> F.Column:
    return F.coalesce(F.sum(col).cast(MONEY_SUM), zero_money())


def mart_realtime_inventory(
    inventory: DataFrame, products: DataFrame, sellers: DataFrame, ingested_at=None
) -> DataFrame:
    """Current stock per product with labels and low/out-of-stock flags.

    Live inventory rows; a row whose product is deleted (physically or
    softly) is dropped, a row whose product never arrived is kept with null
    labels.  Sellers label the row whether deleted or not.  Stock flags look
    at quantity on hand only.
    """
    inv = live_rows(inventory)
    if "ingested_at" not in inv.columns:
        inv = inv.withColumn("ingested_at", ingested_at if ingested_at is not None else F.current_timestamp())
    inv = inv.select(
        "product_id", "quantity_on_hand", "reserved_quantity", "low_stock_threshold", "updated_at", "ingested_at"
    )
    prod = products.select(
        "product_id",
        F.col("seller_id").alias("p_seller_id"),
        "sku",
        "product_name",
        "category",
        F.col("is_deleted").alias("p_is_deleted"),
        F.col("deleted_at").alias("p_deleted_at"),
    )
    sel = sellers.select(F.col("seller_id").alias("s_seller_id"), "seller_name")
    joined = (
        inv.join(prod, "product_id", "left")
        .where(F.col("p_is_deleted").isNull() | ((F.col("p_is_deleted") == 0) & F.col("p_deleted_at").isNull()))
        .join(sel, F.col("p_seller_id") == F.col("s_seller_id"), "left")
    )
    return joined.select(
        "product_id",
        F.col("p_seller_id").alias("seller_id"),
        "seller_name",
        "sku",
        "product_name",
        "category",
        "quantity_on_hand",
        "reserved_quantity",
        "low_stock_threshold",
        (F.col("quantity_on_hand") <= F.col("low_stock_threshold")).alias("is_low_stock"),
        (F.col("quantity_on_hand") == 0).alias("is_out_of_stock"),
        "updated_at",
        "ingested_at",
    )


def _order_grain(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Live orders with their payment and refund figures, one row per order."""
    pay = (
        live_rows(payments)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(F.when(F.col("payment_status") == "SUCCESS", F.col("amount"))).alias("success_amount"),
        )
    )
    ref = (
        live_rows(refunds)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            F.sum(F.when(F.col("refund_status") == "COMPLETED", F.col("refund_amount"))).alias("completed_amount"),
        )
    )
    return (
        live_rows(orders)
        .select("order_id", "seller_id", "order_status")
        .join(pay, "order_id", "left")
        .join(ref, "order_id", "left")
    )


def _seller_rows(sellers: DataFrame, per_seller: DataFrame) -> DataFrame:
    out = live_rows(sellers).select("seller_id", "seller_name").join(per_seller, "seller_id", "left")
    out = out.select(
        "seller_id",
        "seller_name",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("cancelled_orders", F.lit(0).cast("bigint")).alias("cancelled_orders"),
        F.coalesce("gross_revenue", zero_money()).cast(MONEY_SUM).alias("gross_revenue"),
        F.coalesce("refund_amount", zero_money()).cast(MONEY_SUM).alias("refund_amount"),
    )
    return out.withColumn("net_revenue", (F.col("gross_revenue") - F.col("refund_amount")).cast(MONEY_SUM))


def mart_seller_performance(
    sellers: DataFrame, orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Per live seller: orders, cancellations, gross, completed refunds, net.

    Counted at order grain: each payment and refund counts once.  Gross is
    SUCCESS payments on non-cancelled orders; refunds cover every order, so
    a refunded cancellation is deducted although it never entered gross.
    Soft-deleted sellers and orders still count.
    """
    o = _order_grain(orders, payments, refunds)
    cancelled = F.col("order_status") == "CANCELLED"
    per_seller = o.groupBy("seller_id").agg(
        F.count_if(~cancelled).alias("total_orders"),
        F.count_if(cancelled).alias("cancelled_orders"),
        _money_sum(F.when(~cancelled, F.col("success_amount"))).alias("gross_revenue"),
        _money_sum(F.col("completed_amount")).alias("refund_amount"),
    )
    return _seller_rows(sellers, per_seller)


def mart_seller_performance_literal(
    sellers: DataFrame, orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Seller performance with the legacy report's join fan-out reproduced.

    The legacy report joined payments and refunds to orders independently,
    so an order with p payments and r refunds appeared max(p,1)*max(r,1)
    times, and a seller without orders showed one phantom order.  The
    counts are reproduced arithmetically at order grain -- no combination
    rows are materialised.
    """
    o = _order_grain(orders, payments, refunds)
    p = F.greatest(F.coalesce(F.col("payments"), F.lit(0)), F.lit(1)).cast("bigint")
    r = F.greatest(F.coalesce(F.col("refunds"), F.lit(0)), F.lit(1)).cast("bigint")
    combos = p * r
    cancelled = F.col("order_status") == "CANCELLED"
    per_seller = o.groupBy("seller_id").agg(
        F.sum(F.when(~cancelled, combos).otherwise(0)).cast("bigint").alias("total_orders"),
        F.sum(F.when(cancelled, combos).otherwise(0)).cast("bigint").alias("cancelled_orders"),
        _money_sum(F.when(~cancelled, F.col("success_amount") * r)).alias("gross_revenue"),
        _money_sum(F.col("completed_amount") * p).alias("refund_amount"),
    )
    out = _seller_rows(sellers, per_seller)
    # A seller without orders joins one empty order whose status is '' -> counted.
    has_orders = per_seller.select("seller_id", F.lit(True).alias("_has_orders"))
    out = out.join(has_orders, "seller_id", "left").withColumn(
        "total_orders", F.when(F.col("_has_orders").isNull(), F.lit(1).cast("bigint")).otherwise(F.col("total_orders"))
    )
    return out.drop("_has_orders").select(
        "seller_id", "seller_name", "total_orders", "cancelled_orders", "gross_revenue", "refund_amount", "net_revenue"
    )


def order_settlement(orders: DataFrame, items: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per live order the ordered, received, refunded and kept money.

    ``needs_review`` marks cancelled orders with a payment still in status
    SUCCESS.  Items, payments and refunds are each summed up per order before
    the joins, so all of them count once.
    """

    def per_order(rows: DataFrame, **figures) -> DataFrame:
        return live_rows(rows).groupBy("order_id").agg(*[f.alias(name) for name, f in figures.items()])

    received = F.col("payment_status").isin("SUCCESS", "REFUNDED")
    joined = (
        live_rows(orders).select("order_id", "order_status", "order_total")
        .join(per_order(items, items_total=_money_sum("line_total")), "order_id", "left")
        .join(per_order(
            payments, received_amount=_money_sum(F.when(received, F.col("amount"))),
            still_paid=F.bool_or(F.col("payment_status") == "SUCCESS"),
        ), "order_id", "left")
        .join(per_order(
            refunds, refunded_amount=_money_sum(F.when(F.col("refund_status") == "COMPLETED", F.col("refund_amount"))),
        ), "order_id", "left")
    )
    sums = [F.coalesce(c, zero_money()).alias(c) for c in ("items_total", "received_amount", "refunded_amount")]
    review = (F.col("order_status") == "CANCELLED") & F.coalesce("still_paid", F.lit(False))
    return joined.select("order_id", "order_status", "order_total", *sums, review.alias("needs_review")).select(
        "order_id", "order_status", "order_total", "items_total", "received_amount", "refunded_amount",
        (F.col("received_amount") - F.col("refunded_amount")).cast(MONEY_SUM).alias("kept_amount"), "needs_review",
    )


def mart_payment_monitoring(payments: DataFrame) -> DataFrame:
    """Live payments per status: count, amount and latest update."""
    return (
        live_rows(payments)
        .groupBy("payment_status")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            _money_sum(F.col("amount")).alias("payment_amount"),
            F.max("updated_at").alias("latest_status_update"),
        )
    )


def mart_executive_overview(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame, sellers: DataFrame
) -> DataFrame:
    """One-row business overview; zeros on empty inputs.

    Each figure is one conditional aggregate over its table; the partial
    rows are unioned and folded into a single row, which a global aggregate
    returns even when every input is empty.
    """
    live_orders = live_rows(orders)
    success = live_rows(payments).where(F.col("payment_status") == "SUCCESS")
    open_orders = live_orders.where(F.col("order_status") != "CANCELLED").select("order_id")

    metrics = ["total_orders", "cancelled_orders", "successful_payments", "gmv", "refund_amount", "active_sellers"]

    def part(df: DataFrame, **aggs) -> DataFrame:
        row = df.agg(*[v.alias(k) for k, v in aggs.items()])
        return row.select(*[F.col(m) if m in aggs else F.lit(None).alias(m) for m in metrics])

    parts = [
        part(
            live_orders,
            total_orders=F.count(F.lit(1)),
            cancelled_orders=F.count_if(F.col("order_status") == "CANCELLED"),
        ),
        part(success, successful_payments=F.count(F.lit(1))),
        part(success.join(open_orders, "order_id", "left_semi"), gmv=F.sum("amount").cast(MONEY_SUM)),
        part(
            live_rows(refunds).where(F.col("refund_status") == "COMPLETED"),
            refund_amount=F.sum("refund_amount").cast(MONEY_SUM),
        ),
        part(
            live_rows(sellers, "deleted_at").where(F.col("status") == "ACTIVE"),
            active_sellers=F.count(F.lit(1)),
        ),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("cancelled_orders"), F.lit(0)).cast("bigint").alias("cancelled_orders"),
        F.coalesce(F.sum("successful_payments"), F.lit(0)).cast("bigint").alias("successful_payments"),
        _money_sum(F.col("gmv")).alias("gmv"),
        _money_sum(F.col("refund_amount")).alias("refund_amount"),
        F.coalesce(F.sum("active_sellers"), F.lit(0)).cast("bigint").alias("active_sellers"),
    )


# Reference SQL (DuckDB) for the marts, written from their definitions.
_S = state_sql
MART_PAYMENT_MONITORING_SQL = f"""
SELECT payment_status, count(*) AS payment_count, CAST(COALESCE(sum(amount), 0) AS DECIMAL(22,2)) AS payment_amount,
       max(updated_at) AS latest_status_update
FROM ({_S.CURRENT_PAYMENTS_SQL}) p WHERE is_deleted = 0 GROUP BY payment_status
"""

MART_EXECUTIVE_OVERVIEW_SQL = f"""
WITH o AS (SELECT * FROM ({_S.CURRENT_ORDERS_SQL}) x WHERE is_deleted = 0),
     p AS (SELECT * FROM ({_S.CURRENT_PAYMENTS_SQL}) x WHERE is_deleted = 0 AND payment_status = 'SUCCESS'),
     r AS (SELECT * FROM ({_S.CURRENT_REFUNDS_SQL}) x WHERE is_deleted = 0 AND refund_status = 'COMPLETED'),
     s AS (SELECT * FROM ({_S.CURRENT_SELLERS_SQL}) x WHERE is_deleted = 0 AND deleted_at IS NULL AND status = 'ACTIVE')
SELECT
    (SELECT count(DISTINCT order_id) FROM o) AS total_orders,
    (SELECT count(DISTINCT order_id) FROM o WHERE order_status = 'CANCELLED') AS cancelled_orders,
    (SELECT count(DISTINCT payment_id) FROM p) AS successful_payments,
    CAST((SELECT COALESCE(sum(amount), 0) FROM p WHERE order_id IN
        (SELECT order_id FROM o WHERE order_status <> 'CANCELLED')) AS DECIMAL(22,2)) AS gmv,
    CAST((SELECT COALESCE(sum(refund_amount), 0) FROM r) AS DECIMAL(22,2)) AS refund_amount,
    (SELECT count(DISTINCT seller_id) FROM s) AS active_sellers
"""

MART_SELLER_PERFORMANCE_SQL = f"""
WITH s AS (SELECT * FROM ({_S.CURRENT_SELLERS_SQL}) x WHERE is_deleted = 0),
     o AS (SELECT * FROM ({_S.CURRENT_ORDERS_SQL}) x WHERE is_deleted = 0),
     p AS (SELECT order_id, sum(amount) AS amt FROM ({_S.CURRENT_PAYMENTS_SQL}) x
           WHERE is_deleted = 0 AND payment_status = 'SUCCESS' GROUP BY order_id),
     r AS (SELECT order_id, sum(refund_amount) AS amt FROM ({_S.CURRENT_REFUNDS_SQL}) x
           WHERE is_deleted = 0 AND refund_status = 'COMPLETED' GROUP BY order_id),
     per AS (
        SELECT o.seller_id,
               count(*) FILTER (WHERE o.order_status <> 'CANCELLED') AS total_orders,
               count(*) FILTER (WHERE o.order_status = 'CANCELLED') AS cancelled_orders,
               COALESCE(sum(p.amt) FILTER (WHERE o.order_status <> 'CANCELLED'), 0) AS gross,
               COALESCE(sum(r.amt), 0) AS refunds
        FROM o LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
        GROUP BY o.seller_id)
SELECT s.seller_id, s.seller_name,
       COALESCE(per.total_orders, 0) AS total_orders, COALESCE(per.cancelled_orders, 0) AS cancelled_orders,
       CAST(COALESCE(per.gross, 0) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(COALESCE(per.refunds, 0) AS DECIMAL(22,2)) AS refund_amount,
       CAST(COALESCE(per.gross, 0) - COALESCE(per.refunds, 0) AS DECIMAL(22,2)) AS net_revenue
FROM s LEFT JOIN per ON per.seller_id = s.seller_id
"""

MART_SELLER_PERFORMANCE_LITERAL_SQL = f"""
WITH s AS (SELECT * FROM ({_S.CURRENT_SELLERS_SQL}) x WHERE is_deleted = 0),
     o AS (SELECT * FROM ({_S.CURRENT_ORDERS_SQL}) x WHERE is_deleted = 0),
     p AS (SELECT * FROM ({_S.CURRENT_PAYMENTS_SQL}) x WHERE is_deleted = 0),
     r AS (SELECT * FROM ({_S.CURRENT_REFUNDS_SQL}) x WHERE is_deleted = 0),
     combos AS (
        SELECT s.seller_id, s.seller_name, COALESCE(o.order_status, '') AS st,
               p.payment_status, p.amount, r.refund_status, r.refund_amount
        FROM s LEFT JOIN o ON o.seller_id = s.seller_id
               LEFT JOIN p ON p.order_id = o.order_id
               LEFT JOIN r ON r.order_id = o.order_id)
SELECT seller_id, seller_name,
       count(*) FILTER (WHERE st <> 'CANCELLED') AS total_orders,
       count(*) FILTER (WHERE st = 'CANCELLED') AS cancelled_orders,
       CAST(COALESCE(sum(amount) FILTER (WHERE payment_status = 'SUCCESS' AND st <> 'CANCELLED'), 0) AS DECIMAL(22,2))
           AS gross_revenue,
       CAST(COALESCE(sum(refund_amount) FILTER (WHERE refund_status = 'COMPLETED'), 0) AS DECIMAL(22,2))
           AS refund_amount,
       CAST(COALESCE(sum(amount) FILTER (WHERE payment_status = 'SUCCESS' AND st <> 'CANCELLED'), 0)
            - COALESCE(sum(refund_amount) FILTER (WHERE refund_status = 'COMPLETED'), 0) AS DECIMAL(22,2))
           AS net_revenue
FROM combos GROUP BY seller_id, seller_name
"""

MART_REALTIME_INVENTORY_SQL = f"""
SELECT i.product_id, p.seller_id, s.seller_name, p.sku, p.product_name, p.category,
       i.quantity_on_hand, i.reserved_quantity, i.low_stock_threshold,
       i.quantity_on_hand <= i.low_stock_threshold AS is_low_stock, i.quantity_on_hand = 0 AS is_out_of_stock,
       i.updated_at
FROM ({_S.CURRENT_INVENTORY_SQL}) i
LEFT JOIN ({_S.CURRENT_PRODUCTS_SQL}) p ON p.product_id = i.product_id
LEFT JOIN ({_S.CURRENT_SELLERS_SQL}) s ON s.seller_id = p.seller_id
WHERE i.is_deleted = 0 AND (p.product_id IS NULL OR (p.is_deleted = 0 AND p.deleted_at IS NULL))
"""

ORDER_SETTLEMENT_SQL = f"""
WITH o AS (SELECT * FROM ({state_sql.CURRENT_ORDERS_SQL}) a WHERE is_deleted = 0),
i AS (SELECT order_id, sum(line_total) AS t FROM ({state_sql.CURRENT_ORDER_ITEMS_SQL}) b WHERE is_deleted = 0 GROUP BY 1),
p AS (SELECT order_id, sum(amount) FILTER (WHERE payment_status IN ('SUCCESS', 'REFUNDED')) AS t,
             bool_or(payment_status = 'SUCCESS') AS paid
      FROM ({state_sql.CURRENT_PAYMENTS_SQL}) c WHERE is_deleted = 0 GROUP BY 1),
r AS (SELECT order_id, sum(refund_amount) FILTER (WHERE refund_status = 'COMPLETED') AS t
      FROM ({state_sql.CURRENT_REFUNDS_SQL}) d WHERE is_deleted = 0 GROUP BY 1)
SELECT o.order_id, order_status, order_total, CAST(coalesce(i.t, 0) AS DECIMAL(22, 2)) AS items_total,
       CAST(coalesce(p.t, 0) AS DECIMAL(22, 2)) AS received_amount,
       CAST(coalesce(r.t, 0) AS DECIMAL(22, 2)) AS refunded_amount,
       CAST(coalesce(p.t, 0) - coalesce(r.t, 0) AS DECIMAL(22, 2)) AS kept_amount,
       order_status = 'CANCELLED' AND coalesce(paid, false) AS needs_review
FROM o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
"""
