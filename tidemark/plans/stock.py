"""Stock on hand against what the snapshot and the movements since explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.state import current_state_sql, typed_events_sql, typed_versions
from tidemark.specs import TABLES


def stock_reconciliation(events: DataFrame) -> DataFrame:
    """Per product with live inventory: quantity on hand, snapshot quantity, movements since, and the difference.

    Movements that the snapshot already held are left out.  Each row's latest
    state and its snapshot come from one partial aggregation over its versions,
    so a product with very many changes is summed up before the shuffle.
    """
    newest = F.struct("version", "kafka_offset")

    def latest(table: str, *columns: str) -> DataFrame:
        snapshot = F.col("op") == "r"
        return typed_versions(events, TABLES[table], extra=["op"]).groupBy(TABLES[table].key).agg(
            F.max_by(F.struct("is_deleted", *columns), newest).alias("now"),
            F.max_by(F.when(snapshot, F.col(columns[-1])), F.when(snapshot, newest)).alias("then"),
            F.bool_or(snapshot).alias("in_snapshot"),
        )

    stock = latest("inventory", "product_id", "quantity_on_hand").where("now.is_deleted = 0").groupBy("now.product_id").agg(
        F.sum("now.quantity_on_hand").cast("bigint").alias("quantity_on_hand"),
        F.coalesce(F.sum("then"), F.lit(0)).cast("bigint").alias("snapshot_quantity"),
    )
    moved = latest("stock_movements", "product_id", "quantity_delta").where("now.is_deleted = 0 and not in_snapshot")
    moved = moved.groupBy("now.product_id").agg(F.sum("now.quantity_delta").cast("bigint").alias("moved"))
    expected = F.col("snapshot_quantity") + F.col("movement_delta")
    return (
        stock.join(moved, "product_id", "left")
        .withColumn("movement_delta", F.coalesce("moved", F.lit(0).cast("bigint")))
        .select(
            "product_id", "quantity_on_hand", "snapshot_quantity", "movement_delta",
            expected.alias("expected_quantity"), (F.col("quantity_on_hand") - expected).alias("difference"),
        )
    )


# Reference SQL (DuckDB), from the current rows and the snapshot rows.
STOCK_RECONCILIATION_SQL = f"""
WITH i AS (SELECT * FROM ({current_state_sql(TABLES["inventory"])}) x WHERE is_deleted = 0),
s AS (
    SELECT inventory_id, quantity_on_hand AS q FROM ({typed_events_sql(TABLES["inventory"])}) v WHERE op = 'r'
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY version DESC, kafka_offset DESC) = 1),
m AS (
    SELECT product_id, sum(quantity_delta) AS d FROM ({current_state_sql(TABLES["stock_movements"])}) y
    WHERE is_deleted = 0
      AND movement_id NOT IN (SELECT movement_id FROM ({typed_events_sql(TABLES["stock_movements"])}) z WHERE op = 'r')
    GROUP BY product_id),
p AS (
    SELECT product_id, sum(quantity_on_hand) AS now, coalesce(sum(q), 0) AS before
    FROM i LEFT JOIN s USING (inventory_id) GROUP BY product_id)
SELECT product_id, CAST(now AS BIGINT) AS quantity_on_hand, CAST(before AS BIGINT) AS snapshot_quantity,
       CAST(coalesce(d, 0) AS BIGINT) AS movement_delta, CAST(before + coalesce(d, 0) AS BIGINT) AS expected_quantity,
       CAST(now - before - coalesce(d, 0) AS BIGINT) AS difference
FROM p LEFT JOIN m USING (product_id)
"""
