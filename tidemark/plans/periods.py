"""Periods read from the change log: product values and prices over time, and low-stock incidents.

The periods follow the source's commit times, not arrival.  Of the versions
that a row has in one millisecond the last one counts, so redelivered and late
messages add no periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequences import with_latest, with_neighbours
from tidemark.operators.state import current_state_sql, live_rows, typed_events_sql, typed_versions
from tidemark.specs import MONEY, MONEY_SUM, TABLES

PRODUCT_VALUES = ["seller_id", "sku", "product_name", "category", "price", "status", "deleted_at"]


def _one_per_instant(events: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """The table's typed versions, the last one per key and source millisecond."""
    spec = TABLES[table]
    versions = typed_versions(events, spec, extra=["source_ts_ms"])
    versions = versions.select(spec.key, "source_ts_ms", "is_deleted", "version", "kafka_offset", *columns)
    last = Window.partitionBy(spec.key, "source_ts_ms").orderBy(F.desc("version"), F.desc("kafka_offset"))
    return versions.withColumn("_rank", F.row_number().over(last)).where("_rank = 1").drop("_rank", "version", "kafka_offset")


def product_history(events: DataFrame) -> DataFrame:
    """One row per product and period in which its values held; ``valid_to`` is NULL while they last.

    A deletion ends a period and begins none.  Periods of a product never overlap.
    """
    rows = _one_per_instant(events, "products", PRODUCT_VALUES)
    rows = rows.withColumn("_values", F.struct(*PRODUCT_VALUES))
    rows = with_neighbours(rows, "product_id", "source_ts_ms", ["is_deleted", "_values"]).drop("next")
    after_gap = F.coalesce(F.col("previous.is_deleted") == 1, F.lit(True))
    begins = (F.col("is_deleted") == 0) & (after_gap | ~F.col("_values").eqNullSafe(F.col("previous._values")))
    ends = (F.col("is_deleted") == 1) & ~after_gap
    borders = rows.where(begins | ends).drop("previous", "_values")
    borders = with_neighbours(borders, "product_id", "source_ts_ms", []).where("is_deleted = 0")
    return borders.select(
        "product_id",
        F.timestamp_millis("source_ts_ms").alias("valid_from"),
        F.timestamp_millis("next.source_ts_ms").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        *PRODUCT_VALUES,
    )


def order_line_price_audit(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Live order lines charged at another price than the catalogue's at their time, or without any such price.

    ``products`` is the result of ``product_history``.  Lines and price changes
    are put in one order per product and each line takes the price before it:
    an as-of join without comparing every line with every period.
    """
    lines = live_rows(order_items).select(
        "product_id", F.coalesce(F.unix_micros("created_at"), F.lit(0)).alias("_us"), F.lit(2).alias("_turn"),
        F.lit(None).cast(f"struct<price:{MONEY.simpleString()}>").alias("_catalog"),
        F.struct("order_item_id", "order_id", "created_at", "quantity", "unit_price").alias("_line"),
    )

    def changes(at: str, turn: int, price) -> DataFrame:
        return products.where(F.col(at).isNotNull()).select(
            "product_id", F.unix_micros(at).alias("_us"), F.lit(turn).alias("_turn"),
            F.struct(price.cast(MONEY).alias("price")).alias("_catalog"), F.lit(None).alias("_line"),
        )

    # A period that begins where another ends comes after it, and both before a line of that instant.
    steps = lines.unionByName(changes("valid_to", 0, F.lit(None))).unionByName(changes("valid_from", 1, F.col("price")))
    steps = steps.withColumn("_ms", F.expr("_us div 1000"))
    priced = with_latest(steps, "product_id", "_ms", ["_us", "_turn"], "_catalog").where(F.col("_line").isNotNull())
    found = priced.select("product_id", "_line.*", F.when(F.col("_line.created_at").isNotNull(), F.col("_catalog.price")).alias("catalog_price"))
    effect = ((F.col("unit_price") - F.col("catalog_price")) * F.col("quantity")).cast(MONEY_SUM)
    wrong = F.col("catalog_price").isNull() | (F.col("catalog_price") != F.col("unit_price"))
    return found.where(wrong).select(
        "order_item_id", "order_id", "product_id", "created_at", "quantity", "unit_price", "catalog_price",
        effect.alias("price_effect"),
    )


def low_stock_incidents(events: DataFrame) -> DataFrame:
    """One row per unbroken run of inventory versions at or under the low-stock threshold."""
    rows = _one_per_instant(events, "inventory", ["product_id", "quantity_on_hand", "low_stock_threshold"])
    low = (F.col("is_deleted") == 0) & (F.col("quantity_on_hand") <= F.col("low_stock_threshold"))
    rows = with_neighbours(rows.withColumn("_low", low), "inventory_id", "source_ts_ms", ["_low"]).where("_low")
    begins = ~F.coalesce("previous._low", F.lit(False))
    rows = rows.withColumn("_run", F.when(begins, F.struct(F.col("source_ts_ms").alias("ms"), "product_id")))
    # The next version after the run's last row ends it.
    rows = rows.withColumn("_ended", F.when(~F.col("next._low"), F.col("next.source_ts_ms"))).drop("previous", "next")
    rows = with_latest(rows, "inventory_id", "source_ts_ms", [], "_run")
    found = rows.groupBy("inventory_id", "_run").agg(
        F.timestamp_millis(F.max("_ended")).alias("ended_at"),
        F.min("quantity_on_hand").alias("lowest_quantity"),
        F.bool_or(F.col("quantity_on_hand") == 0).alias("ran_out"),
    )
    return found.select(
        "inventory_id", F.timestamp_millis("_run.ms").alias("started_at"), "ended_at", F.col("_run.product_id").alias("product_id"),
        "lowest_quantity", "ran_out",
    )


def _instants_sql(table: str) -> str:
    spec = TABLES[table]
    return f"""
SELECT * FROM ({typed_events_sql(spec)}) v
QUALIFY row_number() OVER (PARTITION BY {spec.key}, source_ts_ms ORDER BY version DESC, kafka_offset DESC) = 1"""


_MS_TIME = "make_timestamptz({} * 1000)".format
_ROW = ", ".join(PRODUCT_VALUES)

# Reference SQL (DuckDB) for the periods, with plain windows over whole keys.
PRODUCT_HISTORY_SQL = f"""
WITH v AS ({_instants_sql("products")}),
b AS (
    SELECT *, lag(is_deleted) OVER w AS gone, lag(row({_ROW})) OVER w AS old
    FROM v WINDOW w AS (PARTITION BY product_id ORDER BY source_ts_ms)),
e AS (
    SELECT * FROM b
    WHERE gone IS NULL OR (is_deleted = 1 AND gone = 0)
       OR (is_deleted = 0 AND (gone = 1 OR old IS DISTINCT FROM row({_ROW})))),
p AS (
    SELECT *, lead(source_ts_ms) OVER (PARTITION BY product_id ORDER BY source_ts_ms) AS until_ms FROM e)
SELECT product_id, {_MS_TIME("source_ts_ms")} AS valid_from, {_MS_TIME("until_ms")} AS valid_to,
       until_ms IS NULL AS is_current, {_ROW}
FROM p WHERE is_deleted = 0
"""

LOW_STOCK_INCIDENTS_SQL = f"""
WITH v AS (
    SELECT *, is_deleted = 0 AND quantity_on_hand <= low_stock_threshold AS low FROM ({_instants_sql("inventory")}) x),
r AS (
    SELECT *, lead(source_ts_ms) OVER w AS next_ms, count(*) FILTER (WHERE NOT low) OVER w AS run
    FROM v WINDOW w AS (PARTITION BY inventory_id ORDER BY source_ts_ms))
SELECT inventory_id, {_MS_TIME("min(source_ts_ms)")} AS started_at,
       {_MS_TIME("nullif(max(coalesce(next_ms, 99999999999999)), 99999999999999)")} AS ended_at,
       arg_min(product_id, source_ts_ms) AS product_id, min(quantity_on_hand) AS lowest_quantity,
       bool_or(quantity_on_hand = 0) AS ran_out
FROM r WHERE low GROUP BY inventory_id, run
"""

ORDER_LINE_PRICE_AUDIT_SQL = f"""
WITH i AS (SELECT * FROM ({current_state_sql(TABLES["order_items"])}) x WHERE is_deleted = 0),
p AS ({PRODUCT_HISTORY_SQL})
SELECT order_item_id, order_id, i.product_id, created_at, quantity, unit_price, price AS catalog_price,
       CAST((unit_price - price) * quantity AS DECIMAL(22, 2)) AS price_effect
FROM i LEFT JOIN p ON i.product_id = p.product_id AND valid_from <= created_at
    AND (created_at < valid_to OR valid_to IS NULL)
WHERE price IS NULL OR price <> unit_price
"""
