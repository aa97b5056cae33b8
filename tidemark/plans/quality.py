"""Data-quality checks over current state.

The five critical checks read resolved current rows *with deletes left in*.
The constraint audits (not-null, domains, uniqueness, references) re-check
the source database's declared constraints against live replica rows.

A check is a ``QualityCheck`` whose ``count`` builds a one-row DataFrame
holding ``failed_count``; ``run_checks`` evaluates any list of checks over
one consistent state and returns (and optionally appends) one result row
per check.  A failing check never raises.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import state as state_sql
from tidemark.operators.state import live_rows
from tidemark.session import run_clock
from tidemark.specs import FOREIGN_KEYS, TABLES, UNIQUE_CONSTRAINTS

State = Mapping[str, DataFrame]


@dataclass(frozen=True)
class QualityCheck:
    name: str
    level: str
    severity: str
    details: str
    count: Callable[[State], DataFrame]
    # What the check reads.
    tables: tuple[str, ...]
    columns: tuple[str, ...]


def _count(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(cond).cast("bigint").alias("failed_count"))


def count_negative_order_totals(state: State) -> DataFrame:
    return _count(state["orders"], F.col("order_total") < 0)


def count_negative_stock(state: State) -> DataFrame:
    return _count(state["inventory"], F.col("quantity_on_hand") < 0)


def count_successful_payments_without_paid_at(state: State) -> DataFrame:
    return _count(state["payments"], (F.col("payment_status") == "SUCCESS") & F.col("paid_at").isNull())


def count_zero_stock_movements(state: State) -> DataFrame:
    return _count(state["stock_movements"], F.col("quantity_delta") == 0)


def count_cancelled_orders_with_successful_payments(state: State) -> DataFrame:
    """(cancelled order, SUCCESS payment) pairs on the same order_id.

    Order ids are unique in current state, so the pair count is the number
    of successful payments whose order is cancelled: a semi join, no pairs
    are built.
    """
    cancelled = state["orders"].where(F.col("order_status") == "CANCELLED").select("order_id")
    success = state["payments"].where(F.col("payment_status") == "SUCCESS").select("order_id")
    return success.join(cancelled, "order_id", "left_semi").agg(F.count(F.lit(1)).cast("bigint").alias("failed_count"))


CRITICAL_CHECKS: tuple[QualityCheck, ...] = (
    QualityCheck(
        "orders_non_negative_total", "warehouse", "CRITICAL",
        "Orders, deleted ones included, whose total is below zero", count_negative_order_totals,
        ("orders",), ("order_total",),
    ),
    QualityCheck(
        "inventory_non_negative", "warehouse", "CRITICAL",
        "Inventory rows, deleted ones included, with less than nothing on hand", count_negative_stock,
        ("inventory",), ("quantity_on_hand",),
    ),
    QualityCheck(
        "successful_payment_has_paid_at", "warehouse", "CRITICAL",
        "Payments in status SUCCESS that lack a time of payment", count_successful_payments_without_paid_at,
        ("payments",), ("payment_status", "paid_at"),
    ),
    QualityCheck(
        "stock_movement_non_zero", "warehouse", "CRITICAL",
        "Stock movements whose quantity change is zero", count_zero_stock_movements,
        ("stock_movements",), ("quantity_delta",),
    ),
    QualityCheck(
        "cancelled_orders_excluded_from_revenue", "mart", "CRITICAL",
        "Pairs of a cancelled order and a payment in status SUCCESS",
        count_cancelled_orders_with_successful_payments,
        ("orders", "payments"), ("order_id", "order_status", "payment_status"),
    ),
)

CHECKS_BY_NAME = {c.name: c for c in CRITICAL_CHECKS}


def check_result(check: QualityCheck, state: State) -> DataFrame:
    """check_name, failed_count, status for one check."""
    return check.count(state).select(
        F.lit(check.name).alias("check_name"),
        F.coalesce(F.col("failed_count"), F.lit(0).cast("bigint")).alias("failed_count"),
    ).withColumn("status", F.when(F.col("failed_count") == 0, "PASS").otherwise("FAIL"))


def run_checks(
    state: State,
    checks: tuple[QualityCheck, ...] = CRITICAL_CHECKS,
    checked_at=None,
    path: str | None = None,
) -> DataFrame:
    """One result row per check; also appended to the log at ``path`` when given."""
    clock = F.lit(checked_at or run_clock())
    rows = None
    for c in checks:
        r = check_result(c, state).select(
            clock.cast("timestamp").alias("checked_at"),
            "check_name",
            F.lit(c.level).alias("check_level"),
            F.lit(c.severity).alias("severity"),
            "status",
            "failed_count",
            F.lit(c.details).alias("details"),
        )
        rows = r if rows is None else rows.unionByName(r)
    if path:
        rows.write.mode("append").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path).where(F.col("checked_at") == clock)
    return rows


def check_not_null(state: State) -> DataFrame:
    """Nulls in source-required columns of live rows, per table and column."""
    parts = []
    for name, spec in TABLES.items():
        required = [c.name for c in spec.columns if c.source_required]
        counts = live_rows(state[name]).agg(
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in required]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in required)
        parts.append(
            counts.selectExpr(
                f"'{name}' as table_name", f"stack({len(required)}, {stack}) as (column_name, null_count)"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rule_violation(col: str, op: str, bound: int):
    c = F.col(col)
    broken = {">=": c < bound, ">": c <= bound, "<>": c == bound}[op]
    return c.isNotNull() & broken


def check_domains(state: State) -> DataFrame:
    """Violations of the value-list and numeric rules over live rows."""
    parts = []
    for name, spec in TABLES.items():
        rules = {}
        for col, allowed in spec.domains.items():
            rules[col] = F.col(col).isNotNull() & ~F.col(col).isin(*allowed)
        for col, (op, bound) in spec.bounds.items():
            rules[col] = _rule_violation(col, op, bound)
        if not rules:
            continue
        counts = live_rows(state[name]).agg(*[F.count_if(v).cast("bigint").alias(k) for k, v in rules.items()])
        stack = ", ".join(f"'{c}', `{c}`" for c in rules)
        parts.append(
            counts.selectExpr(f"'{name}' as table_name", f"stack({len(rules)}, {stack}) as (column_name, violations)")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(state: State) -> DataFrame:
    """Values shared by two or more live rows under a unique constraint."""
    parts = []
    for check_name, (table, cols) in UNIQUE_CONSTRAINTS.items():
        rows = live_rows(state[table])
        for c in cols:
            rows = rows.where(F.col(c).isNotNull())
        parts.append(
            rows.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(check_name).alias("check_name"), F.concat_ws("|", *cols).alias("value"), "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(state: State) -> DataFrame:
    """Orphan counts for each foreign key over live rows on both sides.

    All references are unioned and counted per distinct (foreign key,
    value) first, so a hot parent (a flash-sale product) is one row per key
    before a single anti join against the union of parent keys.
    """
    refs = None
    for child, col, parent in FOREIGN_KEYS:
        r = (
            live_rows(state[child])
            .where(F.col(col).isNotNull())
            .select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.col(col).alias("ref"),
            )
        )
        refs = r if refs is None else refs.unionByName(r)
    counted = refs.groupBy("child_table", "child_column", "parent_table", "ref").agg(F.count(F.lit(1)).alias("n"))
    keys = None
    for parent in dict.fromkeys(p for _, _, p in FOREIGN_KEYS):
        k = live_rows(state[parent]).select(F.lit(parent).alias("parent_table"), F.col(TABLES[parent].key).alias("ref"))
        keys = k if keys is None else keys.unionByName(k)
    orphans = counted.join(keys, ["parent_table", "ref"], "left_anti")
    # Every foreign key gets a row, zero when it has no orphans.
    zero_rows = None
    for child, col, parent in FOREIGN_KEYS:
        z = refs.sparkSession.range(1).select(
            F.lit(child).alias("child_table"),
            F.lit(col).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            F.lit(0).cast("bigint").alias("n"),
        )
        zero_rows = z if zero_rows is None else zero_rows.unionByName(z)
    return (
        orphans.select("child_table", "child_column", "parent_table", "n")
        .unionByName(zero_rows)
        .groupBy("child_table", "child_column", "parent_table")
        .agg(F.sum("n").cast("bigint").alias("orphans"))
    )


def quality_failure_count(results: DataFrame) -> DataFrame:
    """FAIL results over all recorded runs."""
    return results.agg(F.count_if(F.col("status") == "FAIL").cast("bigint").alias("failures"))


def recent_quality_results(results: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest check results."""
    return results.orderBy(F.col("checked_at").desc_nulls_last(), F.col("check_name").asc_nulls_last()).limit(n)


def quality_summary(results: DataFrame) -> DataFrame:
    """Per status: number of results and total failed rows, over all runs."""
    return results.groupBy("status").agg(
        F.count(F.lit(1)).alias("results"),
        F.coalesce(F.sum("failed_count"), F.lit(0)).cast("bigint").alias("failed_total"),
    )


# Reference SQL (DuckDB) for the checks and audits, written from their definitions.
def _check_sql(name: str, count_sql: str) -> str:
    return f"""
SELECT '{name}' AS check_name, failed_count, CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({count_sql}) c
"""


ORDERS_NON_NEGATIVE_TOTAL_SQL = _check_sql(
    "orders_non_negative_total",
    f"SELECT count(*) FILTER (WHERE order_total < 0) AS failed_count FROM ({state_sql.CURRENT_ORDERS_SQL}) o",
)
INVENTORY_NON_NEGATIVE_SQL = _check_sql(
    "inventory_non_negative",
    f"SELECT count(*) FILTER (WHERE quantity_on_hand < 0) AS failed_count FROM ({state_sql.CURRENT_INVENTORY_SQL}) i",
)
SUCCESSFUL_PAYMENT_HAS_PAID_AT_SQL = _check_sql(
    "successful_payment_has_paid_at",
    f"""SELECT count(*) FILTER (WHERE payment_status = 'SUCCESS' AND paid_at IS NULL) AS failed_count
        FROM ({state_sql.CURRENT_PAYMENTS_SQL}) p""",
)
STOCK_MOVEMENT_NON_ZERO_SQL = _check_sql(
    "stock_movement_non_zero",
    f"""SELECT count(*) FILTER (WHERE quantity_delta = 0) AS failed_count
        FROM ({state_sql.CURRENT_STOCK_MOVEMENTS_SQL}) m""",
)
CANCELLED_ORDERS_EXCLUDED_FROM_REVENUE_SQL = _check_sql(
    "cancelled_orders_excluded_from_revenue",
    f"""SELECT count(*) AS failed_count
        FROM ({state_sql.CURRENT_ORDERS_SQL}) o JOIN ({state_sql.CURRENT_PAYMENTS_SQL}) p ON p.order_id = o.order_id
        WHERE o.order_status = 'CANCELLED' AND p.payment_status = 'SUCCESS'""",
)


def _live(table: str) -> str:
    return f"(SELECT * FROM ({state_sql.current_state_sql(TABLES[table])}) x WHERE is_deleted = 0)"


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c.name}' AS column_name, count(*) FILTER (WHERE {c.name} IS NULL) AS null_count "
    f"FROM {_live(t)} l"
    for t, spec in TABLES.items()
    for c in spec.columns
    if c.source_required
)


def _violation_sql(col: str, spec) -> str:
    if col in spec.domains:
        values = ", ".join(f"'{v}'" for v in spec.domains[col])
        return f"{col} IS NOT NULL AND {col} NOT IN ({values})"
    op, bound = spec.bounds[col]
    broken = {">=": "<", ">": "<=", "<>": "="}[op]
    return f"{col} IS NOT NULL AND {col} {broken} {bound}"


CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE {_violation_sql(col, spec)}) AS violations FROM {_live(t)} l"
    for t, spec in TABLES.items()
    for col in list(spec.domains) + list(spec.bounds)
)

CHECK_UNIQUE_SQL = f"""
SELECT 'customers.email' AS check_name, email AS value, count(*) AS rows
FROM {_live("customers")} c WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'products.seller_sku', seller_id || '|' || sku, count(*)
FROM {_live("products")} p WHERE seller_id IS NOT NULL AND sku IS NOT NULL GROUP BY seller_id, sku HAVING count(*) > 1
UNION ALL
SELECT 'inventory.product_id', product_id, count(*)
FROM {_live("inventory")} i WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
"""

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, count(*) AS orphans "
    f"FROM {_live(child)} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
    f"(SELECT {TABLES[parent].key} FROM {_live(parent)} p)"
    for child, col, parent in FOREIGN_KEYS
)

QUALITY_FAILURE_COUNT_SQL = "SELECT count(*) FILTER (WHERE status = 'FAIL') AS failures FROM check_history"

RECENT_QUALITY_RESULTS_SQL = """
SELECT checked_at, check_name, check_level, severity, status, failed_count, details
FROM check_history ORDER BY checked_at DESC, check_name LIMIT 50
"""

QUALITY_SUMMARY_SQL = """
SELECT status, count(*) AS results, COALESCE(sum(failed_count), 0) AS failed_total FROM check_history GROUP BY status
"""
