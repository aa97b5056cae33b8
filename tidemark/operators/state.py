"""Typed row versions and the current state of each captured table.

The version log of a table is append-only: one typed row per change event,
deletes included.  Current state is resolved on read by keeping the highest
(version, offset) per key -- repeated deliveries, retried batches and late
arrivals therefore change nothing.  Filters on deletes or business columns
must come *after* resolution, or an older version would resurface.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.typing import all_typed_columns, typed_columns, types_cleanly, typing_error
from tidemark.operators.decode import decode_events
from tidemark.specs import KEY_COLUMNS, TableSpec, spec as spec_of


def with_typing(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``typing_error`` (NULL when the image types cleanly)."""
    return events.withColumn("typing_error", typing_error(F.col("image"), spec))


def typed_versions(events: DataFrame, spec: TableSpec, extra: list[str] | None = None) -> DataFrame:
    """One typed version row per event of ``spec`` whose image passes typing.

    ``events`` are decoded events (see ``decode_events``); rows of other
    tables are ignored.  Output: the declared columns, ``is_deleted``,
    ``version`` and ``kafka_offset``, plus any ``extra`` columns kept as-is.
    """
    mine = with_typing(events.where(F.col("source_table") == spec.name), spec)
    return mine.where(F.col("typing_error").isNull()).select(
        *typed_columns(F.col("image"), spec),
        F.col("is_deleted").cast("int").alias("is_deleted"),
        F.col("version").cast("bigint").alias("version"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        *(extra or []),
    )


def latest_state(versions: DataFrame, key: str) -> DataFrame:
    """Keep the highest (version, kafka_offset) row per key, deletes included.

    Planned as a top-1-per-group window: Spark inserts a partial group limit
    before the shuffle, so a key that owns a large share of all versions is
    reduced to one row per input partition map-side and never gathers its
    whole history in one task.
    """
    w = Window.partitionBy(key).orderBy(F.col("version").desc(), F.col("kafka_offset").desc())
    return versions.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def live_rows(latest: DataFrame, soft_delete: str | None = None) -> DataFrame:
    """Drop physically deleted rows and, on request, soft-deleted ones."""
    out = latest.where(F.col("is_deleted") == 0)
    if soft_delete:
        out = out.where(F.col(soft_delete).isNull())
    return out


def current_table(messages: DataFrame, table: str) -> DataFrame:
    """Current state of one captured table, straight from raw change messages."""
    return current_state(messages, [table])[table]


def current_state(
    messages: DataFrame, tables: list[str], materialize_to: str | None = None, columns: list[str] | None = None
) -> dict[str, DataFrame]:
    """Current state of several tables: table name -> latest rows (deletes included).

    All tables share one scan, one decode and one top-1-per-key shuffle over
    events that pass their own table's typing.  Rows are typed before the
    shuffle and carry only ``columns`` (names of any of the tables; by default
    all that these declare) and the keys.

    With ``materialize_to`` (a new folder on shared storage) the winners are
    written once, partitioned by table, and every branch reads only its own
    table's files and columns -- worthwhile when many branches read the state.
    """
    tables = list(dict.fromkeys(tables))
    specs = {t: spec_of(t) for t in tables}
    passes = None
    for t, s in specs.items():
        cond, ok = F.col("source_table") == t, types_cleanly(F.col("image"), s)
        passes = F.when(cond, ok) if passes is None else passes.when(cond, ok)
    kept = {
        t: [c for c in s.column_names if columns is None or c in columns or c == s.key] for t, s in specs.items()
    }
    wanted = dict.fromkeys(c for names in kept.values() for c in names)
    typed = all_typed_columns(F.col("image"), F.col("source_table"), tables)
    rows = decode_events(messages, tables).where(passes).select(
        "source_table",
        F.col("primary_key").alias("_key"),
        *[typed[c].alias(c) for c in wanted],
        F.col("is_deleted").cast("int").alias("is_deleted"),
        F.col("version").cast("bigint").alias("version"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
    )
    newest = Window.partitionBy("source_table", "_key").orderBy(F.desc("version"), F.desc("kafka_offset"))
    winners = rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank", "_key")
    if materialize_to:
        winners.write.partitionBy("source_table").parquet(materialize_to)
        # An empty log leaves no files to infer a schema from.
        winners = messages.sparkSession.read.schema(winners.schema).parquet(materialize_to)
    return {
        t: winners.where(F.col("source_table") == t).select(*kept[t], "is_deleted", "version", "kafka_offset")
        for t in tables
    }


def compact_versions(versions: DataFrame, key: str) -> DataFrame:
    """The winning version row per key, delete markers kept.

    Current state computed from the compacted log, alone or together with
    versions appended later, equals current state of the full log.
    """
    return latest_state(versions, key)


def _duck_type(dtype) -> str:
    name = dtype.simpleString()
    return {"string": "VARCHAR", "int": "INTEGER", "timestamp": "TIMESTAMPTZ"}.get(name, name.upper())


def typed_events_sql(spec: TableSpec, extra_filter: str = "") -> str:
    """Reference SQL (DuckDB) for the events of one table that pass typing.

    Typed from the decoded image with DuckDB casts; a row fails typing when
    a required field is missing or any present field does not cast.
    """
    from tidemark.operators.decode import DECODED_MESSAGES_SQL

    typed, checks = [], []
    for c in spec.columns:
        raw = f"json_extract_string(image, '$.\"{c.name}\"')"
        cast = f"TRY_CAST({raw} AS {_duck_type(c.dtype)})"
        typed.append(f"{cast} AS {c.name}")
        if c.typing_required:
            checks.append(f"{raw} IS NOT NULL")
        checks.append(f"({raw} IS NULL OR {cast} IS NOT NULL)")
    return f"""
SELECT {", ".join(typed)}, is_deleted, version, "offset" AS kafka_offset,
       topic AS kafka_topic, "partition" AS kafka_partition, primary_key, op, source_ts_ms
FROM ({DECODED_MESSAGES_SQL}) d
WHERE outcome = 'event' AND source_table = '{spec.name}' AND {" AND ".join(checks)} {extra_filter}
"""


def current_state_sql(spec: TableSpec, extra_filter: str = "") -> str:
    """Reference SQL (DuckDB) for the current state of one table."""
    cols = ", ".join(spec.state_schema.fieldNames())
    return f"""
SELECT {cols} FROM ({typed_events_sql(spec, extra_filter)}) t
QUALIFY row_number() OVER (PARTITION BY primary_key ORDER BY version DESC, kafka_offset DESC) = 1
"""


# Reference SQL (DuckDB) for each table's current state.
CURRENT_CUSTOMERS_SQL = current_state_sql(spec_of("customers"))
CURRENT_SELLERS_SQL = current_state_sql(spec_of("sellers"))
CURRENT_PRODUCTS_SQL = current_state_sql(spec_of("products"))
CURRENT_INVENTORY_SQL = current_state_sql(spec_of("inventory"))
CURRENT_ORDERS_SQL = current_state_sql(spec_of("orders"))
CURRENT_ORDER_ITEMS_SQL = current_state_sql(spec_of("order_items"))
CURRENT_STOCK_MOVEMENTS_SQL = current_state_sql(spec_of("stock_movements"))
CURRENT_PAYMENTS_SQL = current_state_sql(spec_of("payments"))
CURRENT_SHIPMENTS_SQL = current_state_sql(spec_of("shipments"))
CURRENT_REFUNDS_SQL = current_state_sql(spec_of("refunds"))

TYPED_ROWS_SQL = f"""
SELECT kafka_topic, kafka_partition, kafka_offset, payment_id, order_id, payment_status, payment_method, amount,
       paid_at, failed_at, created_at, updated_at, is_deleted, version
FROM ({typed_events_sql(spec_of("payments"))}) t
"""

VERSION_LOG_SQL = "\nUNION ALL\n".join(
    f"SELECT kafka_topic, kafka_partition, kafka_offset, '{name}' AS source_table, primary_key, op, is_deleted, version "
    f"FROM ({typed_events_sql(spec_of(name))}) t{i}"
    for i, name in enumerate(KEY_COLUMNS)
)

COMPACT_VERSIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source_table, {key} AS primary_key, version, kafka_offset, is_deleted "
    f"FROM ({current_state_sql(spec_of(name))}) c{i}"
    for i, (name, key) in enumerate(KEY_COLUMNS.items())
)
