"""Analytics over the change log itself: histories, lateness, redelivery,
status transitions, lifecycles and point-in-time state.

Per-key ordered computations (history numbering, lateness) are split into
time buckets of a key's versions: per-bucket aggregates are small and carry
the cross-bucket part, and the ordered work runs per (key, bucket).  A key
that owns a large share of all events -- such as a flash-sale product's
inventory row -- is therefore spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import member, parse_object
from tidemark.operators.state import latest_state, live_rows, typed_versions
from tidemark.sources.messages import POSITION, distinct_messages
from tidemark.operators import decode as decode_sql
from tidemark.operators import state as state_sql
from tidemark.specs import MONEY_SUM, spec as spec_of

# Versions are source millis * 1e5 + offset term: one bucket = one second of source time.
VERSION_BUCKET = 1000 * 100000


def _bucket(version_col: str = "version"):
    """Exact integer bucket of a version (monotonic in the version)."""
    return F.expr(f"`{version_col}` div {VERSION_BUCKET}")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of decoded events."""
    return distinct_messages(events)


def change_history(events: DataFrame, table: str = "payments", column: str = "payment_status") -> DataFrame:
    """Ordered history of one column per key: seq, version, op, old and new value.

    seq numbers a key's events from 1 by (version, offset).  The rank is the
    count of the key's events in earlier buckets (a running sum over small
    per-bucket counts) plus the row number inside the bucket.
    """
    ev = (
        distinct_events(events.where(F.col("source_table") == table))
        .select(
            "primary_key",
            "version",
            "op",
            F.col("offset").alias("kafka_offset"),
            member(parse_object(F.col("before_text")), column).alias("old_value"),
            member(parse_object(F.col("after_text")), column).alias("new_value"),
        )
        .withColumn("_b", _bucket())
    )
    per_bucket = ev.groupBy("primary_key", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = per_bucket.withColumn(
        "_base",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("primary_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    within = Window.partitionBy("primary_key", "_b").orderBy("version", "kafka_offset")
    return (
        ev.withColumn("_r", F.row_number().over(within))
        .join(before, ["primary_key", "_b"])
        .select(
            "primary_key",
            (F.col("_base") + F.col("_r")).cast("int").alias("seq"),
            "version",
            "op",
            "old_value",
            "new_value",
            "kafka_offset",
        )
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per table: events, and those that arrived after a newer version of their row.

    An event is late when an event of the same table and key with a higher
    version has an earlier broker timestamp.  The earliest timestamp among
    higher versions is the minimum over later buckets (a suffix minimum over
    small per-bucket minima) and over higher versions in the same bucket.
    Both run from the newest version down, so each frame grows by one row at
    a time and a hot key's history takes linear time.

    One shuffle by (table, key, bucket) serves the within-bucket minimum
    and the removal of repeated deliveries (hash partitioning on those keys
    also clusters every position); the per-bucket minima come from a
    partial aggregation, so only small per-bucket rows are shuffled again.
    """
    keys = ["source_table", "primary_key"]
    bucket = [*keys, "_b"]
    ev = events.select(*keys, "version", "timestamp", *POSITION).withColumn("_b", _bucket())
    flagged = (
        ev.withColumn(
            "_within",
            F.min("timestamp").over(
                Window.partitionBy(*bucket).orderBy(F.desc("version")).rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("_copy", F.row_number().over(Window.partitionBy(*bucket, *POSITION).orderBy("version")))
        .where(F.col("_copy") == 1)
    )
    # Per-bucket minima: a partial aggregation, so only one small row per
    # bucket and task is shuffled.
    later_buckets = (
        ev.groupBy(*bucket)
        .agg(F.min("timestamp").alias("_bmin"))
        .withColumn(
            "_after",
            F.min("_bmin").over(Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)),
        )
        .drop("_bmin")
    )
    late = (
        flagged.join(later_buckets, bucket)
        .withColumn("_earliest_newer", F.least("_within", "_after"))
        .withColumn("_late", F.coalesce(F.col("_earliest_newer") < F.col("timestamp"), F.lit(False)))
    )
    return late.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("_late").cast("bigint").alias("late_events")
    )


def redelivery_report(events: DataFrame) -> DataFrame:
    """Per table: events, distinct payloads and redelivered copies.

    Copies are byte-identical values in the same topic.  Payloads are
    compared by their SHA-256 digest so only 32-byte digests are shuffled.
    """
    ev = distinct_events(events).select(
        "source_table", F.concat_ws("/", F.col("topic"), F.sha2(F.col("value"), 256)).alias("_payload")
    )
    out = ev.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("_payload").alias("distinct_payloads")
    )
    return out.withColumn("redelivered", F.col("events") - F.col("distinct_payloads"))


def payment_status_transitions(events: DataFrame) -> DataFrame:
    """Counts of observed payment status changes (before -> after) on updates."""
    ev = events.where((F.col("source_table") == "payments") & (F.col("op") == "u")).select(
        "primary_key",
        "source_ts_ms",
        member(parse_object(F.col("before_text")), "payment_status").alias("from_status"),
        member(parse_object(F.col("after_text")), "payment_status").alias("to_status"),
    )
    changed = ev.where(
        F.col("from_status").isNotNull() & F.col("to_status").isNotNull() & (F.col("from_status") != F.col("to_status"))
    ).dropDuplicates(["primary_key", "source_ts_ms", "from_status", "to_status"])
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def _after_value(column: str):
    return member(parse_object(F.col("after_text")), column)


def order_lifecycle_durations(events: DataFrame) -> DataFrame:
    """Per order: minutes from first event to first PAID, SHIPPED and DELIVERED image."""
    ev = events.where(F.col("source_table") == "orders").select(
        "primary_key", "source_ts_ms", _after_value("order_status").alias("_status")
    )

    def first(status: str):
        return F.min(F.when(F.col("_status") == status, F.col("source_ts_ms")))

    per_order = ev.groupBy("primary_key").agg(
        F.min("source_ts_ms").alias("_created"),
        first("PAID").alias("_paid"),
        first("SHIPPED").alias("_shipped"),
        first("DELIVERED").alias("_delivered"),
    )

    def minutes(c: str):
        return ((F.col(c) - F.col("_created")) / F.lit(60000.0)).cast("double")

    return per_order.select(
        F.col("primary_key").alias("order_id"),
        minutes("_paid").alias("minutes_to_paid"),
        minutes("_shipped").alias("minutes_to_shipped"),
        minutes("_delivered").alias("minutes_to_delivered"),
    )


def shipment_status_durations(events: DataFrame) -> DataFrame:
    """Per shipment: minutes from its first event to its first SHIPPED and DELIVERED image; events without a time don't count."""
    timed = F.when(F.col("source_ts_ms") != 0, F.col("source_ts_ms"))
    ev = events.where(F.col("source_table") == "shipments").select(
        F.col("primary_key").alias("shipment_id"), timed.alias("_ms"), _after_value("shipment_status").alias("_status")
    )

    def minutes(status: str):
        return ((F.min(F.when(F.col("_status") == status, F.col("_ms"))) - F.min("_ms")) / F.lit(60000.0)).cast("double")

    return ev.groupBy("shipment_id").agg(
        minutes("SHIPPED").alias("minutes_to_shipped"), minutes("DELIVERED").alias("minutes_to_delivered")
    )


def seller_daily_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and UTC day: payments that succeeded and refunds that completed on that day.

    Snapshot rows and deletions are no such moments.  A payment or refund counts
    once a day, with its last such version.  Later changes leave a day as it is.
    """
    moments = []
    for table, status, done, money in (
        ("payments", "payment_status", "SUCCESS", "amount"), ("refunds", "refund_status", "COMPLETED", "refund_amount")
    ):
        before = member(parse_object(F.col("before_text")), status)
        rows = typed_versions(events.where(~F.col("op").isin("r", "d")), spec_of(table), extra=[
            F.coalesce(before != done, F.lit(True)).alias("_turned"),
            F.to_date(F.timestamp_millis("source_ts_ms")).alias("day"),
        ])
        rows = rows.where(F.col("_turned") & (F.col(status) == done)).groupBy(spec_of(table).key, "day")
        last = F.max_by(F.struct("order_id", F.col(money).alias("money")), F.struct("version", "kafka_offset"))
        moments.append(rows.agg(last.alias("_last")).select("day", "_last.*", F.lit(table).alias("_table")))
    per_order = moments[0].unionByName(moments[1]).groupBy("order_id", "day").agg(*(
        F.sum(F.when(F.col("_table") == table, F.col("money"))).alias(table) for table in ("payments", "refunds")
    ))
    per_seller = per_order.join(orders.select("order_id", "seller_id"), "order_id", "left").groupBy("seller_id", "day").agg(*(
        F.coalesce(F.sum(table), F.lit(0)).cast(MONEY_SUM).alias(name)
        for table, name in (("payments", "gross_revenue"), ("refunds", "refund_amount"))
    ))
    return per_seller.withColumn("net_revenue", (F.col("gross_revenue") - F.col("refund_amount")).cast(MONEY_SUM))


def daily_order_activity(events: DataFrame) -> DataFrame:
    """Per UTC day of source commit: new orders, payments succeeded,
    cancellations and completed refunds (distinct keys per day)."""
    tables = ["orders", "payments", "refunds"]
    status_col = {"orders": "order_status", "payments": "payment_status", "refunds": "refund_status"}
    ev = events.where(F.col("source_table").isin(*tables))
    col_for_table = F.create_map(*[x for t in tables for x in (F.lit(t), F.lit(status_col[t]))])
    ev = ev.select(
        "source_table",
        "primary_key",
        "op",
        F.to_date(F.timestamp_millis(F.col("source_ts_ms"))).alias("day"),
        parse_object(F.col("before_text")).alias("_before"),
        parse_object(F.col("after_text")).alias("_after"),
        F.try_element_at(col_for_table, F.col("source_table")).alias("_sc"),
    ).select(
        "source_table",
        "primary_key",
        "op",
        "day",
        F.try_element_at(F.col("_before"), F.col("_sc")).alias("_old"),
        F.try_element_at(F.col("_after"), F.col("_sc")).alias("_new"),
    )

    def turns(table: str, status: str):
        return (
            (F.col("source_table") == table)
            & (F.col("_new") == status)
            & (F.col("_old").isNull() | (F.col("_old") != status))
        )

    def key_if(cond):
        return F.when(cond, F.col("primary_key"))

    flagged = ev.select(
        "day",
        key_if((F.col("source_table") == "orders") & (F.col("op") == "c")).alias("_new_order"),
        key_if(turns("payments", "SUCCESS")).alias("_paid"),
        key_if(turns("orders", "CANCELLED")).alias("_cancelled"),
        key_if(turns("refunds", "COMPLETED")).alias("_refunded"),
    ).where(
        F.col("_new_order").isNotNull()
        | F.col("_paid").isNotNull()
        | F.col("_cancelled").isNotNull()
        | F.col("_refunded").isNotNull()
    )
    return flagged.groupBy("day").agg(
        F.count_distinct("_new_order").alias("new_orders"),
        F.count_distinct("_paid").alias("payments_succeeded"),
        F.count_distinct("_cancelled").alias("cancellations"),
        F.count_distinct("_refunded").alias("refunds_completed"),
    )


def orders_as_of(events: DataFrame, as_of_ms) -> DataFrame:
    """Orders as they stood at ``as_of_ms`` (epoch millis; a literal or a scalar Column)."""
    s = spec_of("orders")
    mine = events.where(F.col("source_ts_ms") <= as_of_ms)
    return latest_state(typed_versions(mine, s), s.key).select(*s.state_schema.fieldNames())


def order_reconciliation(order_extract: DataFrame, cdc_orders_as_of: DataFrame) -> DataFrame:
    """Row-level differences between a batch extract and live CDC orders at its time."""
    b = order_extract.select(
        "order_id",
        F.col("order_status").alias("batch_order_status"),
        F.col("order_total").alias("batch_order_total"),
        F.col("deleted_at").alias("_b_deleted"),
        F.lit(True).alias("_in_batch"),
    )
    c = live_rows(cdc_orders_as_of).select(
        "order_id",
        F.col("order_status").alias("cdc_order_status"),
        F.col("order_total").alias("cdc_order_total"),
        F.col("deleted_at").alias("_c_deleted"),
        F.lit(True).alias("_in_cdc"),
    )
    j = b.join(c, "order_id", "full_outer")
    differs = (
        ~F.col("batch_order_status").eqNullSafe(F.col("cdc_order_status"))
        | ~F.col("batch_order_total").eqNullSafe(F.col("cdc_order_total"))
        | ~F.col("_b_deleted").eqNullSafe(F.col("_c_deleted"))
    )
    status = (
        F.when(F.col("_in_cdc").isNull(), "missing_in_cdc")
        .when(F.col("_in_batch").isNull(), "missing_in_batch")
        .when(differs, "differs")
    )
    return (
        j.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "order_id",
            "status",
            "batch_order_status",
            "cdc_order_status",
            F.col("batch_order_total").cast("decimal(12,2)").alias("batch_order_total"),
            F.col("cdc_order_total").cast("decimal(12,2)").alias("cdc_order_total"),
        )
    )


# Reference SQL (DuckDB) for the change-log analytics, written from their definitions.
_EVENTS = f"(SELECT * FROM ({decode_sql.DECODED_MESSAGES_SQL}) d WHERE outcome = 'event')"

CHANGE_HISTORY_SQL = f"""
SELECT primary_key,
       CAST(row_number() OVER (PARTITION BY primary_key ORDER BY version, "offset") AS INTEGER) AS seq,
       version, op,
       json_extract_string(before_j, '$.payment_status') AS old_value,
       json_extract_string(after_j, '$.payment_status') AS new_value,
       "offset" AS kafka_offset
FROM {_EVENTS} e WHERE source_table = 'payments'
"""

LATE_ARRIVALS_SQL = f"""
WITH e AS (SELECT source_table, primary_key, version, "timestamp" AS ts FROM {_EVENTS} x)
SELECT source_table, count(*) AS events,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM e n WHERE n.source_table = e.source_table AND n.primary_key = e.primary_key
             AND n.version > e.version AND n.ts < e.ts)) AS late_events
FROM e GROUP BY source_table
"""

REDELIVERY_REPORT_SQL = f"""
SELECT source_table, count(*) AS events, count(DISTINCT (topic, value)) AS distinct_payloads,
       count(*) - count(DISTINCT (topic, value)) AS redelivered
FROM {_EVENTS} e GROUP BY source_table
"""

PAYMENT_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions FROM (
    SELECT DISTINCT primary_key, source_ts_ms,
           json_extract_string(before_j, '$.payment_status') AS from_status,
           json_extract_string(after_j, '$.payment_status') AS to_status
    FROM {_EVENTS} e WHERE source_table = 'payments' AND op = 'u') t
WHERE from_status IS NOT NULL AND to_status IS NOT NULL AND from_status <> to_status
GROUP BY from_status, to_status
"""

ORDER_LIFECYCLE_DURATIONS_SQL = f"""
WITH e AS (SELECT primary_key, source_ts_ms, json_extract_string(after_j, '$.order_status') AS st
           FROM {_EVENTS} x WHERE source_table = 'orders'),
     o AS (SELECT primary_key, min(source_ts_ms) AS c,
                  min(source_ts_ms) FILTER (WHERE st = 'PAID') AS p,
                  min(source_ts_ms) FILTER (WHERE st = 'SHIPPED') AS s,
                  min(source_ts_ms) FILTER (WHERE st = 'DELIVERED') AS d
           FROM e GROUP BY primary_key)
SELECT primary_key AS order_id, (p - c) / 60000.0 AS minutes_to_paid, (s - c) / 60000.0 AS minutes_to_shipped,
       (d - c) / 60000.0 AS minutes_to_delivered
FROM o
"""

DAILY_ORDER_ACTIVITY_SQL = f"""
WITH e AS (
    SELECT source_table, primary_key, op,
           CAST(to_timestamp(source_ts_ms / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day,
           json_extract_string(before_j, '$.' || CASE source_table WHEN 'orders' THEN 'order_status'
               WHEN 'payments' THEN 'payment_status' ELSE 'refund_status' END) AS old_s,
           json_extract_string(after_j, '$.' || CASE source_table WHEN 'orders' THEN 'order_status'
               WHEN 'payments' THEN 'payment_status' ELSE 'refund_status' END) AS new_s
    FROM {_EVENTS} x WHERE source_table IN ('orders', 'payments', 'refunds')),
f AS (
    SELECT day,
        CASE WHEN source_table = 'orders' AND op = 'c' THEN primary_key END AS n,
        CASE WHEN source_table = 'payments' AND new_s = 'SUCCESS' AND (old_s IS NULL OR old_s <> 'SUCCESS')
             THEN primary_key END AS p,
        CASE WHEN source_table = 'orders' AND new_s = 'CANCELLED' AND (old_s IS NULL OR old_s <> 'CANCELLED')
             THEN primary_key END AS c,
        CASE WHEN source_table = 'refunds' AND new_s = 'COMPLETED' AND (old_s IS NULL OR old_s <> 'COMPLETED')
             THEN primary_key END AS r
    FROM e)
SELECT day, count(DISTINCT n) AS new_orders, count(DISTINCT p) AS payments_succeeded,
       count(DISTINCT c) AS cancellations, count(DISTINCT r) AS refunds_completed
FROM f WHERE n IS NOT NULL OR p IS NOT NULL OR c IS NOT NULL OR r IS NOT NULL
GROUP BY day
"""

_AS_OF = "AND source_ts_ms <= (SELECT epoch_ms(max(updated_at)) FROM order_extract)"

ORDERS_AS_OF_SQL = state_sql.current_state_sql(spec_of("orders"), _AS_OF)

ORDER_RECONCILIATION_SQL = f"""
WITH c AS (SELECT * FROM ({ORDERS_AS_OF_SQL}) x WHERE is_deleted = 0)
SELECT COALESCE(b.order_id, c.order_id) AS order_id,
       CASE WHEN c.order_id IS NULL THEN 'missing_in_cdc' WHEN b.order_id IS NULL THEN 'missing_in_batch'
            ELSE 'differs' END AS status,
       b.order_status AS batch_order_status, c.order_status AS cdc_order_status,
       b.order_total AS batch_order_total, c.order_total AS cdc_order_total
FROM order_extract b FULL OUTER JOIN c ON b.order_id = c.order_id
WHERE b.order_id IS NULL OR c.order_id IS NULL
   OR b.order_status IS DISTINCT FROM c.order_status
   OR b.order_total IS DISTINCT FROM c.order_total
   OR b.deleted_at IS DISTINCT FROM c.deleted_at
"""


def key_churn_report(events: DataFrame) -> DataFrame:
    """Per table: keys created, keys deleted and keys created again after a delete.

    A key is created when it has an insert or snapshot event, deleted when
    it has a delete event, and resurrected when an insert or snapshot event
    has a higher version than one of its deletes.  A payload that was sent
    again counts by its first delivery, as a copy's later offset would
    otherwise put an old insert behind the delete that followed it.
    """
    creates = F.col("op").isin("c", "r")
    payload = F.sha2(F.col("value"), 256).alias("_payload")
    first = events.groupBy("source_table", "primary_key", "op", "topic", payload).agg(F.min("version").alias("version"))
    per_key = first.groupBy("source_table", "primary_key").agg(
        F.max(F.when(creates, F.col("version"))).alias("_last_create"),
        F.min(F.when(F.col("op") == "d", F.col("version"))).alias("_first_delete"),
    )
    return per_key.groupBy("source_table").agg(
        F.count_if(F.col("_last_create").isNotNull()).cast("bigint").alias("keys_created"),
        F.count_if(F.col("_first_delete").isNotNull()).cast("bigint").alias("keys_deleted"),
        F.count_if(F.col("_last_create") > F.col("_first_delete")).cast("bigint").alias("keys_resurrected"),
    )


KEY_CHURN_REPORT_SQL = f"""
WITH k AS (
    SELECT source_table, primary_key,
           max(version) FILTER (WHERE op IN ('c', 'r')) AS last_create,
           min(version) FILTER (WHERE op = 'd') AS first_delete
    FROM (SELECT source_table, primary_key, op, topic, value, min(version) AS version
          FROM {_EVENTS} x GROUP BY ALL) e
    GROUP BY source_table, primary_key)
SELECT source_table,
       count(*) FILTER (WHERE last_create IS NOT NULL) AS keys_created,
       count(*) FILTER (WHERE first_delete IS NOT NULL) AS keys_deleted,
       count(*) FILTER (WHERE last_create > first_delete) AS keys_resurrected
FROM k GROUP BY source_table
"""


SHIPMENT_STATUS_DURATIONS_SQL = f"""
WITH e AS (SELECT primary_key, nullif(source_ts_ms, 0) AS ms, json_extract_string(after_j, '$.shipment_status') AS st
           FROM {_EVENTS} x WHERE source_table = 'shipments')
SELECT primary_key AS shipment_id,
       (min(ms) FILTER (WHERE st = 'SHIPPED') - min(ms)) / 60000.0 AS minutes_to_shipped,
       (min(ms) FILTER (WHERE st = 'DELIVERED') - min(ms)) / 60000.0 AS minutes_to_delivered
FROM e GROUP BY primary_key
"""


def _moments_sql(table: str, status: str, done: str, money: str) -> str:
    """The last version per key and day in which ``status`` turned to ``done``."""
    turned = f"""SELECT topic, "partition", "offset" FROM {_EVENTS} x
        WHERE coalesce(json_extract_string(before_j, '$.{status}'), '') <> '{done}'"""
    return f"""
SELECT order_id, CAST(to_timestamp(source_ts_ms / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day, {money} AS money
FROM ({state_sql.typed_events_sql(spec_of(table))}) v
WHERE op NOT IN ('r', 'd') AND {status} = '{done}' AND (kafka_topic, kafka_partition, kafka_offset) IN ({turned})
QUALIFY row_number() OVER (PARTITION BY primary_key, day ORDER BY version DESC, kafka_offset DESC) = 1"""


SELLER_DAILY_REVENUE_SQL = f"""
WITH m AS (
    SELECT order_id, day, money AS paid, 0 AS back FROM ({_moments_sql("payments", "payment_status", "SUCCESS", "amount")}) p
    UNION ALL
    SELECT order_id, day, 0, money FROM ({_moments_sql("refunds", "refund_status", "COMPLETED", "refund_amount")}) r)
SELECT seller_id, day, CAST(sum(paid) AS DECIMAL(22, 2)) AS gross_revenue, CAST(sum(back) AS DECIMAL(22, 2)) AS refund_amount,
       CAST(sum(paid) - sum(back) AS DECIMAL(22, 2)) AS net_revenue
FROM m LEFT JOIN ({state_sql.CURRENT_ORDERS_SQL}) o ON o.order_id = m.order_id GROUP BY seller_id, day
"""
