"""Pipeline health: ingest figures, freshness, failures, lag and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import decode as decode_sql
from tidemark.operators import state as state_sql
from tidemark.plans import views
from tidemark.specs import MONEY_SUM
from tidemark.sources.messages import POSITION


def ingest_summary(raw_log: DataFrame) -> DataFrame:
    """Events captured, distinct tables and latest ingest time (NULL if none)."""
    return raw_log.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("source_table").alias("tables"),
        F.max("ingested_at").alias("latest_ingested_at"),
    )


def table_freshness(version_rows: DataFrame) -> DataFrame:
    """Per table: version rows written and the latest ingest time."""
    return version_rows.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("version_rows"), F.max("ingested_at").alias("latest_ingested_at")
    )


def topic_freshness(raw_log: DataFrame) -> DataFrame:
    """Per topic: latest ingest time and events, newest first."""
    return (
        raw_log.groupBy("kafka_topic")
        .agg(F.max("ingested_at").alias("latest_ingested_at"), F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("latest_ingested_at").desc_nulls_last(), F.col("kafka_topic").asc_nulls_last())
    )


def events_by_table(raw_log: DataFrame) -> DataFrame:
    return raw_log.groupBy("source_table").agg(F.count(F.lit(1)).alias("events"))


def events_by_table_op(raw_log: DataFrame) -> DataFrame:
    return raw_log.groupBy("source_table", "op").agg(F.count(F.lit(1)).alias("events"))


def recent_log(event_log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest log rows without the context JSON."""
    return (
        event_log.orderBy(
            F.col("logged_at").desc_nulls_last(),
            F.col("kafka_topic").desc_nulls_last(),
            F.col("kafka_partition").desc_nulls_last(),
            F.col("kafka_offset").desc_nulls_last(),
        )
        .limit(n)
        .select(
            "logged_at", "level", "component", "event_type", "source_table", "message",
            "kafka_topic", "kafka_partition", "kafka_offset",
        )
    )


def batch_vs_cdc(order_extract: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Order count and total of a batch extract beside the live CDC orders.

    Both sides are one-row aggregates folded into one row by a union and a
    global aggregate.
    """
    batch = order_extract.agg(
        F.count(F.lit(1)).alias("batch_orders"),
        F.coalesce(F.sum("order_total"), F.lit(0)).cast(MONEY_SUM).alias("batch_total"),
    ).select("*", F.lit(None).cast("bigint").alias("cdc_orders"), F.lit(None).cast(MONEY_SUM).alias("cdc_total"))
    cdc = fact_orders.agg(
        F.count(F.lit(1)).alias("cdc_orders"),
        F.coalesce(F.sum("order_total"), F.lit(0)).cast(MONEY_SUM).alias("cdc_total"),
    ).select(F.lit(None).cast("bigint").alias("batch_orders"), F.lit(None).cast(MONEY_SUM).alias("batch_total"), "*")
    both = batch.unionByName(cdc).agg(
        F.max("batch_orders").alias("batch_orders"),
        F.max("batch_total").alias("batch_total"),
        F.max("cdc_orders").alias("cdc_orders"),
        F.max("cdc_total").alias("cdc_total"),
    )
    return both.select(
        "batch_orders",
        "batch_total",
        "cdc_orders",
        "cdc_total",
        (F.col("cdc_orders") - F.col("batch_orders")).alias("orders_diff"),
        (F.col("cdc_total") - F.col("batch_total")).cast(MONEY_SUM).alias("total_diff"),
    )


def consumer_lag(messages: DataFrame, offset_commits: DataFrame) -> DataFrame:
    """Per group, topic and partition: committed position, end of log and lag.

    The committed position is the latest non-null commit (largest on ties);
    the end of log is the largest offset seen plus one.  Both sides are
    aggregated before the join, which then sees one row per partition.
    """
    groups = offset_commits.select("consumer_group", "topic", "partition").distinct()
    committed = (
        offset_commits.where(F.col("committed_offset").isNotNull())
        .groupBy("consumer_group", "topic", "partition")
        .agg(
            F.max_by("committed_offset", F.struct("captured_at", "committed_offset")).alias("current_offset")
        )
    )
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("high_watermark"))
    out = groups.join(committed, ["consumer_group", "topic", "partition"], "left").join(
        ends, ["topic", "partition"], "left"
    )
    out = out.select(
        "consumer_group",
        "topic",
        "partition",
        F.coalesce("current_offset", F.lit(0).cast("bigint")).alias("current_offset"),
        F.coalesce("high_watermark", F.lit(0).cast("bigint")).alias("high_watermark"),
    )
    return out.withColumn("lag", F.col("high_watermark") - F.col("current_offset"))


def _latencies(events: DataFrame) -> DataFrame:
    """One latency per distinct event with a known source time."""
    return (
        events.where(F.col("source_ts_ms") != 0)
        .select(
            *POSITION,
            "source_table",
            (F.unix_millis(F.col("timestamp")) - F.col("source_ts_ms")).alias("latency_ms"),
        )
        .dropDuplicates(POSITION)
    )


def ingest_latency(events: DataFrame) -> DataFrame:
    """Per table: min, mean and max delay from source commit to the log."""
    return _latencies(events).groupBy("source_table").agg(
        F.min("latency_ms").alias("min_latency_ms"),
        F.avg("latency_ms").cast("double").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def ingest_latency_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 latency per table (rank error <= 1/accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        _latencies(events)
        .groupBy("source_table")
        .agg(q.alias("q"))
        .select(
            "source_table",
            F.col("q")[0].cast("bigint").alias("p50_ms"),
            F.col("q")[1].cast("bigint").alias("p95_ms"),
            F.col("q")[2].cast("bigint").alias("p99_ms"),
        )
    )


# Reference SQL (DuckDB) for the health figures with fixed results.
_EVENTS = f"(SELECT * FROM ({decode_sql.DECODED_MESSAGES_SQL}) d WHERE outcome = 'event')"

EVENTS_BY_TABLE_SQL = f"SELECT source_table, count(*) AS events FROM {_EVENTS} e GROUP BY source_table"

EVENTS_BY_TABLE_OP_SQL = f"SELECT source_table, op, count(*) AS events FROM {_EVENTS} e GROUP BY source_table, op"

BATCH_VS_CDC_SQL = f"""
WITH b AS (SELECT count(*) AS n, CAST(COALESCE(sum(order_total), 0) AS DECIMAL(22,2)) AS t FROM order_extract),
     c AS (SELECT count(*) AS n, CAST(COALESCE(sum(order_total), 0) AS DECIMAL(22,2)) AS t
           FROM ({views.FACT_ORDERS_SQL}) f)
SELECT b.n AS batch_orders, b.t AS batch_total, c.n AS cdc_orders, c.t AS cdc_total,
       c.n - b.n AS orders_diff, CAST(c.t - b.t AS DECIMAL(22,2)) AS total_diff
FROM b, c
"""

CONSUMER_LAG_SQL = """
WITH g AS (SELECT DISTINCT consumer_group, topic, "partition" FROM offset_commits),
     c AS (
        SELECT consumer_group, topic, "partition", committed_offset FROM offset_commits
        WHERE committed_offset IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
                                   ORDER BY captured_at DESC, committed_offset DESC) = 1),
     h AS (SELECT topic, "partition", max("offset") + 1 AS hw FROM change_messages GROUP BY topic, "partition")
SELECT g.consumer_group, g.topic, g."partition", COALESCE(c.committed_offset, 0) AS current_offset,
       COALESCE(h.hw, 0) AS high_watermark, COALESCE(h.hw, 0) - COALESCE(c.committed_offset, 0) AS lag
FROM g LEFT JOIN c USING (consumer_group, topic, "partition") LEFT JOIN h USING (topic, "partition")
"""

INGEST_LATENCY_SQL = f"""
SELECT source_table, min(l) AS min_latency_ms, avg(l) AS avg_latency_ms, max(l) AS max_latency_ms
FROM (SELECT source_table, epoch_ms("timestamp") - source_ts_ms AS l FROM {_EVENTS} e WHERE source_ts_ms <> 0) x
GROUP BY source_table
"""

FAILED_EVENT_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM ({decode_sql.DECODED_MESSAGES_SQL}) d WHERE outcome = 'fail')
     + (SELECT count(*) FROM {_EVENTS} e)
     - (SELECT count(*) FROM ({state_sql.VERSION_LOG_SQL}) v) AS failed_events
"""
