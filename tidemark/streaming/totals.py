"""Running totals over the latest version of every row, kept current from the change stream.

Each micro-batch is reduced to the newest version per key.  Where that beats
the version counted so far, the row's old share is taken back and its new one
added.  Only these differences are written, summed up per group, so a batch
costs as much as its own changes however large the totals are.

Under ``root``, for batch n:

    versions/batch_id=<n>/    the batch's newest version per key
    changes/batch_id=<n>/     what they change in the totals
    versions_base/upto=<n>/, changes_base/upto=<n>/    both as of batch n, every ``COMPACT_EVERY`` batches

A retried batch reads only what earlier batches wrote and overwrites its own
directories, so it changes nothing.  A restart resumes from the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.decode import decode_events
from tidemark.operators.state import CURRENT_ORDER_ITEMS_SQL, latest_state, typed_versions
from tidemark.session import finished
from tidemark.specs import MONEY_SUM, spec as spec_of

COMPACT_EVERY = 20


@dataclass(frozen=True)
class Totals:
    """Sums over the live rows of one table.

    ``groups`` and ``sums`` map the names of the result's columns to
    expressions over the table's columns.  Rows with a null in ``required``
    don't count.
    """

    table: str
    groups: dict[str, Column]
    sums: dict[str, Column]
    required: str
    schema: T.StructType


def hourly_sales() -> Totals:
    """Order lines, units and amount per product and hour of ordering."""
    return Totals(
        "order_items",
        {"hour": F.date_trunc("hour", "created_at"), "product_id": F.col("product_id")},
        {"order_lines": F.lit(1), "units_sold": F.col("quantity"), "ordered_amount": F.col("line_total")},
        "created_at",
        T.StructType([
            T.StructField("hour", T.TimestampType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("order_lines", T.LongType()),
            T.StructField("units_sold", T.LongType()),
            T.StructField("ordered_amount", MONEY_SUM),
        ]),
    )


def _stored(spark: SparkSession, root: str, name: str, schema: T.StructType, upto: int) -> DataFrame:
    """What batches up to ``upto`` wrote as ``name``: the newest base and the batches after it."""
    base = max((n for n in finished(spark, f"{root}/{name}_base") if n <= upto), default=-1)
    found = [f"{root}/{name}/batch_id={n}" for n in range(base + 1, upto + 1)]
    if base >= 0:
        found.append(f"{root}/{name}_base/upto={base}")
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def _summed(shares: DataFrame, totals: Totals) -> DataFrame:
    """Shares added up per group, without groups in which all sums are 0."""
    sums = [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in totals.sums]
    return shares.groupBy(*totals.groups).agg(*sums).where(" or ".join(f"{c} != 0" for c in totals.sums))


def update_totals(batch: DataFrame, batch_id: int, root: str, totals: Totals) -> None:
    """Take one micro-batch of change messages into the totals."""
    spark, spec = batch.sparkSession, spec_of(totals.table)
    columns = spec.state_schema.fieldNames()
    own = f"{root}/versions/batch_id={batch_id}"
    newest = latest_state(typed_versions(decode_events(batch, [totals.table]), spec), spec.key)
    newest.write.mode("overwrite").parquet(own)
    newest = spark.read.schema(spec.state_schema).parquet(own)

    before = _stored(spark, root, "versions", spec.state_schema, batch_id - 1)
    before = latest_state(before.join(newest.select(spec.key), spec.key, "left_semi"), spec.key)
    pairs = newest.select(spec.key, F.struct(*columns).alias("new")).join(
        before.select(spec.key, F.struct(*columns).alias("old")), spec.key, "left"
    )
    order = [F.struct(f"{side}.version", f"{side}.kafka_offset") for side in ("new", "old")]
    pairs = pairs.where(F.col("old").isNull() | (order[0] > order[1]))
    shares = pairs.select(F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row"))
    ))).select("sign", "row.*")
    live = shares.where((F.col("is_deleted") == 0) & F.col(totals.required).isNotNull()).select(
        *[c.alias(name) for name, c in totals.groups.items()],
        *[(c * F.col("sign")).alias(name) for name, c in totals.sums.items()],
    )
    _summed(live, totals).write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")

    if (batch_id + 1) % COMPACT_EVERY == 0:
        versions = latest_state(_stored(spark, root, "versions", spec.state_schema, batch_id), spec.key)
        changes = _summed(_stored(spark, root, "changes", totals.schema, batch_id), totals)
        for name, rows in (("versions", versions), ("changes", changes)):
            # A retried batch finds its own base finished; it holds the same rows.
            if batch_id not in finished(spark, f"{root}/{name}_base"):
                rows.write.mode("overwrite").parquet(f"{root}/{name}_base/upto={batch_id}")


def read_totals(spark: SparkSession, root: str, totals: Totals) -> DataFrame:
    """The totals after the last finished batch."""
    last = max(finished(spark, f"{root}/changes"), default=-1)
    return _summed(_stored(spark, root, "changes", totals.schema, last), totals)


def start_totals(messages: DataFrame, root: str, checkpoint: str, totals: Totals, available_now: bool = True) -> StreamingQuery:
    """Keep ``totals`` current over a streaming DataFrame of change messages."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: update_totals(batch, batch_id, root, totals))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Reference SQL (DuckDB) for the hourly sales after all input.
HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, product_id, count(*) AS order_lines,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(line_total) AS DECIMAL(22, 2)) AS ordered_amount
FROM ({CURRENT_ORDER_ITEMS_SQL}) i WHERE is_deleted = 0 AND created_at IS NOT NULL GROUP BY ALL
"""
