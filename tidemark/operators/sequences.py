"""Rows beside their neighbours in time, for keys of any size.

A window over a whole key would gather its history in one task, however long
it is.  Here each key's time is cut into blocks.  Windows run within (key,
block), and one small row per block carries what crosses its borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MS = 3_600_000


def _blocked(rows: DataFrame, at: str) -> DataFrame:
    return rows.withColumn("_block", F.expr(f"`{at}` div {BLOCK_MS}"))


def with_neighbours(rows: DataFrame, key: str, at: str, columns: list[str]) -> DataFrame:
    """Add ``previous`` and ``next``: structs of ``at`` and ``columns`` of the key's rows just before and after.

    ``at`` (epoch millis) must differ between the rows of a key.  Each is NULL
    where there is no such row.
    """
    value = F.struct(at, *columns)
    blocks = _blocked(rows, at).groupBy(key, "_block").agg(F.min_by(value, at).alias("_first"), F.max_by(value, at).alias("_last"))
    in_order = Window.partitionBy(key).orderBy("_block")
    borders = blocks.select(
        key, "_block", F.lag("_last").over(in_order).alias("_before"), F.lead("_first").over(in_order).alias("_after")
    )
    within = Window.partitionBy(key, "_block").orderBy(at)
    near = _blocked(rows, at).withColumns({"previous": F.lag(value).over(within), "next": F.lead(value).over(within)})
    return near.join(borders, [key, "_block"]).withColumns(
        {"previous": F.coalesce("previous", "_before"), "next": F.coalesce("next", "_after")}
    ).drop("_block", "_before", "_after")


def with_latest(rows: DataFrame, key: str, at: str, order: list[str], value: str) -> DataFrame:
    """Replace ``value`` by the key's latest one that is not NULL, up to and including the row itself.

    Rows follow each other by ``at`` (epoch millis), then ``order``.
    """
    position = F.struct(at, *order)
    known = _blocked(rows, at).where(F.col(value).isNotNull() & F.col(key).isNotNull())
    blocks = _blocked(rows, at).select(key, "_block").distinct().join(
        known.groupBy(key, "_block").agg(F.max_by(value, position).alias("_last")), [key, "_block"], "left"
    )
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    borders = blocks.select(key, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    within = Window.partitionBy(key, "_block").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, 0)
    filled = _blocked(rows, at).withColumn(value, F.last(value, ignorenulls=True).over(within))
    return filled.join(borders, [key, "_block"], "left").withColumn(value, F.coalesce(value, "_before")).drop("_block", "_before")
