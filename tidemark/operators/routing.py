"""Routing decoded events to their tables and separating failures.

One decode pass serves every table: each event is typed against the spec
of its own ``source_table`` in a single projection, so the mixed stream is
never re-parsed per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.typing import typing_error
from tidemark.operators.decode import EVENT, FAIL
from tidemark.sources.messages import POSITION
from tidemark.specs import TABLES

DECODE_STAGE, TYPING_STAGE = "decode", "typing"


def with_typing_errors(decoded: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Add ``typing_error`` for events (against their table's spec), NULL otherwise.

    With ``tables`` given, only those tables' rules are built; events of
    other tables get no typing error.
    """
    expr = None
    for name, spec in TABLES.items():
        if tables is not None and name not in tables:
            continue
        cond = (F.col("outcome") == EVENT) & (F.col("source_table") == name)
        err = typing_error(F.col("image"), spec)
        expr = F.when(cond, err) if expr is None else expr.when(cond, err)
    return decoded.withColumn("typing_error", expr)


def failures(typed: DataFrame) -> DataFrame:
    """Records that failed decoding or typing, with stage and reason, in message layout."""
    failed = typed.where((F.col("outcome") == FAIL) | F.col("typing_error").isNotNull())
    return failed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        F.when(F.col("outcome") == FAIL, F.lit(DECODE_STAGE)).otherwise(F.lit(TYPING_STAGE)).alias("stage"),
        F.coalesce(F.col("error"), F.col("typing_error")).alias("error"),
    )


def split_failures(typed: DataFrame) -> DataFrame:
    """One row per failing (topic, partition, offset): stage and reason."""
    return (
        failures(typed)
        .select(*POSITION, "stage", F.col("error").alias("reason"))
        .dropDuplicates(POSITION)
    )


def route_counts(events: DataFrame) -> DataFrame:
    """Events per destination table (by ``source_table``, not by arrival topic)."""
    return events.groupBy("source_table").agg(F.count(F.lit(1)).alias("events"))
