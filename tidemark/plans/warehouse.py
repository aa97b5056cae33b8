"""Loading the change log day by day into stored row versions.

Each day is one batch of the stored log (see ``tidemark.sinks.changelog``).
After it the business overview and the quality checks are computed from the
stored state: the last compaction and the days since.  Loading a day again
overwrites what that day wrote and gives the same figures.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.decode import decode
from tidemark.operators.routing import with_typing_errors
from tidemark.plans.marts import mart_executive_overview
from tidemark.plans.quality import CRITICAL_CHECKS, run_checks
from tidemark.session import run_clock
from tidemark.sinks import changelog
from tidemark.sources.messages import distinct_messages
from tidemark.specs import MONEY_SUM

OVERVIEW_TABLES = ["orders", "payments", "refunds", "sellers"]
COMPACT_EVERY_DAYS = 7
FIGURES_AT_ONCE = 4

LOAD_SCHEMA = T.StructType(
    [T.StructField("load_date", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in ("events", "failures", "total_orders", "cancelled_orders", "successful_payments")]
    + [T.StructField(c, MONEY_SUM) for c in ("gmv", "refund_amount")]
    + [T.StructField("active_sellers", T.LongType()), T.StructField("failed_checks", T.IntegerType())]
)


def batch_of(day: dt.date) -> int:
    """The stored batch of a day: its date as yyyymmdd."""
    return int(day.strftime("%Y%m%d"))


def quality_log_path(root: str) -> str:
    return f"{root}/data_quality_results"


def load_day(messages: DataFrame, root: str, day: dt.date, clock: dt.datetime) -> dict[str, int]:
    """Append the messages of one UTC day to the stored log; returns its numbers of events and failures."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    own = messages.where((F.col("timestamp") >= start) & (F.col("timestamp") < start + dt.timedelta(days=1)))
    typed = with_typing_errors(decode(distinct_messages(own)))
    return changelog.write_batch(typed, root, batch_of(day), clock, ("versions", "dead_letters"))


def figures_after(spark: SparkSession, root: str, day: dt.date, clock: dt.datetime) -> tuple:
    """Overview and number of failing checks of the state after ``day``; the check results join the lasting log."""
    tables = list(dict.fromkeys([*OVERVIEW_TABLES, *(t for c in CRITICAL_CHECKS for t in c.tables)]))
    state = changelog.read_state(spark, root, tables, batch_of(day))
    checks = run_checks(state, checked_at=clock)
    log = f"{quality_log_path(root)}/load_id={batch_of(day)}"
    checks.coalesce(1).write.mode("overwrite").parquet(log)
    failed = spark.read.schema(checks.schema).parquet(log).where("status = 'FAIL'").count()
    return (*mart_executive_overview(*[state[t] for t in OVERVIEW_TABLES]).first(), failed)


def message_days(messages: DataFrame) -> list[dt.date]:
    """The UTC dates with messages, ascending; one small row per day reaches the driver."""
    return [r.day for r in messages.select(F.to_date("timestamp").alias("day")).distinct().orderBy("day").collect()]


def split_by_day(messages: DataFrame, root: str, days: list[dt.date]) -> DataFrame:
    """The messages of ``days`` with their UTC date as ``day``, stored by it: reading one day opens that day's files only."""
    path = f"{root}/incoming/{uuid.uuid4().hex}"
    dated = messages.withColumn("day", F.to_date("timestamp")).where(F.col("day").isin(days))
    dated.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return messages.sparkSession.read.schema(dated.schema).parquet(path)


def load_days(messages: DataFrame, root: str, days: list[dt.date] | None = None) -> DataFrame:
    """Load ``days`` (by default all) in order, compacting every ``COMPACT_EVERY_DAYS`` loads.

    The log is read once and split by day, however many days it has.  A day's
    figures read only what was stored up to it, so they are computed
    while the next days load.
    """
    spark, clock, found = messages.sparkSession, run_clock(), []
    days = days or message_days(messages)
    by_day = split_by_day(messages, root, days)
    with ThreadPoolExecutor(FIGURES_AT_ONCE) as pool:
        for n, day in enumerate(days, 1):
            counts = load_day(by_day.where(F.col("day") == day).drop("day"), root, day, clock)
            found.append((day, counts, pool.submit(figures_after, spark, root, day, clock)))
            if n % COMPACT_EVERY_DAYS == 0:
                changelog.compact(spark, root, batch_of(day))
        rows = [(day, counts["events"], counts["failures"], *figures.result()) for day, counts, figures in found]
    return spark.createDataFrame(rows, LOAD_SCHEMA)
