"""Audit log, version logs, pipeline event log and dead letters: one stored record per message.

A batch is decoded once and written once, under
``records/batch_id=<n>/ingest_month=<yyyyMM>/part=<p>/`` on shared storage, with
one row per message.  ``part`` is the captured table of
a typed event, or ``failed`` or ``skipped``.  Every log is a view on these rows:
it selects its own columns, which is all that Parquet then reads, and its own
parts.  The typed columns of all tables lie side by side; those of other tables
are null and take no space.

A retried batch overwrites its own directory, so it never duplicates rows.
Rows are sorted by key and version inside the files, so reads by key prune on
Parquet statistics.  ``compact`` writes the winning version of every key under
``compacted/upto=<n>/``; current state is read from there plus later batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import topic_suffix
from tidemark.functions.typing import all_typed_columns
from tidemark.operators.decode import EVENT, FAIL, SKIP, with_canonical_json
from tidemark.operators.routing import DECODE_STAGE, TYPING_STAGE
from tidemark.operators.state import latest_state
from tidemark.session import finished, path_exists
from tidemark.sources.messages import MESSAGE_SCHEMA
from tidemark.specs import TABLES, TableSpec, all_columns

COMPONENT = "stream_processor"
FAILED, SKIPPED = "failed", "skipped"

RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("primary_key", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_ts_ms", T.LongType()),
        T.StructField("source_ts_ms", T.LongType()),
        T.StructField("kafka_topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("is_deleted", T.IntegerType()),
        T.StructField("before_json", T.StringType()),
        T.StructField("after_json", T.StringType()),
        T.StructField("raw_json", T.StringType()),
    ]
)
RAW_LOG_COLUMNS = RAW_LOG_SCHEMA.fieldNames()

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("component", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("context_json", T.StringType()),
        T.StructField("kafka_topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
    ]
)
EVENT_LOG_COLUMNS = [c for c in EVENT_LOG_SCHEMA.fieldNames() if c != "context_json"]

DEAD_LETTER_SCHEMA = T.StructType(
    list(MESSAGE_SCHEMA.fields)
    + [T.StructField("stage", T.StringType()), T.StructField("error", T.StringType())]
)


def version_schema(spec: TableSpec) -> T.StructType:
    return T.StructType(
        list(spec.state_schema.fields)
        + [
            T.StructField("op", T.StringType()),
            T.StructField("kafka_topic", T.StringType()),
            T.StructField("kafka_partition", T.IntegerType()),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    )


# What each log needs of a record beside its coordinates and event fields.
LOG_COLUMNS = {
    "raw_log": ["before_json", "after_json", "raw_json"],
    "versions": [c.name for c in all_columns()],
    "event_log": ["error"],
    "dead_letters": ["stage", "error", "timestamp", "key", "value"],
}


def record_rows(typed: DataFrame, clock, logs: tuple[str, ...] = tuple(LOG_COLUMNS)) -> DataFrame:
    """One row per decoded, typed message, with the columns that ``logs`` need."""
    ok = (F.col("outcome") == EVENT) & F.col("typing_error").isNull()
    failed = (F.col("outcome") == FAIL) | F.col("typing_error").isNotNull()
    own = {
        **{c: F.col(c) for c in LOG_COLUMNS["raw_log"]},
        "error": F.coalesce("error", "typing_error"),
        "stage": F.when(failed, F.when(F.col("outcome") == FAIL, DECODE_STAGE).otherwise(TYPING_STAGE)),
        **{c: F.when(failed, F.col(c)) for c in ("timestamp", "key", "value")},
        **all_typed_columns(F.col("image"), F.when(ok, F.col("source_table"))),
    }
    wanted = dict.fromkeys(c for log in logs for c in LOG_COLUMNS[log])
    is_event = F.col("outcome") == EVENT
    return with_canonical_json(typed).select(
        F.when(ok, F.col("source_table")).when(F.col("outcome") == SKIP, SKIPPED).otherwise(FAILED).alias("part"),
        F.lit(clock).cast("timestamp").alias("ingested_at"),
        F.when(is_event, F.col("source_table")).alias("source_table"),
        "primary_key",
        "op",
        F.col("event_ts_ms").cast("bigint"),
        F.col("source_ts_ms").cast("bigint"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        "snapshot",
        F.col("version").cast("bigint"),
        F.col("is_deleted").cast("int"),
        *[own[c].alias(c) for c in wanted],
    )


def raw_log_of(records: DataFrame) -> DataFrame:
    """Audit rows of every decoded event, typing failures included."""
    return records.where(F.col("source_table").isNotNull()).select(*RAW_LOG_COLUMNS)


def versions_of(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed version rows of one table (events that pass typing)."""
    return records.where(F.col("part") == spec.name).select(*version_schema(spec).fieldNames())


def event_log_of(records: DataFrame) -> DataFrame:
    """INFO per typed event, ERROR per failed record; skips get no row."""
    ok = F.col("part") != FAILED
    position = {"topic": "kafka_topic", "partition": "kafka_partition", "offset": "kafka_offset"}
    return records.where(F.col("part") != SKIPPED).select(
        F.col("ingested_at").alias("logged_at"),
        F.when(ok, F.lit("INFO")).otherwise(F.lit("ERROR")).alias("level"),
        F.lit(COMPONENT).alias("component"),
        F.when(ok, F.lit("cdc_event_processed")).otherwise(F.lit("cdc_event_failed")).alias("event_type"),
        F.when(ok, F.col("source_table")).otherwise(topic_suffix(F.col("kafka_topic"))).alias("source_table"),
        F.when(ok, F.concat_ws(" ", "op", "source_table", "primary_key")).otherwise(F.col("error")).alias("message"),
        F.to_json(F.struct(*[F.col(c).alias(name) for name, c in position.items()])).alias("context_json"),
        *position.values(),
    )


def dead_letters_of(records: DataFrame) -> DataFrame:
    """Failed records in message layout, with their original bytes, stage and reason."""
    return records.where(F.col("part") == FAILED).select(
        F.col("kafka_topic").alias("topic"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        "timestamp", "key", "value", "stage", "error",
    )


def raw_log_rows(typed: DataFrame, clock) -> DataFrame:
    return raw_log_of(record_rows(typed, clock, ("raw_log",)))


def event_log_rows(typed: DataFrame, clock) -> DataFrame:
    return event_log_of(record_rows(typed, clock, ("event_log",)))


def write_batch(
    typed: DataFrame, root: str, batch_id: int, clock, logs: tuple[str, ...] = tuple(LOG_COLUMNS)
) -> dict[str, int]:
    """Write one batch of decoded, typed records; returns its numbers of events and failures.

    ``typed`` must hold one row per message position.  Only the columns that
    ``logs`` read are stored; other logs can't be read from the batch.  The
    numbers are gathered by the write itself.
    """
    seen = Observation()
    counted = typed.observe(
        seen,
        F.count_if(F.col("outcome") == EVENT).alias("events"),
        F.count_if((F.col("outcome") == FAIL) | F.col("typing_error").isNotNull()).alias("failures"),
    )
    (
        record_rows(counted, clock, logs)
        .withColumn("ingest_month", F.date_format("ingested_at", "yyyyMM"))
        .sortWithinPartitions("part", "primary_key", "version")
        .write.mode("overwrite")
        .partitionBy("ingest_month", "part")
        .parquet(f"{records_path(root)}/batch_id={batch_id}")
    )
    return seen.get


def records_path(root: str) -> str:
    return f"{root}/records"


RECORD_SCHEMA = T.StructType(
    [
        *RAW_LOG_SCHEMA.fields,
        *[T.StructField(c.name, c.dtype) for c in all_columns()],
        *[T.StructField(c, T.StringType()) for c in ("stage", "error")],
        *[f for f in MESSAGE_SCHEMA.fields if f.name in ("timestamp", "key", "value")],
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingest_month", T.StringType()),
        T.StructField("part", T.StringType()),
    ]
)


def read_records(spark: SparkSession, root: str, batches: list[int] | None = None) -> DataFrame:
    """The stored records of ``batches`` (by default all); none before the first batch."""
    path = records_path(root)
    if batches == [] or not path_exists(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    reader = spark.read.schema(RECORD_SCHEMA).option("basePath", path)
    return reader.parquet(*([path] if batches is None else [f"{path}/batch_id={n}" for n in batches]))


def read_raw_log(spark: SparkSession, root: str) -> DataFrame:
    return raw_log_of(read_records(spark, root))


def read_versions(spark: SparkSession, root: str, table: str) -> DataFrame:
    return versions_of(read_records(spark, root), TABLES[table])


def read_event_log(spark: SparkSession, root: str) -> DataFrame:
    return event_log_of(read_records(spark, root))


def read_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return dead_letters_of(read_records(spark, root))


# ---------------------------------------------------------------- state from stored versions

COMPACTED_SCHEMA = T.StructType(
    [f for f in RECORD_SCHEMA.fields if f.name in ("primary_key", "is_deleted", "version", "kafka_offset")]
    + [T.StructField(c.name, c.dtype) for c in all_columns()]
    + [T.StructField("part", T.StringType())]
)


def _compacted_path(root: str) -> str:
    return f"{root}/compacted"


def stored_versions(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Typed versions that decide the state after batch ``upto`` (by default the last one), all tables.

    The newest compaction that holds no later batch, plus the batches since;
    only these are opened, so old batches cost nothing.
    """

    def until(path: str) -> list[int]:
        return [n for n in finished(spark, path) if upto is None or n <= upto]

    base = max(until(_compacted_path(root)), default=None)
    later = [n for n in until(records_path(root)) if base is None or n > base]
    rows = read_records(spark, root, later).where(~F.col("part").isin(FAILED, SKIPPED))
    rows = rows.select(*COMPACTED_SCHEMA.fieldNames())
    return rows if base is None else read_compacted(spark, root, base).unionByName(rows)


def read_compacted(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """The compaction made after batch ``upto``: one row per table and key."""
    return spark.read.schema(COMPACTED_SCHEMA).parquet(f"{_compacted_path(root)}/upto={upto}")


def _winners(versions: DataFrame) -> DataFrame:
    newest = Window.partitionBy("part", "primary_key").orderBy(F.desc("version"), F.desc("kafka_offset"))
    return versions.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def compact(spark: SparkSession, root: str, upto: int) -> None:
    """Store the winning version of every key after batch ``upto``, delete markers kept.

    Builds on the compaction before.  The log itself stays as it is.
    """
    winners = _winners(stored_versions(spark, root, upto))
    (
        winners.sortWithinPartitions("part", "primary_key")
        .write.mode("overwrite").partitionBy("part").parquet(f"{_compacted_path(root)}/upto={upto}")
    )


def read_state(spark: SparkSession, root: str, tables: list[str], upto: int | None = None) -> dict[str, DataFrame]:
    """Current state of ``tables`` after batch ``upto``, as ``current_state`` gives it from raw messages.

    This is how marts run in production: typed Parquet, only a table's own
    part and the columns in use, and no JSON decoding.
    """
    versions, specs = stored_versions(spark, root, upto), {t: TABLES[t] for t in tables}
    return {
        t: latest_state(versions.where(F.col("part") == t), s.key).select(*s.state_schema.fieldNames())
        for t, s in specs.items()
    }


def read_current(spark: SparkSession, root: str, table: str, upto: int | None = None) -> DataFrame:
    """Current state of one table from its stored versions."""
    return read_state(spark, root, [table], upto)[table]
