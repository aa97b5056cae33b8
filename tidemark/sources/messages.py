"""Change-topic sources: the raw broker records of the captured tables.

Records always carry the fixed broker layout (topic, partition, offset,
timestamp, key, value); the schema is declared, never inferred, so an empty
or partial dump still reads with the right types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]


def load_messages(spark: SparkSession, path: str) -> DataFrame:
    """All dumped records as stored, repeated deliveries included.

    Consumers that resolve state by key absorb repeated records themselves,
    so they read this form and avoid a shuffle of the full payloads.
    """
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(
    spark: SparkSession,
    directory: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same records as an unbounded stream over a directory of dumps.

    New files that appear in ``directory`` (optionally only those matching
    ``file_glob``) are picked up as they land.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    streaming: bool = True,
    min_partitions: int | None = None,
) -> DataFrame:
    """The change topics read from a Kafka-compatible broker, earliest first.

    Needs the ``spark-sql-kafka`` package on the cluster's classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(*MESSAGE_COLUMNS)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing a position are byte-identical copies from overlapping
    dumps, so any one of them represents the message.  Records are dealt out
    by position first: copies then meet in small partitions, and no task that
    reads a large file has to sort all of its payloads.
    """
    return messages.repartition(*POSITION).dropDuplicates(POSITION)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The captured change topics, one row per topic, partition and offset."""
    return distinct_messages(load_messages(spark, path))

