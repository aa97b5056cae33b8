"""Batch extracts of source tables as snapshot change envelopes.

A batch export becomes ``op='r'`` envelopes at partition 0, offset 0, so it
decodes like the connector's initial snapshot and any later captured change
(with a later source time) overrides it.  Money is encoded as two-decimal
text and times as ISO-8601 UTC text with microseconds; null fields stay
present as JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.specs import spec as spec_of

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _encoded(c, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.col(c), ISO_MICROS).alias(c)
    if isinstance(dtype, T.DecimalType):
        return F.col(c).cast(T.DecimalType(dtype.precision, 2)).cast("string").alias(c)
    return F.col(c).alias(c)


def snapshot_to_changes(extract: DataFrame, table: str, ts_ms: int, topic_prefix) -> DataFrame:
    """Envelope rows (source_table, primary_key, topic, partition, offset, value).

    ``topic_prefix`` is the connector prefix (a string or a scalar Column);
    the session time zone must be UTC for the time encoding.
    """
    s = spec_of(table)
    cols = [c.name for c in s.columns if c.name in extract.columns]
    dtypes = {f.name: f.dataType for f in extract.schema.fields}
    after = F.struct(*[_encoded(c, dtypes[c]) for c in cols])
    envelope = F.struct(
        F.lit(None).cast("string").alias("before"),
        after.alias("after"),
        F.struct(
            F.lit(table).alias("table"),
            F.lit(ts_ms).cast("bigint").alias("ts_ms"),
            F.lit("true").alias("snapshot"),
        ).alias("source"),
        F.lit("r").alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
    )
    prefix = topic_prefix if isinstance(topic_prefix, Column) else F.lit(topic_prefix)
    return extract.select(
        F.lit(table).alias("source_table"),
        F.col(s.key).cast("string").alias("primary_key"),
        F.concat(prefix, F.lit(".public."), F.lit(table)).alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        F.lit(0).cast("bigint").alias("offset"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
    )


def as_messages(envelopes: DataFrame) -> DataFrame:
    """Envelope rows in the broker message layout, ready for ``decode``."""
    return envelopes.select(
        "topic",
        "partition",
        "offset",
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.to_json(F.struct(F.col("primary_key").alias("key"))).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
