"""Profile of the fields that arrive in row images, against the declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.envelope import member
from tidemark.functions.typing import converted
from tidemark.operators.decode import DECODED_MESSAGES_SQL
from tidemark.sources.messages import POSITION
from tidemark.specs import TABLES


def schema_drift(events: DataFrame) -> DataFrame:
    """Per table and field: how many events have it, lack it, hold a null or a value of another type, and since when.

    A field is listed if it is declared or occurs in any image.  Of each image
    only the names of its fields are shuffled, to drop repeated deliveries.
    """
    declared = F.create_map(*[x for t, s in TABLES.items() for x in (F.lit(t), F.array(*map(F.lit, s.column_names)))])
    misfits = None
    for table, spec in TABLES.items():
        raw = {c: member(F.col("image"), c.name) for c in spec.columns}
        named = F.array_compact(F.array(*[
            F.when(raw[c].isNotNull() & converted(raw[c], c.dtype).isNull(), F.lit(c.name)) for c in spec.columns
        ]))
        here = F.col("source_table") == table
        misfits = F.when(here, named) if misfits is None else misfits.when(here, named)
    images = events.select(
        *POSITION, "source_table", "source_ts_ms",
        F.map_keys("image").alias("fields"),
        F.map_keys(F.map_filter("image", lambda _, v: v.isNull())).alias("nulls"),
        misfits.alias("misfits"),
    ).dropDuplicates(POSITION)
    # Declared fields that an image lacks are listed too, as absent.
    fields = F.explode(F.array_union("fields", F.try_element_at(declared, F.col("source_table")))).alias("field_name")
    listed = images.select("source_table", "source_ts_ms", "fields", "nulls", "misfits", fields)
    present, name = F.array_contains("fields", F.col("field_name")), F.col("field_name")
    counted = listed.groupBy("source_table", "field_name").agg(
        F.count_if(present).alias("present_events"),
        F.count_if(F.array_contains("nulls", name)).alias("null_events"),
        F.count_if(F.array_contains("misfits", name)).alias("unconvertible_events"),
        F.min(F.when(present, F.col("source_ts_ms"))).alias("first_seen_ms"),
        F.max(F.when(present, F.col("source_ts_ms"))).alias("last_seen_ms"),
    )
    totals = images.groupBy("source_table").agg(F.count(F.lit(1)).alias("events"))
    return counted.join(totals, "source_table").select(
        "source_table", "field_name",
        F.array_contains(F.try_element_at(declared, F.col("source_table")), name).alias("declared"),
        "present_events", (F.col("events") - F.col("present_events")).alias("absent_events"),
        "null_events", "unconvertible_events", "first_seen_ms", "last_seen_ms",
    )


def _declared_sql() -> str:
    rows = [(t, c.name, {"string": "VARCHAR", "int": "INTEGER", "timestamp": "TIMESTAMPTZ"}.get(c.dtype.simpleString(), "DECIMAL(12, 2)"))
            for t, s in TABLES.items() for c in s.columns]
    return ", ".join(str(r) for r in rows)


# Reference SQL (DuckDB) for the profile, one row per event and field.
SCHEMA_DRIFT_SQL = f"""
WITH e AS (
    SELECT source_table, source_ts_ms, CASE WHEN op = 'd' THEN before_j ELSE after_j END AS image
    FROM ({DECODED_MESSAGES_SQL}) x WHERE outcome = 'event'),
d AS (SELECT * FROM (VALUES {_declared_sql()}) v(source_table, field_name, kind)),
f AS (
    SELECT source_table, source_ts_ms, name AS field_name, image ->> ('$."' || name || '"') AS value
    FROM (SELECT *, unnest(json_keys(image)) AS name FROM e) k),
c AS (
    SELECT f.*, CASE kind WHEN 'INTEGER' THEN try_cast(value AS INTEGER)::VARCHAR
        WHEN 'TIMESTAMPTZ' THEN try_cast(value AS TIMESTAMPTZ)::VARCHAR
        WHEN 'DECIMAL(12, 2)' THEN try_cast(value AS DECIMAL(12, 2))::VARCHAR ELSE value END AS typed
    FROM f LEFT JOIN d USING (source_table, field_name)),
g AS (
    SELECT source_table, field_name, count(*) AS present, count(*) FILTER (WHERE value IS NULL) AS nulls,
           count(*) FILTER (WHERE value IS NOT NULL AND typed IS NULL) AS misfits, min(source_ts_ms) AS a, max(source_ts_ms) AS z
    FROM c GROUP BY ALL),
n AS (SELECT source_table, count(*) AS events FROM e GROUP BY ALL)
SELECT n.source_table, field_name, kind IS NOT NULL AS declared, coalesce(present, 0) AS present_events,
       events - coalesce(present, 0) AS absent_events, coalesce(nulls, 0) AS null_events,
       coalesce(misfits, 0) AS unconvertible_events, a AS first_seen_ms, z AS last_seen_ms
FROM (SELECT * FROM d FULL JOIN g USING (source_table, field_name)) b JOIN n USING (source_table)
"""
