"""Shared helpers for building change messages and comparing results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import SparkSession

from tidemark.sources.messages import MESSAGE_SCHEMA

PREFIX = "testsrc"


def envelope(table, op, before=None, after=None, source_ts=None, ts=None, snapshot="false", **extra):
    env = {"op": op, "before": before, "after": after, "ts_ms": ts if ts is not None else (source_ts or 0) + 5,
           "source": {"table": table, "ts_ms": source_ts, "snapshot": snapshot}}
    env.update(extra)
    return env


def message(topic_table, offset, value, partition=0, timestamp=None):
    """One broker record; ``value`` is a dict (JSON-encoded), bytes, str or None."""
    if isinstance(value, dict) or isinstance(value, list):
        raw = json.dumps(value).encode()
    elif isinstance(value, str):
        raw = value.encode()
    else:
        raw = value
    ts = timestamp or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=offset)
    return (f"{PREFIX}.public.{topic_table}", partition, offset, ts, b"{}", raw)


def messages_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def normalize(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
