"""Typing of row images: JSON text fields -> declared Spark columns.

A field converts with ``try_cast`` (exact decimals for money, ISO-8601
instants read in the UTC session zone, integers from JSON numbers).  A row
image fails typing when a required field is null or absent, or when any
present field does not convert.  Failures are reported as a reason string,
never raised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from tidemark.functions.envelope import member
from tidemark.specs import Column as SpecColumn
from tidemark.specs import TABLES, TableSpec, all_columns


# Date, time and offset: a bare cast would also take "12:30" for a time today.
INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def converted(raw: Column, dtype: DataType) -> Column:
    """The text as a value of ``dtype``, NULL when it isn't one."""
    if isinstance(dtype, TimestampType):
        return F.when(raw.rlike(INSTANT), raw.try_cast(dtype))
    return raw.try_cast(dtype)


def typed_value(image: Column, col: SpecColumn) -> Column:
    return converted(member(image, col.name), col.dtype)


def typed_columns(image: Column, spec: TableSpec) -> list[Column]:
    """The spec's declared columns, typed from an image map."""
    return [typed_value(image, c).alias(c.name) for c in spec.columns]


def typing_error(image: Column, spec: TableSpec) -> Column:
    """NULL when the image types cleanly, else the first problem found.

    One compact ``CASE`` per table keeps the expression small enough for
    whole-stage code generation even when all tables are checked at once.
    """
    expr = None
    for c in spec.columns:
        raw = member(image, c.name)
        checks = []
        if c.typing_required:
            checks.append((raw.isNull(), f"{spec.name}.{c.name} is null or missing"))
        checks.append(
            (raw.isNotNull() & converted(raw, c.dtype).isNull(),
             f"{spec.name}.{c.name} does not convert to {c.dtype.simpleString()}")
        )
        for cond, msg in checks:
            expr = F.when(cond, F.lit(msg)) if expr is None else expr.when(cond, F.lit(msg))
    return expr


def types_cleanly(image: Column, spec: TableSpec) -> Column:
    """True when the image passes typing (the cheap form of ``typing_error``)."""
    ok = None
    for c in spec.columns:
        raw = member(image, c.name)
        cond = raw.isNull() | converted(raw, c.dtype).isNotNull()
        if c.typing_required:
            cond = raw.isNotNull() & converted(raw, c.dtype).isNotNull()
        ok = cond if ok is None else ok & cond
    return ok


def all_typed_columns(image: Column, table: Column, tables: list[str] | None = None) -> dict[str, Column]:
    """Every declared column of ``tables`` (by default all), typed from the image where ``table`` declares it, else NULL."""
    tables = list(TABLES) if tables is None else tables
    found = {}
    for c in all_columns():
        owners = [name for name in tables if c.name in TABLES[name].column_names]
        if owners:
            found[c.name] = F.when(table.isin(owners), typed_value(image, c))
    return found
