"""Column expressions for change-envelope decoding.

Everything here is a pure ``Column`` built from Spark built-ins, so decoding
runs inside whole-stage codegen on the executors and can never throw: every
parse and cast uses a ``try_``/null-returning form, and the outcome of a
malformed record is a value in a column rather than an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.specs import KEY_COLUMNS

# JSON objects are parsed one nesting level at a time into a string map:
# scalars become their text, nested objects and arrays stay JSON text, a
# member that is JSON null maps to SQL NULL while an absent member is absent.
JSON_MAP = "map<string,string>"

# Version = source commit millis * VERSION_SCALE + (offset mod VERSION_SCALE).
VERSION_SCALE = 100000

INTEGER_TEXT = r"^-?[0-9]+$"


def parse_object(text: Column) -> Column:
    """JSON object text -> map<string,string>; NULL for anything not an object."""
    return F.from_json(text, JSON_MAP)


def parse_document(text: Column) -> Column:
    """Like ``parse_object``, for a text that must hold one JSON object and nothing else.

    The reader stops after the first value and would ignore what follows, so
    the text is read as the first of two array elements: junk or a second
    object behind it changes their number.  A text that closes that array
    itself must also be readable as the only member of an object.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{JSON_MAP}>", strict)
    alone = F.get(F.filter(F.array(both), lambda found: F.size(found) == 2), F.lit(0))
    only = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), JSON_MAP, strict)
    whole = ~text.contains("]") | (F.size(only) == 1)
    return F.when(F.rtrim(text, F.lit(" \t\r\n")).endswith("}") & whole, F.get(alone, F.lit(0)))


def member(obj: Column, name: str) -> Column:
    """Text of an object member, NULL when absent or JSON null."""
    return F.try_element_at(obj, F.lit(name))


def has_member(obj: Column, name: str) -> Column:
    """True when the member exists, even with a JSON null value."""
    return F.coalesce(F.map_contains_key(obj, F.lit(name)), F.lit(False))


def key_column_of(table: Column) -> Column:
    """Key column name of a captured table; NULL for an unknown table."""
    pairs = []
    for name, key in KEY_COLUMNS.items():
        pairs += [F.lit(name), F.lit(key)]
    return F.try_element_at(F.create_map(*pairs), table)


def topic_suffix(topic: Column) -> Column:
    return F.substring_index(topic, ".", -1)


def is_integer_text(text: Column) -> Column:
    """NULL-safe: true when absent/null or an integer that fits a long."""
    return text.isNull() | (text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull())


def version_of(source_ts_ms: Column, offset: Column) -> Column:
    """Exact 64-bit ordering version; NULL (never an exception) on overflow."""
    return F.try_add(
        F.try_multiply(source_ts_ms, F.lit(VERSION_SCALE).cast("bigint")),
        F.pmod(F.greatest(offset, F.lit(0).cast("bigint")), F.lit(VERSION_SCALE).cast("bigint")),
    )


def canonical_json(text: Column) -> Column:
    """Key-sorted JSON text of a JSON document; '' for NULL.

    Spark's variant parser sorts object keys when rendering.  Documents it
    rejects (such as duplicate keys) keep their original text.
    """
    return F.coalesce(sorted_json(text), text, F.lit(""))


def sorted_json(text: Column) -> Column:
    """Key-sorted JSON text of a JSON document; NULL for what the variant parser rejects."""
    return F.to_json(F.try_parse_json(text))


def may_route_to(value: Column, topic: Column, tables: list[str]) -> Column:
    """Cheap, exact pre-filter: can this message decode to one of ``tables``?

    A table name reaches the decoder either as the topic suffix or as
    ``source.table`` inside the value.  In the value it appears either
    verbatim or with letters written as ``\\u`` escapes, so a message that
    matches none of these can never route to the tables and its JSON need
    not be parsed.  Skips and failures are not preserved by this filter; use
    it only in front of event-only consumers.
    """
    text = value.cast("string")
    cond = topic_suffix(topic).isin(*tables) | text.contains("\\u")
    for t in tables:
        cond = cond | text.contains(t)
    return F.coalesce(cond, F.lit(False))
