r"""Rows as PostgreSQL's bulk-copy command writes them in its text format, so that the shop's database can load them.

Columns are separated by tabs and null is ``\N``. Arrays stand in braces and composite values in parentheses; a part of
them is quoted only where it is empty or holds a character with a meaning there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that the text format writes as a backslash and a letter; the backslash itself comes first.
ESCAPES = {"\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\v": "\\v"}


def utc_text(ts: Column) -> Column:
    """A timestamp in UTC, such as 2025-01-01 00:00:00.5+00, whatever the session time zone."""
    seconds = (F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    since_epoch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.concat((F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch).cast("string"), F.lit("+00"))


def _composite(value: Column, fields: list[T.StructField]) -> Column:
    parts = []
    for field in fields:
        text = value_text(value[field.name], field.dataType)
        quoted = F.concat(F.lit('"'), F.regexp_replace(text, r'(["\\])', "$1$1"), F.lit('"'))
        parts.append(F.coalesce(F.when((text == "") | text.rlike(r'[\s"\\(),]'), quoted).otherwise(text), F.lit("")))
    return F.when(value.isNotNull(), F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")))


def _element(value: Column, kind: T.DataType) -> Column:
    text = value_text(value, kind)
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, r'(["\\])', r"\\$1"), F.lit('"'))
    special = (text == "") | text.rlike(r'[\s"\\{},]') | text.rlike(r"(?i)^null\z")
    return F.coalesce(F.when(special, quoted).otherwise(text), F.lit("NULL"))


def value_text(value: Column, kind: T.DataType) -> Column:
    """A value as the database prints it; null stays null."""
    if isinstance(kind, T.ArrayType):
        elements = F.transform(value, lambda e: _element(e, kind.elementType))
        return F.concat(F.lit("{"), F.array_join(elements, ","), F.lit("}"))
    if isinstance(kind, T.StructType):
        return _composite(value, kind.fields)
    if isinstance(kind, T.TimestampType):
        return utc_text(value)
    return value.cast("string")


def copy_lines(table: DataFrame) -> DataFrame:
    """One ``line`` per row, without its line end."""
    cells = []
    for field in table.schema.fields:
        text = value_text(F.col(field.name), field.dataType)
        if isinstance(field.dataType, (T.StringType, T.ArrayType)):
            for char, escaped in ESCAPES.items():
                text = F.replace(text, F.lit(char), F.lit(escaped))
        cells.append(F.coalesce(text, F.lit("\\N")))
    return table.select(F.concat_ws("\t", *cells).alias("line"))
