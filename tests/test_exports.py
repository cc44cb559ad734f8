"""Bulk-copy lines read back by a small reader of that format, and personal records against a plain search."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from shopspark.operators.bulkcopy import copy_lines
from shopspark.schemas import ALL_TABLES

DATA_SETS = ["sf0.001", "odd"]
LETTERS = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}


def unescape(cell):
    out, chars = [], iter(cell)
    for c in chars:
        if c == "\\":
            c = next(chars)
            c = LETTERS.get(c, c)
        out.append(c)
    return "".join(out)


def split_parts(text, doubled):
    """Parts of an array or composite value without its brackets; an unquoted empty part is None."""
    parts, part, quoted, inside, i = [], [], False, False, 0
    while i < len(text):
        c = text[i]
        if inside and c == '"' and doubled and text[i + 1 : i + 2] == '"':
            part.append('"')
            i += 1
        elif c == '"':
            inside, quoted = not inside, True
        elif c == "\\":
            i += 1
            part.append(text[i])
        elif c == "," and not inside:
            parts.append("".join(part) if part or quoted else None)
            part, quoted = [], False
        else:
            part.append(c)
        i += 1
    return [*parts, "".join(part) if part or quoted else None]


def read_value(text, kind):
    if text is None:
        return None
    if isinstance(kind, T.ArrayType):
        inner = text[1:-1]
        return [] if not inner else [None if p == "NULL" else read_value(p, kind.elementType) for p in split_parts(inner, False)]
    if isinstance(kind, T.StructType):
        return tuple(read_value(p, f.dataType) for p, f in zip(split_parts(text[1:-1], True), kind.fields, strict=True))
    if isinstance(kind, T.TimestampType):
        return dt.datetime.fromisoformat(text)
    return Decimal(text) if isinstance(kind, T.DecimalType) else text if isinstance(kind, T.StringType) else int(text)


def plain(value):
    if isinstance(value, T.Row):
        return tuple(map(plain, value))
    if isinstance(value, list):
        return list(map(plain, value))
    return value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value


def test_quotes_and_escapes(spark):
    option = "array<struct<id int, variant_id int, option string>>"
    rows = [
        (7, "size", [(1, 1, "S"), (2, 1, "Extra Large"), None, (None, 3, "")], ["a b", "null", "", None, "é", "{x}"], Decimal("1.5")),
        (8, 'tab\there \\ "q"\r\n', [(1, 1, 'a"b\\c')], [], None),
        (9, None, None, ['say "hi"'], Decimal("0")),
    ]
    table = spark.createDataFrame(rows, f"id long, label string, options {option}, images array<string>, price decimal(15,4)")
    assert [r.line for r in copy_lines(table).collect()] == [
        '7\tsize\t{"(1,1,S)","(2,1,\\\\"Extra Large\\\\")",NULL,"(,3,\\\\"\\\\")"}\t{"a b","null","",NULL,é,"{x}"}\t1.5000',
        '8\ttab\\there \\\\ "q"\\r\\n\t{"(1,1,\\\\"a\\\\"\\\\"b\\\\\\\\\\\\\\\\c\\\\")"}\t{}\t\\N',
        '9\t\\N\t\\N\t{"say \\\\"hi\\\\""}\t0.0000',
    ]


def test_times_are_in_utc_without_trailing_zeros(spark):
    times = spark.sql("SELECT timestamp_micros(1735689600500000) AS a, timestamp_micros(-1) AS b")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert copy_lines(times).first().line == "2025-01-01 00:00:00.5+00\t1969-12-31 23:59:59.999999+00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
