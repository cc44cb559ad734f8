"""Joins of a wide table with a narrow one that move only the wide rows that can match.

The ids of the narrow table set bits in a filter of fixed size, which is broadcast. Wide rows whose bit is
not set surely have no match and stay where they were read; an exact join decides about the others. A full
filter only lets more rows through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, however many ids there are.
FILTER_BITS = 1 << 24
_BITMAP = 32768  # bits in each of Spark's bitmaps


def _flagged(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``table`` with _likely: whether its key may be among the ids."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)).cast("long")
    place = F.pmod(bit, F.lit(_BITMAP))
    bits = ids.where(F.col(key).isNotNull()).select(F.floor(bit / _BITMAP).alias("_map"), place.alias("_place"))
    bits = bits.groupBy("_map").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.expr("CAST(conv(hex(substring(_bits, CAST(_place DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)")
    hit = F.coalesce(byte.bitwiseAND(F.expr("CAST(pow(2, _place % 8) AS INT)")) != 0, F.lit(False))
    return (
        table.withColumns({"_map": F.floor(bit / _BITMAP), "_place": place})
        .join(F.broadcast(bits), "_map", "left")
        .withColumn("_likely", hit & F.col(key).isNotNull())
        .drop("_map", "_place", "_bits")
    )


def rows_of(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is in the column ``key`` of ``ids``."""
    return _flagged(table, ids, key).where("_likely").drop("_likely").join(ids.select(key).distinct(), key, "left_semi")


def attach(table: DataFrame, extra: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of ``table`` with ``extra``, which has one row for each value of ``keys``; the first key is the most telling."""
    flagged = _flagged(table, extra.select(keys[0]), keys[0])
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in extra.schema if f.name not in keys]
    alone = flagged.where("NOT _likely").drop("_likely").select("*", *added)
    return flagged.where("_likely").drop("_likely").join(extra, keys, "left").select(alone.columns).union(alone)
