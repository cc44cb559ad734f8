"""Semi-joins in which no key can fill a task, however many rows share it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this share of all rows; so there are at most 1000 hot keys.
HOT_SHARE = 0.001


def rows_with(rows: DataFrame, counted: DataFrame, keys: list[str], total: int) -> DataFrame:
    """The ``total`` rows of ``rows`` whose keys are in ``counted``, which has one row for each key and its number of rows, n.

    Hot keys are few by definition and are broadcast, so their rows stay where they are; the others are shuffled.
    """
    hot = F.broadcast(counted.where(F.col("n") > total * HOT_SHARE).select(keys))
    others = counted.where(F.col("n") <= total * HOT_SHARE).select(keys)
    found = rows.join(hot, keys, "left_anti").join(others, keys, "left_semi")
    return rows.join(hot, keys, "left_semi").select(rows.columns).union(found.select(rows.columns))
