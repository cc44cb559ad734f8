"""Exact running aggregates per key that never put one key's whole history in one task.

A running ``sum``/``max`` over ``Window.partitionBy(key).orderBy(seq)`` sends every row
of a key to one task; with a very active user holding a large share of all commands
that task becomes the job. Here the running aggregate is computed in two levels:

1. within (key, time bucket), with a window whose partition is one bucket of one key;
2. across buckets, from one pre-aggregated row per (key, bucket) - at most the
   number of buckets in the time span per key, however many rows the key has.

The two are combined with one join on (key, bucket). The result is exact for any
bucket width; the width only bounds the size of level-1 partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def time_bucket(ts: Column, width_micros: int = HOUR_MICROS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_micros)).cast("long")


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out`` = running ``how`` (sum or max) of ``value`` per ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (a time bucket of
    the leading timestamp). With ``inclusive`` false the current row is left out.
    Rows with nothing before them get null.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    frame_end = 0 if inclusive else -1
    local_w = (
        Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    )
    with_local = df.withColumn("_v", value).withColumn("_local", agg("_v").over(local_w))
    per_bucket = with_local.groupBy(*keys, bucket).agg(agg("_v").alias("_bucket_v"))
    before_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*keys, bucket, agg("_bucket_v").over(before_w).alias("_prefix"))
    combined = with_local.join(prefix, [*keys, bucket], "left")
    if how == "sum":
        result = F.when(
            F.col("_prefix").isNull() & F.col("_local").isNull(), F.lit(None)
        ).otherwise(F.coalesce("_prefix", F.lit(0)) + F.coalesce("_local", F.lit(0)))
    else:
        result = F.greatest("_prefix", "_local")
    return combined.withColumn(out, result).drop("_v", "_local", "_prefix")
