"""Global 1-based ranks without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task. Here the
rows are range-partitioned on the order key and sorted within each partition; each
row's position inside its partition comes from ``monotonically_increasing_id`` (whose
upper bits are the partition index), and the rows before each partition are counted
by one small aggregate (one row per partition) turned into offsets with a window over
those few rows. The sorted data is checkpointed first so that both passes see exactly
the same partitioning, and so that a lost executor recomputes from the checkpoint
rather than from a differently partitioned lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.sources.storage import checkpoint_dir

_POSITION_BITS = 33


def with_global_rank(
    df: DataFrame, order: list[Column | str], rank_col: str = "rank", num_partitions: int | None = None
) -> DataFrame:
    """``df`` with ``rank_col`` = 1-based position in ``order`` (ties broken arbitrarily;
    callers pass a unique order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mono"), _POSITION_BITS)
    position = F.col("_mono") - F.shiftleft(part, _POSITION_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
        .alias("_offset"),
    )
    return (
        ranked.withColumn("_part", part)
        # offsets has one row per partition, so broadcasting it is bounded by the partition count.
        .join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + position + F.lit(1))
        .drop("_mono", "_part", "_offset")
    )


def with_group_rank(df: DataFrame, group: str, order: list[Column | str], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = 1-based position within ``group`` in ``order``.

    Same result as ``row_number()`` over ``Window.partitionBy(group).orderBy(order)``,
    but a large group is split over several range partitions instead of being
    sorted in one task: the global rank over (group, order) minus the group's first
    global rank.
    """
    ranked = with_global_rank(df, [group, *order], "_g")
    firsts = ranked.groupBy(group).agg(F.min("_g").alias("_first"))
    return ranked.join(firsts, group).withColumn(rank_col, (F.col("_g") - F.col("_first") + 1)).drop("_g", "_first")
