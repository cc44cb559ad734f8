"""How many commands a stream with a given allowed delay would drop as too late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.operators.scans import running_aggregate
from shopspark.sources.storage import checkpoint_dir

DELAYS = (10, 60, 240, 1440)


def late_commands(commands: DataFrame, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """(delay_minutes, commands, dropped): valid commands read and those more than the delay behind the newest before them.

    ``commands``: one row per event_id with ts and valid, arriving in event_id order. The newest time so far is taken
    within ranges of event_id first and then across them, so the log never passes through one task.
    """
    checkpoint_dir(commands.sparkSession)
    placed = commands.select("event_id", "ts", "valid").repartitionByRange("event_id").withColumn("range_no", F.spark_partition_id())
    timed = running_aggregate(
        placed.checkpoint(), keys=[], bucket="range_no", order=["event_id"], value=F.col("ts"), out="newest", how="max", inclusive=False
    )
    behind = [F.count_if(F.col("valid") & (F.col("ts") < F.col("newest") - F.make_dt_interval(mins=F.lit(m)))).alias(f"late_{m}") for m in delays]
    counts = timed.agg(F.count_if("valid").alias("commands"), *behind).checkpoint()
    rows = [counts.select(F.lit(m).alias("delay_minutes"), "commands", F.col(f"late_{m}").alias("dropped")) for m in delays]
    return reduce(DataFrame.union, rows)
