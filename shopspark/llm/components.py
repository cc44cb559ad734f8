"""Connected components of links between rows, without bringing links to the driver.

Every round ties each row's larger neighbours, then its smaller ones, to the smallest row it knows. The
links end as stars around the smallest id of each component. Only aggregates and equi-joins are used, so a
row with very many links is combined before the shuffle and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.sources.storage import new_run_dir, write_parquet


def _tie(links: DataFrame) -> DataFrame:
    """Links (a, b) with b replaced by the smallest neighbour of a, which also takes a's other neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in links (a, b); component_id is the smallest id that links reach."""
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_parquet(links, new_run_dir(spark, "components"))
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _tie(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        smaller = _tie(larger.distinct())
        tied = smaller.select("a", F.col("least").alias("b")).union(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = write_parquet(tied.distinct(), new_run_dir(spark, "components"))
