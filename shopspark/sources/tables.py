"""Reading and writing store tables.

Every table is read with its declared schema (``shopspark.schemas``); a table that
is missing makes the read fail instead of silently yielding nothing. Outputs of
jobs are written as Parquet folders under a run folder (see ``storage``), never
over their own input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark import schemas
from shopspark.sources import storage


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


@dataclass
class Tables:
    """Lazy accessor for the tables of one data set.

    ``Tables(spark, dir).carts`` reads ``carts`` with its declared schema the first
    time it is used. Attributes may also be overridden with DataFrames, which is how
    a job hands a new snapshot of one table to the next step.
    """

    spark: SparkSession
    tables_dir: str
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Jobs pin intermediate results with checkpoint(); make sure a folder is known.
        storage.checkpoint_dir(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            frames[name] = read_table(self.spark, self.tables_dir, name)
        return frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.tables_dir, merged)


def first_cart_per_user(carts: DataFrame) -> DataFrame:
    """The cart a user's commands act on: the lowest carts id with that user_id."""
    return (
        carts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("id").alias("cart_id"))
    )
