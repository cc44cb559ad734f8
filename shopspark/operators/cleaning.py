"""Store tables reduced to rows that a database with their declared constraints accepts.

Tables are taken parents first, so a removed row also removes what refers to it. Among rows that share a unique key the
first one stays, but a table can have several keys, and a row that goes because of one key no longer blocks others by
another. Such rows are decided in rounds: a row that comes first under all of its keys stays, rows that share a key with
it go, and the rest is looked at again. The first undecided row is always decided. Rows whose keys nobody shares, nearly
all, never enter the rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.operators.quality import KEYS, REFERENCES, breaks_a_rule
from shopspark.operators.ranking import with_global_rank
from shopspark.sources.storage import new_run_dir, write_parquet

#: Parents before the tables that refer to them.
ORDER = ["users", "products", "carts", "favorites", "variants", "combinations", "cart_items", "favorites_items", "store_orders"]


def unique_keys(table: str) -> list[Column]:
    """The values of each of a table's keys as text; null if a part is null, as such a key never conflicts."""
    return [
        F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]), F.to_json(F.array(*[F.col(c).cast("string") for c in columns])))
        for name, columns in KEYS
        if name == table
    ]


def mark_broken(table: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``removed``: bad_column, orphan (a reference names no kept row) or null."""
    marked = rows.withColumn("removed", F.when(breaks_a_rule(table, rows), F.lit("bad_column")))
    for child, column, parent, parent_column in REFERENCES:
        if child == table:
            parents = kept[parent].select(F.col(parent_column).alias(column), F.lit(True).alias("_found")).where(F.col(column).isNotNull())
            orphan = F.col(column).isNotNull() & F.col("_found").isNull()
            marked = marked.join(parents, column, "left").withColumn("removed", F.coalesce("removed", F.when(orphan, F.lit("orphan")))).drop("_found")
    return marked.select(*rows.columns, "removed")


def duplicates(keyed: DataFrame) -> DataFrame:
    """``place`` of the rows that go, from the keys (place, key) of all rows that share one; lower places come first."""
    undecided, gone = keyed.checkpoint(), []
    while not undecided.isEmpty():
        firsts = undecided.groupBy("key").agg(F.min("place").alias("first"))
        wins = undecided.join(firsts, "key").groupBy("place").agg(F.min(F.col("place") == F.col("first")).alias("wins")).where("wins")
        winners = undecided.join(wins.select("place"), "place", "left_semi").checkpoint()
        losers = undecided.join(winners.select("key").distinct(), "key", "left_semi").select("place").distinct()
        losers = losers.join(winners.select("place").distinct(), "place", "left_anti").checkpoint()
        gone.append(losers)
        decided = winners.select("place").union(losers)
        undecided = undecided.join(decided.distinct(), "place", "left_anti").checkpoint()
    return reduce(DataFrame.union, gone) if gone else keyed.select("place").where("false")


def mark_duplicates(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with ``removed`` set to duplicate where a kept row, lower by the first column, has the same key."""
    rows = write_parquet(rows, new_run_dir(rows.sparkSession, "marked_rows"))  # judged once, read for every key
    own = [f"_key{i}" for i in range(len(unique_keys(table)))]
    keyed = judged = rows.withColumns({name: F.when(F.col("removed").isNull(), key) for name, key in zip(own, unique_keys(table))})
    contested = F.lit(False)
    for name in own:
        shared = judged.where(F.col(name).isNotNull()).groupBy(name).count().where("count > 1").select(name, F.lit(True).alias(f"{name}_shared")).checkpoint()
        if not shared.isEmpty():
            keyed = keyed.join(shared, name, "left")
            contested = contested | F.coalesce(f"{name}_shared", F.lit(False))
    if keyed is judged:
        return rows
    keyed = keyed.withColumn("_contested", contested)
    # equal first columns are put in order by all other values, so that every run removes the same rows
    ranked = with_global_rank(keyed.where("_contested"), [F.col(rows.columns[0]).asc_nulls_last(), *rows.columns[1:]], "place")
    every_key = F.array_compact(F.array(*[F.concat(F.lit(f"{i}:"), F.col(name)) for i, name in enumerate(own)]))
    gone = duplicates(ranked.select("place", F.explode(every_key).alias("key"))).withColumn("_gone", F.lit("duplicate"))
    decided = ranked.join(gone, "place", "left").withColumn("removed", F.col("_gone"))
    return keyed.where("NOT _contested").select(rows.columns).union(decided.select(rows.columns))
