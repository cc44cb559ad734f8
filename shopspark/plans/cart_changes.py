"""Cart-changing jobs: apply a batch of commands and write the new cart_items snapshot.

Each job reads the command log through the validating ingest, computes the new
snapshot as a pure function of the old one, writes it (and any per-command
outcomes or rejects) to a fresh run folder, and returns its result read back from
what was written, so the caller never recomputes the fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.operators import cartfold, cartops, ingest
from shopspark.sources import storage
from shopspark.sources.tables import Tables


def _commands(t: Tables) -> DataFrame:
    return ingest.cart_commands_ingest(t.cart_commands)


def cart_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every cart from all valid commands; write outcomes and the new snapshot."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "cart_replay")
    outcomes, lines = cartfold.replay(_commands(t), t.carts, t.cart_items, t.combinations)
    storage.write_parquet(outcomes, f"{run}/outcomes")
    stored = storage.write_parquet(lines, f"{run}/cart_items")
    owners = t.carts.select(F.col("id").alias("cart_id"), "user_id").dropDuplicates(["cart_id"])
    return stored.join(owners, "cart_id", "left").select("cart_id", "user_id", "sku", "product_id", "quantity")


def cart_replay_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every valid command in the replay of all carts."""
    t = Tables(spark, tables_dir)
    outcomes, _ = cartfold.replay(_commands(t), t.carts, t.cart_items, t.combinations)
    stored = storage.write_parquet(outcomes, storage.new_run_dir(spark, "cart_replay_outcomes"))
    return stored.select("event_id", "user_id", "op", "sku", "accepted", "reason", "quantity_after")


def cart_set_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply set-quantity commands that are positive and within stock; write the new cart lines."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "cart_set_checked")
    outcomes, lines = cartops.cart_set_checked(_commands(t), t.carts, t.cart_items, t.combinations)
    storage.write_parquet(lines, f"{run}/cart_items")
    return storage.write_parquet(outcomes, f"{run}/outcomes")


def _cart_add_run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str, Tables]:
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "cart_add")
    adds = ingest.cart_commands_ingest(t.cart_commands.where("op = 'add'"))  # all copies of a command have its op
    _, outcomes, lines = cartops.cart_add(adds, t.carts, t.cart_items, t.combinations)
    stored = storage.write_parquet(outcomes, f"{run}/outcomes")
    storage.write_parquet(lines, f"{run}/cart_items")
    return stored, run, t


def cart_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply guarded add commands in order; one accepted/rejected row per command."""
    stored, _, _ = _cart_add_run(spark, tables_dir)
    return stored.select("event_id", "user_id", "sku", "accepted", "reason", "quantity_after")


def cart_add_with_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted adds with the full line and the cart's unit count after each."""
    stored, _, t = _cart_add_run(spark, tables_dir)
    return cartops.cart_add_with_item(stored, t.cart_items, t.products, t.combinations)


def cart_set_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "cart_set_quantity")
    touched, rejects, lines = cartops.cart_set_quantity(_commands(t), t.carts, t.cart_items, t.combinations)
    storage.write_parquet(rejects, f"{run}/rejects")
    storage.write_parquet(lines, f"{run}/cart_items")
    return storage.write_parquet(touched, f"{run}/touched")


def cart_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "cart_remove")
    result, remaining = cartops.cart_remove(_commands(t), t.carts, t.cart_items, t.combinations)
    storage.write_parquet(remaining, f"{run}/cart_items")
    return storage.write_parquet(result, f"{run}/result")


def cart_clear(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "cart_clear")
    result, remaining = cartops.cart_clear(_commands(t), t.carts, t.cart_items)
    storage.write_parquet(remaining, f"{run}/cart_items")
    return storage.write_parquet(result, f"{run}/result")


def from_cart_requests(t: Tables) -> DataFrame:
    """From-cart checkout requests whose body decodes, in any currency, with a user: (request_id, ts, user_id, items)."""
    return (
        ingest.decoded_requests(t.checkout_requests)
        .where(F.col("d.raw_from_cart") & F.col("user_id").isNotNull())
        .select("request_id", "ts", "user_id", F.col("d.raw_items").alias("items"))
    )


def cart_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "cart_repair")
    report, repaired = cartops.cart_repair(from_cart_requests(t), t.carts, t.cart_items, t.combinations)
    storage.write_parquet(repaired, f"{run}/cart_items")
    return storage.write_parquet(report, f"{run}/report")
