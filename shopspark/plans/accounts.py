"""Account and catalog maintenance jobs over a batch of requests.

Each job takes the session, the folder holding the current tables and the batch
of requests as a DataFrame; it writes the new snapshots of every table it
changes to a fresh run folder and returns one result row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.operators import accounts as ops
from shopspark.operators import merging, sessions
from shopspark.schemas import COMBINATIONS, PRODUCTS, USERS, VARIANTS
from shopspark.sources import storage
from shopspark.sources.tables import Tables


def register_users(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """``requests``: (seq, name, email). Appends users, carts and favorites."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "users_register")
    results, users, carts, favorites = ops.users_register(requests, t.users, t.carts, t.favorites)
    stored = storage.write_parquet(results, f"{run}/results")
    storage.write_parquet(t.users.unionByName(users.select(*USERS.fieldNames())), f"{run}/users")
    storage.write_parquet(t.carts.unionByName(carts), f"{run}/carts")
    storage.write_parquet(t.favorites.unionByName(favorites), f"{run}/favorites")
    return stored


def sign_in(spark: SparkSession, tables_dir: str, claims: DataFrame) -> DataFrame:
    """``claims``: (claim_no, claim JSON text). Registers unknown emails."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "user_sign_in")
    results, users, carts, favorites = ops.user_sign_in(claims, t.users, t.carts, t.favorites)
    stored = storage.write_parquet(results, f"{run}/results")
    storage.write_parquet(stored.where(F.col("reason").isNotNull()), f"{run}/rejects")
    storage.write_parquet(t.users.unionByName(users.select(*USERS.fieldNames())), f"{run}/users")
    storage.write_parquet(t.carts.unionByName(carts), f"{run}/carts")
    storage.write_parquet(t.favorites.unionByName(favorites), f"{run}/favorites")
    return stored


def sign_in_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the sign-in log into sessions; write the new users, carts and favorites lists, and the rejected sign-ins."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "sign_in_sessions")
    results, accounts = sessions.sign_in_sessions(t.sign_ins, t.users, t.carts, t.favorites)
    stored = storage.write_parquet(results, f"{run}/sessions")
    storage.write_parquet(stored.where("reason IS NOT NULL").select("sign_in_id", "reason"), f"{run}/rejects")
    storage.write_parquet(accounts.select(F.col("user_id").alias("id"), "name", "email", "created_at"), f"{run}/new_users")
    storage.write_parquet(accounts.select(F.col("cart_id").alias("id"), "user_id"), f"{run}/new_carts")
    storage.write_parquet(accounts.select(F.col("favorites_id").alias("id"), "user_id"), f"{run}/new_favorites")
    return stored


def accounts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join accounts that belong to one person; write the six tables that name users."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "accounts_merge")
    people, tables = merging.accounts_merge(t.users, t.carts, t.cart_items, t.favorites, t.favorites_items, t.store_orders)
    for name, rows in tables.items():
        storage.write_parquet(rows, f"{run}/tables/{name}.parquet")
    return storage.write_parquet(people, f"{run}/people")


def delete_users(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """``requests``: (user_id). Writes new users, carts, cart_items, favorites, favorites_items."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "users_delete")
    result, snapshots = ops.users_delete(
        requests, t.users, t.carts, t.cart_items, t.favorites, t.favorites_items, t.store_orders
    )
    stored = storage.write_parquet(result, f"{run}/results")
    for name, df in snapshots.items():
        storage.write_parquet(df, f"{run}/{name}")
    return stored


def delete_products(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """``requests``: (product_id). Writes the affected tables; orders are untouched."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "products_delete")
    result, snapshots = ops.products_delete(
        requests, t.products, t.variants, t.combinations, t.cart_items, t.favorites_items
    )
    stored = storage.write_parquet(result, f"{run}/results")
    for name, df in snapshots.items():
        storage.write_parquet(df, f"{run}/{name}")
    return stored


def load_catalog(spark: SparkSession, tables_dir: str, documents: DataFrame) -> DataFrame:
    """``documents``: nested product documents without ids or SKUs, keyed by source_id.
    Appends products, variants and combinations of accepted products."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "catalog_load")
    results, products, variants, combinations = ops.catalog_load(documents, t.products, t.combinations)
    stored = storage.write_parquet(results, f"{run}/results")
    storage.write_parquet(t.products.unionByName(products.select(*PRODUCTS.fieldNames())), f"{run}/products")
    first_variant = ops.largest_id(t.variants)
    numbered = ops.assign_ids(variants, ["product_id", "pos"], first_variant, "id")
    storage.write_parquet(t.variants.unionByName(numbered.select(*VARIANTS.fieldNames())), f"{run}/variants")
    storage.write_parquet(
        t.combinations.unionByName(combinations.select(*COMBINATIONS.fieldNames())), f"{run}/combinations"
    )
    return stored
