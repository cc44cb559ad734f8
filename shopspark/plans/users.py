"""User lookup and profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators import users as ops
from shopspark.sources.tables import Tables


def lookup_users(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Resolve (request_no, req_id, req_email) lookups to one stored user each."""
    t = Tables(spark, tables_dir)
    return ops.users_lookup(requests, t.users)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.user_profiles(t.users, t.carts, t.favorites)


def sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the store's SQL table functions and call them for every user."""
    from shopspark.functions.sql_functions import per_user_overview, register_store_functions

    t = Tables(spark, tables_dir)
    register_store_functions(
        spark, {n: getattr(t, n) for n in ("carts", "cart_items", "combinations", "users", "favorites")}
    )
    return per_user_overview(spark)
