"""Reporting jobs over orders, captures and the command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.operators import analytics as ops
from shopspark.operators import carts, ingest, recommending
from shopspark.sources import storage
from shopspark.sources.tables import Tables


def sku_units_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.sku_units_sold(t.store_orders, t.combinations)


def order_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.order_revenue_daily(t.store_orders)


def capture_fee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    caps = ingest.capture_rows(t.capture_calls).where(
        (F.col("route") == "settle") & F.col("capture_pos").isNotNull()
    )
    return ops.capture_fee_summary(caps)


def order_id_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.order_id_repeats(t.store_orders)


def user_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.user_order_history(t.store_orders)


def cart_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.cart_activity_daily(ingest.cart_commands_ingest(t.cart_commands))


def sku_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.sku_reach_approx(ingest.cart_commands_ingest(t.cart_commands))


def cart_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    summary = carts.cart_summary(t.users, t.carts, t.cart_items, t.combinations)
    return ops.cart_value_quantiles(summary)


def favorite_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.favorite_products(t.products, t.favorites, t.favorites_items)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product page: what customers order together with the product."""
    t = Tables(spark, tables_dir)
    return ops.bought_together(t.store_orders, t.combinations)


def user_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user's home page: products they haven't ordered, learned from all orders, favorites and carts."""
    t = Tables(spark, tables_dir)
    found = recommending.user_recommendations(
        t.users, t.store_orders, t.combinations, t.carts, t.cart_items, t.favorites, t.favorites_items
    )
    return storage.write_parquet(found, storage.new_run_dir(spark, "user_recommendations"))
