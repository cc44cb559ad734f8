"""Pricing and stock-check jobs over checkout requests and buy-now commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.operators import ingest, pricing
from shopspark.sources.tables import Tables


def _decoded(t: Tables) -> DataFrame:
    return ingest.decoded_requests(t.checkout_requests)


def request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose body decodes (valid or bad_currency), valued at catalog prices."""
    t = Tables(spark, tables_dir)
    reqs = _decoded(t).where(F.col("d.raw_items").isNotNull()).select(
        "request_id", F.col("d.raw_items").alias("items")
    )
    return pricing.request_totals(reqs, t.combinations)


def request_totals_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    reqs = _decoded(t).where(F.col("d.reason").isNull()).select(
        "request_id", F.col("d.currency").alias("currency"), F.col("d.items").alias("items")
    )
    return pricing.request_totals_rounded(reqs, t.combinations)


def stock_check_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    reqs = _decoded(t).where(F.col("d.reason").isNull()).select(
        "request_id", F.col("d.items").alias("items")
    )
    return pricing.stock_check_items(reqs, t.combinations)


def user_cart_counts(carts: DataFrame, cart_items: DataFrame) -> DataFrame:
    """(user_id, cart_count) over all carts of users that have one."""
    per_cart = cart_items.groupBy("cart_id").agg(F.sum("quantity").alias("units"))
    return (
        carts.where(F.col("user_id").isNotNull())
        .select(F.col("id").alias("cart_id"), "user_id")
        .join(per_cart, "cart_id", "left")
        .groupBy("user_id")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("cart_count"))
    )


def buy_now_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote every valid positive add command as a buy-now purchase."""
    t = Tables(spark, tables_dir)
    reqs = ingest.cart_commands_ingest(t.cart_commands).where(
        F.col("valid") & (F.col("op") == "add") & (F.col("quantity_value") > 0)
    ).select("event_id", "user_id", "sku", "product_id", F.col("quantity_value").alias("quantity"))
    return pricing.buy_now_quote(reqs, t.products, t.combinations, user_cart_counts(t.carts, t.cart_items))
