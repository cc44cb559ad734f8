"""Cart reads: lines, enriched lines, badges, summaries and line totals.

Every aggregate is taken per cart first (a map-side partial aggregate over the
largest table, ``cart_items``) and only then joined to the much smaller carts and
users tables, so the wide table is shuffled once, already reduced. Joins to the
catalog are plain equi-joins: Catalyst broadcasts ``combinations`` only when its
measured size is under the broadcast threshold, and adaptive execution splits the
partitions of popular SKUs when the flash-sale SKU makes a join side skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.operators.ranking import with_group_rank


def cart_lines(carts: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Each user's cart lines as stored: (user_id, cart_id, product_id, sku, quantity)."""
    owned = carts.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("cart_id"), "user_id"
    )
    return cart_items.join(owned, "cart_id").select(
        "user_id", "cart_id", "product_id", "sku", "quantity"
    )


def cart_detail(
    carts: DataFrame, cart_items: DataFrame, products: DataFrame, combinations: DataFrame
) -> DataFrame:
    """Cart lines with their product's name, descriptions and images and the SKU's price."""
    product_cols = products.select(
        F.col("id").alias("product_id"), "name", "short_description", "images"
    )
    combo_cols = combinations.select("sku", "price", "currency", "options")
    return (
        cart_lines(carts, cart_items)
        .join(product_cols, "product_id")
        .join(combo_cols, "sku")
        .select(
            "user_id", "cart_id", "product_id", "sku", "quantity", "name",
            "short_description", "images", "price", "currency", "options",
        )
    )


def cart_detail_ranked(
    carts: DataFrame, cart_items: DataFrame, products: DataFrame, combinations: DataFrame
) -> DataFrame:
    """Detailed cart lines numbered per user as the cart page lists them.

    Newest product first (the product's created_at, nulls last), then sku, cart
    and quantity, so the numbering is deterministic. The numbering is a per-user
    rank computed from a range-partitioned global sort, so a user with a very
    large cart is not numbered in a single task.
    """
    created = products.select(F.col("id").alias("product_id"), F.col("created_at").alias("p_created"))
    detail = cart_detail(carts, cart_items, products, combinations).join(created, "product_id")
    ranked = with_group_rank(
        detail,
        "user_id",
        [F.col("p_created").desc_nulls_last(), F.col("sku").asc(), F.col("cart_id"), F.col("quantity")],
        "line_no",
    )
    return ranked.select(
        "user_id", F.col("line_no").cast("int").alias("line_no"),
        "cart_id", "product_id", "sku", "quantity", "name", "price",
    )


def _cart_totals(cart_items: DataFrame, combinations: DataFrame) -> DataFrame:
    """Per (cart_id, currency): units and value; currency is null for unknown SKUs."""
    prices = combinations.select("sku", "price", "currency")
    return (
        cart_items.join(prices, "sku", "left")
        .groupBy("cart_id", "currency")
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            F.sum(F.col("price") * F.col("quantity")).alias("value"),
        )
    )


def cart_count(users: DataFrame, carts: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Cart badge: units over all carts of each user, 0 when none."""
    per_cart = cart_items.groupBy("cart_id").agg(F.sum("quantity").cast("long").alias("units"))
    per_user = (
        carts.where(F.col("user_id").isNotNull())
        .select(F.col("id").alias("cart_id"), "user_id")
        .join(per_cart, "cart_id")
        .groupBy("user_id")
        .agg(F.sum("units").alias("units"))
    )
    return users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("units", F.lit(0)).cast("long").alias("cart_count")
    )


def cart_summary(
    users: DataFrame, carts: DataFrame, cart_items: DataFrame, combinations: DataFrame
) -> DataFrame:
    """Units and exact unrounded value of each user's cart at current prices.

    Currencies are added together without conversion; ``n_currencies`` says how
    many were mixed. Lines with an unknown SKU count as units but add no value.
    """
    per_user = (
        carts.where(F.col("user_id").isNotNull())
        .select(F.col("id").alias("cart_id"), "user_id")
        .join(_cart_totals(cart_items, combinations), "cart_id")
        .groupBy("user_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum("value").alias("value"),
            F.count_distinct("currency").alias("n_currencies"),
        )
    )
    return users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("units", F.lit(0)).cast("long").alias("cart_count"),
        F.coalesce("value", F.lit(0)).cast("decimal(36,4)").alias("balance"),
        F.coalesce("n_currencies", F.lit(0)).cast("int").alias("n_currencies"),
    )


def cart_line_totals(cart_items: DataFrame, combinations: DataFrame) -> DataFrame:
    """Exact and two-place line totals with the cart's unit count and balance.

    Cart totals come from one aggregate per cart joined back on cart_id rather
    than a window, so a very large cart is split by adaptive skew handling
    instead of being sorted in one task.
    """
    prices = combinations.select("sku", "price")
    lines = cart_items.join(prices, "sku", "left").select(
        "cart_id", "sku", "quantity", "price",
        (F.col("price") * F.col("quantity")).alias("line_total"),
    )
    per_cart = lines.groupBy("cart_id").agg(
        F.sum("quantity").cast("long").alias("cart_count"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(36,4)").alias("cart_balance"),
    )
    return (
        lines.where(F.col("price").isNotNull())
        .join(per_cart, "cart_id")
        .select(
            "cart_id", "sku", "quantity", "price", "line_total",
            F.round("line_total", 2).cast("decimal(26,2)").alias("line_total_2"),
            "cart_count", "cart_balance",
        )
    )


def stock_check(cart_items: DataFrame, combinations: DataFrame) -> DataFrame:
    """Every cart line against current stock: fails only above a known stock."""
    stock = combinations.select("sku", "stock", F.lit(True).alias("_known"))
    return cart_items.join(stock, "sku", "left").select(
        "cart_id", "sku", "quantity", "stock",
        F.col("_known").isNull().alias("unknown_sku"),
        (~F.coalesce(F.col("quantity") > F.col("stock"), F.lit(False))).alias("passes"),
    )


def stock_exposure(combinations: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Per SKU: units sitting in carts against stock, flagging over-committed SKUs."""
    held = (
        cart_items.where(F.col("quantity") > 0)
        .groupBy("sku")
        .agg(
            F.sum("quantity").cast("long").alias("units_in_carts"),
            F.count_distinct("cart_id").alias("carts_holding"),
        )
    )
    return combinations.select("sku", "stock").join(held, "sku", "left").select(
        "sku", "stock",
        F.coalesce("units_in_carts", F.lit(0)).cast("long").alias("units_in_carts"),
        F.coalesce("carts_holding", F.lit(0)).cast("long").alias("carts_holding"),
        F.coalesce(
            F.col("stock").isNotNull() & (F.coalesce("units_in_carts", F.lit(0)) > F.col("stock")),
            F.lit(False),
        ).alias("over_committed"),
    )
