"""Reporting aggregates over orders, captures and the command log.

All are grouped aggregates with map-side partial aggregation. Distinct counts are
exact; the quantile report uses Spark's approximate percentile sketch, whose state is
bounded whatever the population's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.functions.columns import utc_day


def sku_units_sold(store_orders: DataFrame, combinations: DataFrame) -> DataFrame:
    """Units ordered and number of orders per SKU over all recorded orders."""
    lines = store_orders.select("id", F.explode("cart_items").alias("item")).select(
        "id", F.col("item.sku").alias("sku"), F.col("item.quantity").alias("quantity")
    ).where(F.col("sku").isNotNull())
    per_sku = lines.groupBy("sku").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("id").alias("n_orders"),
    )
    known = combinations.select("sku", F.lit(True).alias("_known"))
    return per_sku.join(known, "sku", "left").select(
        "sku", "units", "n_orders", F.col("_known").isNotNull().alias("known")
    )


def order_revenue_daily(store_orders: DataFrame) -> DataFrame:
    """Orders and exact revenue per UTC day and currency (never converted)."""
    return (
        store_orders.where(F.col("created_at").isNotNull())
        .groupBy(utc_day(F.col("created_at")).alias("day"), "currency")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("total").cast("decimal(25,4)").alias("total"),
        )
    )


def capture_fee_summary(captures: DataFrame) -> DataFrame:
    """Daily gross, fee and net of completed captures per currency.

    ``captures``: captures of settling calls with the call's ``ts`` and a capture present.
    """
    return captures.groupBy(utc_day(F.col("ts")).alias("day"), "currency_code").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.sum("gross").cast("decimal(28,4)").alias("gross"),
        F.sum("fee").cast("decimal(28,4)").alias("fee"),
        F.sum("net").cast("decimal(28,4)").alias("net"),
        F.count_if(F.col("gross").isNull() | F.col("fee").isNull() | F.col("net").isNull()).alias(
            "bad_amounts"
        ),
    )


def order_id_repeats(store_orders: DataFrame) -> DataFrame:
    """Provider order ids recorded on more than one order."""
    return (
        store_orders.groupBy("payment_provider", "order_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("total").cast("decimal(25,4)").alias("total_sum"),
        )
        .where(F.col("n_rows") >= 2)
    )


def user_order_history(store_orders: DataFrame) -> DataFrame:
    """Orders, amount spent and first/last order time per user and currency."""
    return store_orders.groupBy("user_id", "currency").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("total").cast("decimal(25,4)").alias("total"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def cart_activity_daily(commands: DataFrame) -> DataFrame:
    """Commands, valid commands and distinct active users per UTC day and op."""
    return commands.groupBy(utc_day(F.col("ts")).alias("day"), "op").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if("valid").alias("valid"),
        F.count_distinct(F.when(F.col("valid"), F.col("user_id"))).alias("users"),
    )


def sku_reach_approx(commands: DataFrame) -> DataFrame:
    """Add commands and the number of distinct users adding each SKU.

    The estimate must be within 5% for every SKU, including SKUs with a handful of
    users, where a HyperLogLog sketch can be off by one user (20% at five users). The
    count is therefore exact: distinct (sku, user) pairs are de-duplicated with
    partial aggregation, which spreads a popular SKU over its users instead of
    sending it to one task.
    """
    adds = commands.where(F.col("valid") & (F.col("op") == "add"))
    return adds.groupBy("sku").agg(
        F.count(F.lit(1)).alias("adds"),
        F.count_distinct("user_id").cast("double").alias("users_est"),
    )


QUANTILE_LEVELS = (0.5, 0.9, 0.99)


def cart_value_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-empty carts' units and balances (rank error 1/accuracy)."""
    levels = list(QUANTILE_LEVELS)
    stats = summary.where(F.col("cart_count") > 0).agg(
        F.percentile_approx("cart_count", levels, accuracy).alias("u"),
        F.percentile_approx(F.col("balance").cast("double"), levels, accuracy).alias("b"),
    )
    return stats.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in levels]).alias("q"),
                F.col("u").alias("units_q"),
                F.col("b").alias("balance_q"),
            )
        )
    ).select(
        F.col("q").cast("double").alias("q"),
        F.col("units_q").cast("long").alias("units_q"),
        F.col("balance_q").cast("double").alias("balance_q"),
    )


def favorite_products(products: DataFrame, favorites: DataFrame, favorites_items: DataFrame) -> DataFrame:
    """Per product: how many favorites lists hold it and how many distinct users own them.

    Only items whose list exists count; a list stored twice with one product counts once.
    Products nobody favours get zeros.
    """
    lists = favorites.select(F.col("id").alias("favorites_id"), "user_id")
    held = (
        favorites_items.where(F.col("product_id").isNotNull())
        .select("favorites_id", "product_id")
        .join(lists, "favorites_id")
        .groupBy("product_id")
        .agg(
            F.count_distinct("favorites_id").alias("n_lists"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    return products.select(F.col("id").alias("product_id"), "name").join(held, "product_id", "left").select(
        "product_id", "name",
        F.coalesce("n_lists", F.lit(0)).cast("long").alias("n_lists"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )


def bought_together(store_orders: DataFrame, combinations: DataFrame, top: int = 5) -> DataFrame:
    """The products most often in one order with each product, with the share of its orders that hold both."""
    products = combinations.select("sku", "product_id").where("product_id IS NOT NULL").distinct()
    numbered = store_orders.select(F.monotonically_increasing_id().alias("order_no"), F.col("cart_items.sku").alias("skus")).checkpoint()
    lines = numbered.select("order_no", F.explode("skus").alias("sku")).join(products, "sku").select("order_no", "product_id").distinct()
    return most_together(lines.checkpoint(), top)


def most_together(lines: DataFrame, top: int) -> DataFrame:
    """For each product the ``top`` others most often on one list with it; ``lines``: distinct (order_no, product_id).

    Pairs are counted once and mirrored. The best of each product are chosen before the shuffle as well as after it, so
    a product that is in most orders fills no task.
    """
    n_orders = lines.groupBy("product_id").agg(F.count("*").alias("n_orders"))
    other = lines.select("order_no", F.col("product_id").alias("other_id"))
    pairs = lines.join(other, "order_no").where("product_id < other_id").groupBy("product_id", "other_id").agg(F.count("*").alias("n_together"))
    pairs = pairs.checkpoint()
    both = pairs.union(pairs.select("other_id", "product_id", "n_together"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("n_together"), "other_id"))
    best = both.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(n_orders, "product_id").select("product_id", "rank", "other_id", "n_together", (F.col("n_together") / F.col("n_orders")).alias("share"))
