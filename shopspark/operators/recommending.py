"""Products for each user's home page, learned from what all customers order, favour and put into carts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.operators.analytics import most_together
from shopspark.operators.sizing import partitions_for

#: How much a product on a user's list says about their taste.
WEIGHTS = {"order": 3, "favorite": 2, "cart": 1}
#: How many related products each product suggests.
RELATED = 20


def product_lists(
    store_orders: DataFrame, combinations: DataFrame, carts: DataFrame, cart_items: DataFrame, favorites: DataFrame, favorites_items: DataFrame
) -> DataFrame:
    """Every order, cart and favorites list as distinct rows (kind, list_id, user_id, product_id)."""
    products = combinations.select("sku", "product_id").distinct()
    orders = store_orders.select("id", "user_id", F.explode("cart_items.sku").alias("sku")).join(products, "sku")
    in_carts = cart_items.join(carts.select(F.col("id").alias("cart_id"), "user_id"), "cart_id").withColumnRenamed("cart_id", "id")
    favoured = favorites_items.drop("id").join(favorites.withColumnRenamed("id", "favorites_id"), "favorites_id").withColumnRenamed("favorites_id", "id")
    lists = [
        rows.select(F.lit(kind).alias("kind"), F.col("id").alias("list_id"), "user_id", "product_id")
        for kind, rows in (("order", orders), ("cart", in_carts), ("favorite", favoured))
    ]
    return lists[0].union(lists[1]).union(lists[2]).where("product_id IS NOT NULL").distinct()


def user_recommendations(
    users: DataFrame, store_orders: DataFrame, combinations: DataFrame, carts: DataFrame, cart_items: DataFrame,
    favorites: DataFrame, favorites_items: DataFrame, top: int = 10,
) -> DataFrame:
    """Up to ``top`` products per user: (user_id, rank, product_id, score).

    A product scores by how often it shares a list with the user's own products. Products on most lists fill
    the places left, with score 0. Nothing that the user has ordered is suggested.
    """
    lists = product_lists(store_orders, combinations, carts, cart_items, favorites, favorites_items).checkpoint()
    numbered = lists.select(F.struct("kind", "list_id").alias("order_no"), "product_id").distinct()
    related = most_together(numbered.checkpoint(), RELATED).select("product_id", "other_id", "share")
    ids = users.select(F.col("id").alias("user_id")).distinct()
    weight = F.create_map(*[F.lit(x) for pair in WEIGHTS.items() for x in pair])[F.col("kind")]
    taste = lists.join(ids, "user_id", "left_semi").groupBy("user_id", "product_id").agg(F.max(weight).alias("weight"))
    personal = taste.join(related, "product_id").select("user_id", F.col("other_id").alias("product_id"), (F.col("weight") * F.col("share")).alias("score"))
    # Twice as many as places on the page, whatever the size of the catalog.
    popular = numbered.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(2 * top).collect()
    places = F.array(*[F.struct(F.lit(r.product_id).alias("product_id"), F.lit(i).alias("place")) for i, r in enumerate(popular)])
    general = ids.select("user_id", F.inline(places)) if popular else ids.selectExpr("user_id", "0L AS product_id", "0 AS place").where("false")

    ordered = lists.where("kind = 'order'").join(ids, "user_id", "left_semi").select("user_id", "product_id", F.lit(True).alias("ordered"))
    candidates = personal.unionByName(general.withColumn("score", F.lit(0.0)), allowMissingColumns=True).unionByName(ordered, allowMissingColumns=True)
    # All that is known of a user meets in one task, and tasks are as many as the suggestions need.
    parts = partitions_for(users.sparkSession, lists.count() * RELATED)
    candidates = candidates.repartition(parts, "user_id").groupBy("user_id", "product_id").agg(
        F.round(F.sum("score"), 6).alias("score"), F.max("place").alias("place"), F.max("ordered").alias("ordered")
    )
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "place", "product_id"))
    return candidates.where("ordered IS NULL").withColumn("rank", rank).where(F.col("rank") <= top).select("user_id", "rank", "product_id", "score")
