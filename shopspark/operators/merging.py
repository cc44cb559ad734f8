"""Accounts of one person joined into one, with all that refers to them.

Accounts belong to one person if their emails differ only in case or outer spaces. The lowest id stays. References are
rewritten, never deleted: the person keeps every order, and one cart and one favorites list that hold all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_EMAIL = 50


def same_person(users: DataFrame) -> DataFrame:
    """(user_id, kept_id) of every account that shares its email with another one."""
    email = F.lower(F.trim("email"))
    mails = users.select("id", email.alias("email")).where((F.col("email") != "") & (F.length("email") <= LONGEST_EMAIL))
    groups = mails.groupBy("email").agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return mails.join(groups, "email").select(F.col("id").alias("user_id"), "kept_id").distinct()


def merge_lists(lists: DataFrame, people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carts or favorites lists with one per merged person, and (id, list_id, kept_id): where each merged list went."""
    owned = lists.join(people, "user_id")
    first = owned.groupBy("kept_id").agg(F.min("id").alias("list_id"))
    moved = owned.join(first, "kept_id").select("id", "list_id", "kept_id").distinct()
    merged = lists.join(people.select("user_id"), "user_id", "left_anti").select("id", "user_id")
    return merged.union(first.select("list_id", "kept_id")), moved


def accounts_merge(
    users: DataFrame, carts: DataFrame, cart_items: DataFrame, favorites: DataFrame, favorites_items: DataFrame, store_orders: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Returns (one row per merged person with what they own; the new tables)."""
    people = same_person(users).checkpoint()
    new_carts, cart_of = merge_lists(carts, people)
    new_favorites, favorites_of = merge_lists(favorites, people)

    moved_lines = cart_items.distinct().join(cart_of.withColumnRenamed("id", "cart_id"), "cart_id")
    lines = moved_lines.groupBy("kept_id", F.col("list_id").alias("cart_id"), "sku").agg(
        F.min("product_id").alias("product_id"), F.sum("quantity").cast("int").alias("quantity"), F.min("created_at").alias("created_at")
    )
    moved_items = favorites_items.join(favorites_of.select(F.col("id").alias("favorites_id"), "list_id", "kept_id"), "favorites_id")
    wanted = moved_items.groupBy("kept_id", "list_id", "product_id").agg(F.min("id").alias("id"))
    orders = store_orders.join(people, "user_id", "left")

    merged = people.groupBy("kept_id").agg(F.array_sort(F.collect_set(F.when(F.col("user_id") != F.col("kept_id"), F.col("user_id")))).alias("merged_ids"))
    owned = [
        lines.groupBy("kept_id").agg(F.count("*").alias("cart_lines"), F.sum("quantity").alias("cart_units")),
        wanted.groupBy("kept_id").agg(F.count("product_id").alias("favorite_products")),
        orders.where("kept_id IS NOT NULL").groupBy("kept_id").agg(F.count("*").alias("n_orders")),
    ]
    for counts in owned:
        merged = merged.join(counts, "kept_id", "left")
    numbers = ["cart_lines", "cart_units", "favorite_products", "n_orders"]
    result = merged.select(F.col("kept_id").alias("user_id"), "merged_ids", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers])

    gone = people.where("user_id <> kept_id").select(F.col("user_id").alias("id"))
    other_lines = cart_items.join(cart_of.select(F.col("id").alias("cart_id")), "cart_id", "left_anti")
    other_items = favorites_items.join(favorites_of.select(F.col("id").alias("favorites_id")), "favorites_id", "left_anti")
    tables = {
        "users": users.join(gone, "id", "left_anti"),
        "carts": new_carts,
        "favorites": new_favorites,
        "cart_items": other_lines.select(cart_items.columns).union(lines.select(cart_items.columns)),
        "favorites_items": other_items.select("id", "favorites_id", "product_id").union(wanted.select("id", "list_id", "product_id")),
        "store_orders": orders.withColumn("user_id", F.coalesce("kept_id", "user_id")).select(store_orders.columns),
    }
    return result, tables
