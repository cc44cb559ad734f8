"""User lookups and profiles.

A lookup by "id or email" is two equi-joins (one on id, one on email) unioned
and reduced with ``min`` per request: an ``OR`` join condition would force a
nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def users_lookup(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve (request_no, req_id, req_email) to one user: lowest id matching either key."""
    people = users.select("id", "name", "email")
    by_id = requests.where(F.col("req_id") > 0).join(
        people, F.col("req_id") == F.col("id")
    ).select("request_no", "id")
    owners = people.groupBy("email").agg(F.min("id").alias("id"))
    by_email = requests.where(F.col("req_email") != "").join(
        owners, F.col("req_email") == F.col("email")
    ).select("request_no", "id")
    best = by_id.unionByName(by_email).groupBy("request_no").agg(F.min("id").alias("user_id"))
    matched = best.join(people.withColumnRenamed("id", "user_id"), "user_id")
    bad = (F.col("req_id") <= 0) & (F.col("req_email") == "")
    return requests.join(matched, "request_no", "left").select(
        "request_no", "user_id", "name", "email",
        F.when(bad, F.lit("bad_request")).when(F.col("user_id").isNull(), F.lit("not_found")).alias("reason"),
    )


def user_profiles(users: DataFrame, carts: DataFrame, favorites: DataFrame) -> DataFrame:
    """Each user with their (lowest) cart id and favorites id, flagging missing parts."""
    cart = carts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("id").alias("cart_id"))
    fav = favorites.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("id").alias("favorites_id"))
    return (
        users.select(F.col("id").alias("user_id"), "name", "email")
        .join(cart, "user_id", "left")
        .join(fav, "user_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("cart_id").isNull(), F.lit("missing_cart")).when(
                F.col("favorites_id").isNull(), F.lit("missing_favorites")
            ),
        )
    )
