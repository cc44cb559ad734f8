"""User sessions from the sign-in log: stored profiles for known emails, new accounts for unknown ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.documents import child, parse_json, vtype
from shopspark.operators.accounts import assign_ids, largest_id

PROVIDER = "google"


def read_claims(sign_ins: DataFrame) -> DataFrame:
    """One row per sign-in with name, email and picture, all null unless each is a JSON string."""
    claims = sign_ins.dropDuplicates(["sign_in_id"]).withColumn("v", parse_json(F.col("claims")))
    names = ("name", "email", "picture")
    texts = [F.when(vtype(child(F.col("v"), c)) == "STRING", F.try_variant_get("v", f"$.{c}", "string")).alias(c) for c in names]
    read = claims.select("sign_in_id", "ts", F.struct(*texts).alias("c"))
    whole = F.col("c.name").isNotNull() & F.col("c.email").isNotNull() & F.col("c.picture").isNotNull()
    return read.select("sign_in_id", "ts", *[F.when(whole, F.col(f"c.{c}")).alias(c) for c in names])


def sign_in_sessions(
    sign_ins: DataFrame, users: DataFrame, carts: DataFrame, favorites: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Sessions in order of sign-in time, and the accounts they register.

    The first sign-in of an unknown email that has a name registers it; later ones get the new account. Returns (one row
    per sign-in; new accounts: user_id, cart_id, favorites_id, name, email, created_at).
    """
    stored = users.where("email IS NOT NULL").groupBy("email").agg(F.min(F.struct("id", "name", "created_at")).alias("u"))
    for name, lists in (("cart_id", carts), ("favorites_id", favorites)):
        stored = stored.join(lists.groupBy(F.col("user_id").alias("owner")).agg(F.min("id").alias(name)), F.col("u.id") == F.col("owner"), "left").drop("owner")
    claims = read_claims(sign_ins).join(stored, "email", "left").checkpoint()  # parsed once, read several times
    unknown = claims.where("u IS NULL AND email <> '' AND name <> ''")
    first = unknown.groupBy("email").agg(F.min(F.struct("ts", "sign_in_id", "name")).alias("first"))
    new = assign_ids(first.select("email", "first.*"), ["ts", "sign_in_id"], 0, "rank").select(
        "email", F.col("name").alias("new_name"), F.struct("ts", "sign_in_id").alias("since"), *[
            (F.lit(largest_id(table)) + F.col("rank")).alias(f"new_{column}")
            for column, table in (("user_id", users), ("cart_id", carts), ("favorites_id", favorites))
        ],
    ).checkpoint()

    known = F.col("u").isNotNull()
    registered = F.coalesce(F.struct("ts", "sign_in_id") >= F.col("since"), F.lit(False))
    reason = (
        F.when(F.col("email").isNull(), F.lit("bad_claims"))
        .when(F.col("email") == "", F.lit("no_email"))
        .when(known & F.col("cart_id").isNull(), F.lit("missing_cart"))
        .when(known & F.col("favorites_id").isNull(), F.lit("missing_favorites"))
        .when(~known & ~registered, F.lit("no_name"))
    )
    columns = {
        "user_id": F.coalesce("u.id", "new_user_id"),
        "name": F.when(known, F.col("u.name")).otherwise(F.col("new_name")),
        "email": F.col("email"),
        "created_at": F.when(known, F.col("u.created_at")).otherwise(F.col("since.ts")),
        "cart_id": F.coalesce("cart_id", "new_cart_id"),
        "favorites_id": F.coalesce("favorites_id", "new_favorites_id"),
        "avatar_url": F.col("picture"),
        "provider": F.lit(PROVIDER),
    }
    started = F.coalesce(F.col("since.sign_in_id") == F.col("sign_in_id"), F.lit(False))
    sessions = claims.join(new, "email", "left").withColumn("reason", reason).select(
        "sign_in_id",
        *[F.when(F.col("reason").isNull(), value).alias(name) for name, value in columns.items()],
        (F.col("reason").isNull() & started).alias("created"),
        "reason",
    )
    accounts = new.selectExpr(
        "new_user_id AS user_id", "new_cart_id AS cart_id", "new_favorites_id AS favorites_id", "new_name AS name", "email", "since.ts AS created_at"
    )
    return sessions, accounts
