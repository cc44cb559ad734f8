"""Account and catalog maintenance: register, sign in, delete users and products, load products.

Every operator takes a batch of requests and the current snapshot and returns a
result row per request plus the rows to append or the new snapshots. New ids are
assigned above every existing id with a distributed global rank (``ranking``), so
no id generation runs in one task. Deletes are chains of left-anti joins, the
set-based form of the store's declared ON DELETE CASCADE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.documents import absent, child, parse_json, vtype
from shopspark.functions.columns import sku_code
from shopspark.operators.ranking import with_global_rank


def largest_id(table: DataFrame, col: str = "id") -> int:
    """The largest id of a table (0 when empty): one scalar brought to the driver."""
    return table.agg(F.max(col)).first()[0] or 0


def assign_ids(accepted: DataFrame, order: list[str], start: int, out: str) -> DataFrame:
    ranked = with_global_rank(accepted, order, "_rk")
    return ranked.withColumn(out, F.lit(start) + F.col("_rk")).drop("_rk")


def users_register(
    requests: DataFrame, users: DataFrame, carts: DataFrame, favorites: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Register (seq, name, email) requests in seq order.

    Reasons, first failing: empty_field, email_taken (by a stored user or an
    earlier accepted request; exact comparison). Returns (results, new users rows,
    new carts rows, new favorites rows).
    """
    stored = users.select("email").where(F.col("email").isNotNull()).distinct().withColumn("_taken", F.lit(True))
    empty = (
        F.col("name").isNull() | (F.col("name") == "") | F.col("email").isNull() | (F.col("email") == "")
    )
    checked = requests.withColumn("empty", empty).join(stored, "email", "left")
    candidates = checked.where(~F.col("empty") & F.col("_taken").isNull())
    first = candidates.groupBy("email").agg(F.min("seq").alias("seq")).withColumn("_first", F.lit(True))
    decided = checked.join(first, ["email", "seq"], "left").withColumn(
        "reason",
        F.when(F.col("empty"), F.lit("empty_field")).when(F.col("_first").isNull(), F.lit("email_taken")),
    )
    accepted = assign_ids(
        decided.where(F.col("reason").isNull()).select("seq", "name", "email"), ["seq"], largest_id(users), "new_user_id"
    )
    accepted = accepted.checkpoint()
    results = decided.join(accepted.select("seq", "new_user_id"), "seq", "left").select(
        "seq", "email", F.col("reason").isNull().alias("accepted"), "reason", "new_user_id"
    )
    new_users = accepted.select(
        F.col("new_user_id").alias("id"), "name", "email", F.lit(None).cast("timestamp").alias("created_at")
    )
    cart_start, fav_start = largest_id(carts), largest_id(favorites)
    new_carts = accepted.select(
        (F.lit(cart_start) + F.col("new_user_id") - F.lit(largest_id(users))).alias("id"), F.col("new_user_id").alias("user_id")
    )
    new_favorites = accepted.select(
        (F.lit(fav_start) + F.col("new_user_id") - F.lit(largest_id(users))).alias("id"), F.col("new_user_id").alias("user_id")
    )
    return results, new_users, new_carts, new_favorites


def claim_fields(claims: DataFrame) -> DataFrame:
    """Parse (claim_no, claim) JSON texts: name, email, picture must all be JSON strings."""
    v = parse_json(F.col("claim"))
    fields = {k: child(v, k) for k in ("name", "email", "picture")}
    is_str = [F.coalesce(~absent(x) & (vtype(x) == "STRING"), F.lit(False)) for x in fields.values()]
    ok = is_str[0] & is_str[1] & is_str[2]
    text = {k: F.try_variant_get(x, "$", "string") for k, x in fields.items()}
    return claims.select(
        "claim_no",
        F.when(ok, text["name"]).alias("name"),
        F.when(ok, text["email"]).alias("email"),
        F.when(ok, text["picture"]).alias("picture"),
        (ok & (text["name"] != "") & (text["email"] != "")).alias("valid"),
    )


def user_sign_in(
    claims: DataFrame, users: DataFrame, carts: DataFrame, favorites: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Provision users from verified identity claims, in claim order.

    A known email returns the stored user (lowest id, stored name). An unknown one
    registers a user with a cart and a favorites list on its first claim; later
    claims with that email get the new user. Returns (results, new users, new carts,
    new favorites).
    """
    parsed = claim_fields(claims)
    known = (
        users.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min(F.struct("id", "name")).alias("u"))
        .select("email", F.col("u.id").alias("known_id"), F.col("u.name").alias("known_name"))
    )
    valid = parsed.where("valid").join(known, "email", "left")
    fresh = valid.where(F.col("known_id").isNull())
    firsts = fresh.groupBy("email").agg(F.min(F.struct("claim_no", "name", "picture")).alias("f")).select(
        "email", F.col("f.claim_no").alias("claim_no"), F.col("f.name").alias("name")
    )
    base = largest_id(users)
    created = assign_ids(firsts, ["claim_no"], base, "new_id").checkpoint()
    by_email = created.select("email", "new_id", F.col("name").alias("new_name"), F.col("claim_no").alias("first_claim"))
    results = (
        parsed.join(valid.select("claim_no", "known_id", "known_name"), "claim_no", "left")
        .join(by_email, "email", "left")
        .select(
            "claim_no", "email",
            F.when(F.col("valid"), F.coalesce("known_id", "new_id")).alias("user_id"),
            F.when(F.col("valid"), F.coalesce("known_name", "new_name")).alias("name"),
            F.when(F.col("valid"), F.coalesce(F.col("claim_no") == F.col("first_claim"), F.lit(False))).alias("created"),
            F.when(~F.col("valid"), F.lit("bad_claim")).alias("reason"),
        )
    )
    new_users = created.select(F.col("new_id").alias("id"), "name", "email", F.lit(None).cast("timestamp").alias("created_at"))
    new_carts = created.select((F.lit(largest_id(carts) - base) + F.col("new_id")).alias("id"), F.col("new_id").alias("user_id"))
    new_favorites = created.select(
        (F.lit(largest_id(favorites) - base) + F.col("new_id")).alias("id"), F.col("new_id").alias("user_id")
    )
    return results, new_users, new_carts, new_favorites


def users_delete(
    requests: DataFrame,
    users: DataFrame,
    carts: DataFrame,
    cart_items: DataFrame,
    favorites: DataFrame,
    favorites_items: DataFrame,
    store_orders: DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete users (``requests``: user_id) with their carts, lines, favorites and items.

    Reasons: unknown (no such user), has_orders (nothing deleted). Returns (one row
    per request with removed-row counts, new snapshots of the five tables).
    """
    req = requests.select("user_id").distinct()
    exists = users.select(F.col("id").alias("user_id")).distinct().withColumn("_exists", F.lit(True))
    ordered = store_orders.select("user_id").distinct().withColumn("_orders", F.lit(True))
    decided = req.join(exists, "user_id", "left").join(ordered, "user_id", "left").withColumn(
        "reason",
        F.when(F.col("_exists").isNull(), F.lit("unknown")).when(F.col("_orders").isNotNull(), F.lit("has_orders")),
    )
    gone = decided.where(F.col("reason").isNull()).select("user_id")
    gone_carts = carts.join(gone, "user_id", "left_semi")
    gone_favs = favorites.join(gone, "user_id", "left_semi")
    cart_ids = gone_carts.select(F.col("id").alias("cart_id"), "user_id")
    fav_ids = gone_favs.select(F.col("id").alias("favorites_id"), "user_id")
    lines = cart_items.join(cart_ids, "cart_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("lines_removed"))
    fitems = favorites_items.join(fav_ids, "favorites_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("favorite_items_removed")
    )
    ncarts = gone_carts.groupBy("user_id").agg(F.count(F.lit(1)).alias("carts_removed"))
    nfavs = gone_favs.groupBy("user_id").agg(F.count(F.lit(1)).alias("favorites_removed"))
    counts = ["carts_removed", "lines_removed", "favorites_removed", "favorite_items_removed"]
    result = (
        decided.join(ncarts, "user_id", "left").join(lines, "user_id", "left").join(nfavs, "user_id", "left")
        .join(fitems, "user_id", "left")
        .select(
            "user_id", F.col("reason").isNull().alias("deleted"), "reason",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        )
    )
    snapshots = {
        "users": users.join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti"),
        "carts": carts.join(gone, "user_id", "left_anti"),
        "cart_items": cart_items.join(cart_ids.select("cart_id"), "cart_id", "left_anti"),
        "favorites": favorites.join(gone, "user_id", "left_anti"),
        "favorites_items": favorites_items.join(fav_ids.select("favorites_id"), "favorites_id", "left_anti"),
    }
    return result, snapshots


def products_delete(
    requests: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    combinations: DataFrame,
    cart_items: DataFrame,
    favorites_items: DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete products (``requests``: product_id) with the declared cascade; orders stay."""
    gone = requests.select("product_id").distinct().join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )
    gone_skus = combinations.join(gone, "product_id", "left_semi").select("sku", "product_id")
    nv = variants.join(gone, "product_id", "left_semi").groupBy("product_id").agg(F.count(F.lit(1)).alias("variants_removed"))
    nc = gone_skus.groupBy("product_id").agg(F.count(F.lit(1)).alias("combinations_removed"))
    nl = (
        cart_items.select("sku").join(gone_skus, "sku")
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("cart_lines_removed"))
    )
    nf = favorites_items.join(gone, "product_id", "left_semi").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("favorite_items_removed")
    )
    counts = ["variants_removed", "combinations_removed", "cart_lines_removed", "favorite_items_removed"]
    result = (
        gone.join(nv, "product_id", "left").join(nc, "product_id", "left").join(nl, "product_id", "left")
        .join(nf, "product_id", "left")
        .select("product_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    )
    snapshots = {
        "products": products.join(gone.withColumnRenamed("product_id", "id"), "id", "left_anti"),
        "variants": variants.join(gone, "product_id", "left_anti"),
        "combinations": combinations.join(gone, "product_id", "left_anti"),
        "cart_items": cart_items.join(gone_skus.select("sku"), "sku", "left_anti"),
        "favorites_items": favorites_items.join(gone, "product_id", "left_anti"),
    }
    return result, snapshots


def catalog_load(
    documents: DataFrame, products: DataFrame, combinations: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Load nested product documents, all or nothing per product.

    ``documents``: source_id, name, description, short_description, images,
    created_at, updated_at, variants (label, options), combinations (price,
    currency, stock, options) - without ids or SKUs. Ids follow the largest
    product id in source_id order; SKUs follow ``sku_assign``. A product is rejected
    with empty_prefix or sku_collision (two of its SKUs equal, or one already
    stored). Returns (results, new products, new variants, new combinations).
    """
    base = largest_id(products)
    docs = assign_ids(documents, ["source_id"], base, "new_id").checkpoint()
    combos = docs.select(
        "source_id", "new_id", "name", F.posexplode_outer("combinations").alias("pos", "c")
    ).where(F.col("c").isNotNull())
    opts = F.coalesce(F.col("c.options"), F.array())
    codes = F.transform(opts, lambda o: sku_code(F.coalesce(o["option"], F.lit(""))))
    sku = F.array_join(
        F.concat(F.array(sku_code(F.col("name"))), codes, F.array(F.col("new_id").cast("string"))), "-"
    )
    skus = combos.withColumn("sku", sku).withColumn("empty_prefix", (F.col("name") == "") & (F.size(opts) == 0))
    stored = combinations.select("sku").distinct().withColumn("_stored", F.lit(True))
    per_doc = (
        skus.join(stored, "sku", "left")
        .groupBy("source_id")
        .agg(
            F.bool_or("empty_prefix").alias("empty"),
            (F.count(F.lit(1)) != F.count_distinct("sku")).alias("dup"),
            F.bool_or(F.col("_stored").isNotNull()).alias("exists"),
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "sku"))), lambda x: x["sku"]).alias("skus"),
        )
    )
    decided = docs.join(per_doc, "source_id", "left").withColumn(
        "reason",
        F.when(F.coalesce("empty", F.lit(False)), F.lit("empty_prefix")).when(
            F.coalesce("dup", F.lit(False)) | F.coalesce("exists", F.lit(False)), F.lit("sku_collision")
        ),
    )
    ok = F.col("reason").isNull()
    results = decided.select(
        "source_id", "new_id", ok.alias("accepted"), "reason",
        F.when(ok, F.coalesce(F.size("variants"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_variants"),
        F.when(ok, F.coalesce(F.size("combinations"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_combinations"),
        F.when(ok, F.coalesce("skus", F.array().cast("array<string>"))).alias("skus"),
    )
    good = decided.where(ok)
    new_products = good.select(
        F.col("new_id").alias("id"), "name", "description", "short_description", "images", "created_at", "updated_at"
    )
    new_variants = good.select("new_id", F.posexplode("variants").alias("pos", "v")).select(
        F.col("new_id").alias("product_id"), "pos", F.col("v.label").alias("label"), F.col("v.options").alias("options")
    )
    new_combinations = skus.join(good.select("source_id"), "source_id", "left_semi").select(
        "sku", F.col("c.price").alias("price"), F.col("c.currency").alias("currency"),
        F.col("new_id").alias("product_id"), F.col("c.stock").alias("stock"), F.col("c.options").alias("options"),
    )
    return results, new_products, new_variants, new_combinations
