"""Catalog jobs: nested product documents, lookups, pages, listing cards, SKUs, prices.

Children are aggregated per product *before* they are joined to products, so each
child table is shuffled once on ``product_id`` with a partial aggregate and the
join sees at most one row per product on each side. Arrays are sorted in the
aggregate (variants by id, combinations by sku) so documents are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.functions.columns import round_half_up, round_to_currency, sku_code, sku_product_id
from shopspark.operators.ranking import with_global_rank


def variants_by_product(variants: DataFrame) -> DataFrame:
    """product_id -> array of (label, options) ordered by variant id."""
    return variants.groupBy("product_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("id", "label", "options"))),
            lambda v: F.struct(v["label"].alias("label"), v["options"].alias("options")),
        ).alias("variants")
    )


def combinations_by_product(combinations: DataFrame) -> DataFrame:
    """product_id -> array of (sku, price, currency, stock, options) ordered by sku."""
    return combinations.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("sku", "price", "currency", "stock", "options"))).alias(
            "combinations"
        )
    )


def product_documents(products: DataFrame, variants: DataFrame, combinations: DataFrame) -> DataFrame:
    """Each product row with its variants and combinations nested; null when it has none."""
    prods = products.select(
        "id", "name", "description", "short_description", "images", "created_at", "updated_at"
    )
    return (
        prods.join(variants_by_product(variants).withColumnRenamed("product_id", "id"), "id", "left")
        .join(combinations_by_product(combinations).withColumnRenamed("product_id", "id"), "id", "left")
    )


def products_by_id(
    requested_ids: DataFrame, products: DataFrame, variants: DataFrame, combinations: DataFrame
) -> DataFrame:
    """Nested document per requested ``product_id``; ``found`` is false for unknown ids.

    Only the requested products are nested: the children are semi-joined to the
    requested ids before they are aggregated.
    """
    ids = requested_ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    wanted = ids.where(F.col("product_id") > 0)
    prods = products.join(wanted.withColumnRenamed("product_id", "id"), "id", "left_semi")
    docs = product_documents(
        prods,
        variants.join(wanted, "product_id", "left_semi"),
        combinations.join(wanted, "product_id", "left_semi"),
    ).select(F.col("id").alias("product_id"), F.lit(True).alias("found"), "name", "variants", "combinations")
    return ids.join(docs, "product_id", "left").select(
        "product_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        "name", "variants", "combinations",
    )


def products_by_name(products: DataFrame) -> DataFrame:
    """Per distinct non-empty name: the lowest product id holding it and how many share it."""
    return (
        products.where(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("name")
        .agg(F.min("id").alias("product_id"), F.count(F.lit(1)).alias("n_same_name"))
    )


def parse_page_argument(text: str | None, default: int) -> int:
    """A plain non-negative integer, else the default (index 0, limit 30)."""
    if text is None or not text.isascii() or not text.isdigit():
        return default
    return int(text)


def products_page(
    products: DataFrame, variants: DataFrame, combinations: DataFrame, index: str | None, limit: str | None
) -> DataFrame:
    """One keyset page: up to ``limit`` products with id above ``index``, nested.

    The page is cut (a top-k on id) before any child is aggregated, so only the
    page's products are nested.
    """
    start = parse_page_argument(index, 0)
    size = parse_page_argument(limit, 30)
    page_ids = products.select("id").where(F.col("id") > start).orderBy("id").limit(size)
    numbered = page_ids.select(
        # The window runs over the page only, already cut to ``limit`` rows.
        "id", F.row_number().over(Window.orderBy("id")).cast("int").alias("page_pos")
    )
    wanted = numbered.select(F.col("id").alias("product_id"))
    docs = product_documents(
        products.join(numbered.select("id"), "id", "left_semi"),
        variants.join(wanted, "product_id", "left_semi"),
        combinations.join(wanted, "product_id", "left_semi"),
    )
    return numbered.join(docs, "id").select("page_pos", "id", "name", "variants", "combinations")


def product_cards(products: DataFrame, combinations: DataFrame) -> DataFrame:
    """Listing card per product: short name, first/last combination, cover, link, flags."""
    ends = combinations.groupBy("product_id").agg(
        F.min(F.struct("sku", "price")).alias("first"),
        F.max(F.struct("sku", "price")).alias("last"),
    )
    display = F.when(F.octet_length("name") <= 15, F.col("name")).otherwise(
        F.concat(F.substring("name", 1, 12), F.lit("..."))
    )
    cover = F.try_element_at("images", F.lit(1))
    return products.join(ends.withColumnRenamed("product_id", "id"), "id", "left").select(
        "id",
        display.alias("display_name"),
        F.col("first.sku").alias("first_sku"),
        F.col("first.price").alias("first_price"),
        F.col("last.sku").alias("last_sku"),
        F.col("last.price").alias("last_price"),
        cover.alias("cover_image"),
        F.concat(F.lit("/"), "name", F.lit("/p/"), F.col("first.sku")).alias("link"),
        F.col("first.sku").isNull().alias("no_combination"),
        cover.isNull().alias("no_image"),
    )


def catalog_browse(products: DataFrame, combinations: DataFrame, page_size: int = 30) -> DataFrame:
    """All listing cards cut into consecutive home pages of ``page_size`` in id order."""
    ranked = with_global_rank(products.select("id"), ["id"], "rank")
    cards = product_cards(products, combinations)
    return ranked.join(cards, "id").select(
        (F.floor((F.col("rank") - 1) / page_size) + 1).cast("int").alias("page_no"),
        (((F.col("rank") - 1) % page_size) + 1).cast("int").alias("page_pos"),
        "id", "display_name", "first_sku", "first_price", "cover_image", "link",
        "no_combination", "no_image",
    )


def computed_skus(combinations: DataFrame, products: DataFrame) -> DataFrame:
    """Each combination with the SKU its product name, options and product id give."""
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("p_name"), F.lit(True).alias("_has"))
    options = F.coalesce(F.col("options"), F.array())
    codes = F.transform(options, lambda o: sku_code(F.coalesce(o["option"], F.lit(""))))
    built = F.array_join(
        F.concat(F.array(sku_code(F.col("p_name"))), codes, F.array(F.col("product_id").cast("string"))), "-"
    )
    reason = (
        F.when(F.col("product_id") <= 0, F.lit("bad_id"))
        .when(F.col("_has").isNull(), F.lit("no_product"))
        .when((F.col("p_name") == "") & (F.size(options) == 0), F.lit("empty_prefix"))
    )
    return (
        combinations.join(names, "product_id", "left")
        .withColumn("reason", reason)
        .withColumn("computed_sku", F.when(F.col("reason").isNull(), built))
    )


def sku_assign(combinations: DataFrame, products: DataFrame) -> DataFrame:
    """Recomputed SKU per combination, whether it matches the stored one, and collisions."""
    computed = computed_skus(combinations, products)
    counts = (
        computed.where(F.col("computed_sku").isNotNull())
        .groupBy("computed_sku")
        .agg(F.count(F.lit(1)).alias("collisions"))
    )
    return computed.join(counts, "computed_sku", "left").select(
        "sku", "product_id", "computed_sku",
        (F.col("computed_sku") == F.col("sku")).alias("matches"),
        "collisions", "reason",
    )


def sku_resolve(skus: DataFrame, products: DataFrame) -> DataFrame:
    """Classify distinct SKU strings as ok, malformed or unknown, with the id they name."""
    parsed = skus.select("sku").where(F.col("sku").isNotNull()).distinct().withColumn(
        "product_id", sku_product_id(F.col("sku"))
    )
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known")).distinct()
    return parsed.join(known, "product_id", "left").select(
        "sku", "product_id",
        F.when(F.col("product_id").isNull(), "malformed")
        .when(F.col("_known").isNull(), "unknown")
        .otherwise("ok")
        .alias("status"),
    )


def price_list(combinations: DataFrame) -> DataFrame:
    """Each price at its currency's scale and as two-place display text."""
    amount = round_to_currency(F.col("price"), F.col("currency")).cast("decimal(15,4)")
    return combinations.select(
        "sku", "currency", "price",
        amount.alias("amount"),
        round_half_up(F.col("price"), 2).cast("decimal(16,2)").cast("string").alias("display"),
        amount.isNull().alias("bad_currency"),
    )


def _pair_set(pairs):
    return F.array_sort(F.array_distinct(pairs))


def variant_resolve(selections: DataFrame, combinations: DataFrame) -> DataFrame:
    """Map each selection to the SKU whose option set equals it exactly (largest sku wins)."""
    pairs = F.transform(
        F.coalesce("options", F.array()),
        lambda o: F.struct(o["variant_id"].alias("variant_id"), o["id"].alias("id")),
    )
    by_set = combinations.select("product_id", "sku", _pair_set(pairs).alias("key")).groupBy(
        "product_id", "key"
    ).agg(F.max("sku").alias("sku"))
    return selections.select("request_id", "product_id", _pair_set(F.col("selected")).alias("key")).join(
        by_set, ["product_id", "key"], "left"
    ).select("request_id", "product_id", "sku")


def sku_images(products: DataFrame, combinations: DataFrame) -> DataFrame:
    """Each product image, the SKU its file name carries, and whether that SKU exists."""
    images = products.select(
        F.col("id").alias("product_id"), F.posexplode("images").alias("pos0", "image")
    )
    rest = F.substring_index(F.col("image"), "/SKU/", -1)
    stem = F.regexp_extract(rest, r"(?s)^(.*)\.[^.]*\z", 1)
    has_stem = F.col("image").contains("/SKU/") & rest.contains(".")
    sku = F.when(
        has_stem & (F.octet_length(stem) >= 2) & stem.rlike(r"[0-9]\z"), stem
    )
    combos = combinations.select("product_id", "sku", F.lit(True).alias("_m")).distinct()
    return (
        images.select("product_id", (F.col("pos0") + 1).cast("int").alias("pos"), "image", sku.alias("sku"))
        .join(combos, ["product_id", "sku"], "left")
        .select("product_id", "pos", "image", "sku", F.coalesce("_m", F.lit(False)).alias("matched"))
    )


def catalog_options_feed(combinations: DataFrame) -> DataFrame:
    """Per SKU, the JSON options document the product page reads."""
    doc = F.to_json(
        F.struct(
            F.transform(
                F.coalesce("options", F.array()),
                lambda o: F.struct(
                    F.struct(
                        o["id"].alias("id"),
                        o["variant_id"].alias("variantId"),
                        o["option"].alias("label"),
                    ).alias("option")
                ),
            ).alias("options")
        ),
        {"ignoreNullFields": "false"},
    )
    return combinations.select("sku", doc.alias("document"))
