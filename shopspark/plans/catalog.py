"""Catalog jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.operators import catalog as ops
from shopspark.operators import restocking
from shopspark.sources import storage
from shopspark.sources.tables import Tables


def product_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.product_documents(t.products, t.variants, t.combinations)


def products_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of every product id that carts refer to; unknown ids are written as rejects."""
    t = Tables(spark, tables_dir)
    result = ops.products_by_id(t.cart_items, t.products, t.variants, t.combinations)
    run = storage.new_run_dir(spark, "products_by_id")
    stored = storage.write_parquet(result, f"{run}/documents")
    storage.write_parquet(
        stored.where(~F.col("found")).select("product_id", F.lit("not_found").alias("reason")),
        f"{run}/rejects",
    )
    return stored


def products_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.products_by_name(t.products)


def products_page(spark: SparkSession, tables_dir: str, index: str = "0", limit: str = "30") -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.products_page(t.products, t.variants, t.combinations, index, limit)


def product_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.product_cards(t.products, t.combinations)


def catalog_browse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-page listings of 30 cards, written partitioned by page number."""
    t = Tables(spark, tables_dir)
    pages = ops.catalog_browse(t.products, t.combinations)
    run = storage.new_run_dir(spark, "catalog_browse")
    stored = storage.write_parquet(pages.repartition("page_no"), f"{run}/pages", partition_by=["page_no"])
    return stored.select(
        F.col("page_no").cast("int").alias("page_no"), "page_pos", "id", "display_name", "first_sku",
        "first_price", "cover_image", "link", "no_combination", "no_image",
    )


def sku_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.sku_assign(t.combinations, t.products)


def sku_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.sku_resolve(t.cart_commands, t.products)


def price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.price_list(t.combinations)


def resolve_variants(spark: SparkSession, tables_dir: str, selections: DataFrame) -> DataFrame:
    """Resolve (request_id, product_id, selected pairs) to the SKU with exactly that set."""
    t = Tables(spark, tables_dir)
    return ops.variant_resolve(selections, t.combinations)


def sku_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.sku_images(t.products, t.combinations)


def catalog_options_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-SKU options feed as JSON lines and return (sku, document)."""
    t = Tables(spark, tables_dir)
    feed = ops.catalog_options_feed(t.combinations)
    run = storage.new_run_dir(spark, "catalog_options_export")
    stored = storage.write_parquet(feed, f"{run}/feed_table")
    storage.write_text(stored.select("document"), f"{run}/feed")
    return stored


def sellable_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SKU, with the reason why customers can't buy it, if there is one."""
    t = Tables(spark, tables_dir)
    return restocking.sellable_skus(t.combinations, t.products, t.variants)
