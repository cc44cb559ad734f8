"""What customers can't buy: SKUs that the shop never offers, and demand that stock didn't meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.columns import sku_product_id
from shopspark.operators import inventory
from shopspark.operators.scans import HOUR_MICROS, running_aggregate


def sellable_skus(combinations: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Each SKU with the first reason why it can't be bought: no_product, bad_sku, not_offered, out_of_stock, or null.

    A listing offers each product's smallest SKU. The page of a product with a name and variants also offers its largest
    SKU and all that its options select: known options, one for each variant, and the largest SKU with that choice.
    """
    pairs = F.transform(F.coalesce("options", F.array()), lambda o: F.struct(o["variant_id"].alias("variant_id"), o["id"].alias("id")))
    skus = combinations.select("sku", "product_id", "stock", F.array_sort(F.array_distinct(pairs)).alias("choice"))
    choices = skus.groupBy("product_id", "choice").agg(F.max("sku").alias("sku"))
    one_each = F.size(F.array_distinct(F.transform("choice", lambda p: p["variant_id"]))) == F.size("choice")
    options = variants.select("product_id", F.explode("options").alias("o")).select("product_id", "o.variant_id", "o.id").distinct()
    chosen = choices.select("product_id", "sku", F.explode("choice").alias("p")).select("product_id", "sku", "p.*")
    unknown = chosen.join(options, ["product_id", "variant_id", "id"], "left_anti").select("sku").distinct()
    selected = choices.where(one_each).join(unknown, "sku", "left_anti").select("sku", F.lit(True).alias("selected")).distinct()

    ends = skus.groupBy("product_id").agg(F.min("sku").alias("smallest"), F.max("sku").alias("largest"))
    names = products.groupBy(F.col("id").alias("product_id")).agg((F.coalesce(F.max("name"), F.lit("")) != "").alias("named"))
    with_page = variants.select("product_id", F.lit(True).alias("has_variants")).distinct()
    known = ends.join(names, "product_id").join(with_page, "product_id", "left")
    page = F.col("named") & F.coalesce("has_variants", F.lit(False))
    offered = (F.col("sku") == F.col("smallest")) | (page & ((F.col("sku") == F.col("largest")) | F.coalesce("selected", F.lit(False))))
    named_id = sku_product_id(F.col("sku"))
    reason = (
        F.when(F.col("smallest").isNull(), F.lit("no_product"))
        .when(named_id.isNull() | (named_id != F.col("product_id")), F.lit("bad_sku"))
        .when(~offered, F.lit("not_offered"))
        .when(F.col("stock") <= 0, F.lit("out_of_stock"))
    )
    return skus.join(known, "product_id", "left").join(selected, "sku", "left").select("sku", "product_id", reason.alias("reason"))


def unmet_demand(cart_outcomes: DataFrame, requests: DataFrame, settled: DataFrame, combinations: DataFrame) -> DataFrame:
    """How often customers wanted more of a SKU than there was: in the cart, at checkout and after paying.

    ``cart_outcomes``: replayed cart commands; ``requests``: (request_id, user_id, items) of valid checkout requests;
    ``settled``: capture calls as ``checkout.checkout_settle`` gives them. Stock before a paid order is the present stock
    less what earlier orders took. SKUs whose demand was always met have no row.
    """
    stock = combinations.select("sku", "stock")
    refused = cart_outcomes.where("NOT accepted AND reason = 'over_stock'").select("sku", F.lit("cart").alias("place"), "user_id")
    asked = requests.select("request_id", "user_id", F.explode("items").alias("i")).select("request_id", "user_id", "i.*")
    short = asked.join(stock, "sku").where("quantity > stock").select("request_id", "sku", "user_id").distinct()

    paid = settled.where("outcome = 'settled'").select(
        F.col("capture_id").alias("oid"), *inventory.order_key("ts", "capture_id"), "items", "user_id", "stock_applied"
    )
    need = inventory.item_lines(paid).where("sku IS NOT NULL").groupBy("oid", "k_ts", "k_id", "sku").agg(F.sum("quantity").alias("need"))
    lines = need.join(paid.select("oid", "user_id", "stock_applied"), "oid").withColumn("hour", F.floor(F.col("k_ts") / F.lit(HOUR_MICROS)))
    lines = running_aggregate(
        lines.checkpoint(), keys=["sku"], bucket="hour", order=["k_ts", "k_id"],
        value=F.when(F.col("stock_applied"), F.col("need")).otherwise(F.lit(0)), out="taken", inclusive=False,
    )
    left = F.col("stock") - F.coalesce("taken", F.lit(0))
    unfilled = lines.where("NOT stock_applied").join(stock, "sku").where(F.col("need") > left)

    places = refused.unionByName(short.select("sku", F.lit("checkout").alias("place"), "user_id")).unionByName(
        unfilled.select("sku", F.lit("order").alias("place"), "user_id")
    )
    return places.join(stock.select("sku"), "sku", "left_semi").groupBy("sku").agg(
        F.count_if(F.col("place") == "cart").alias("cart_refusals"),
        F.count_if(F.col("place") == "checkout").alias("short_checkouts"),
        F.count_if(F.col("place") == "order").alias("unfilled_orders"),
        F.count_distinct("user_id").alias("users"),
    )
