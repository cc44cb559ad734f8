"""Pricing and stock checks of checkout item lists and buy-now requests.

Item lists are exploded with their position, joined once to the catalog on sku
and folded back per request with a grouped aggregate. Requests never travel as
whole arrays through a join, so a request with many lines and the flash-sale SKU
(hot on the catalog side of the join) are both handled by ordinary shuffles with
adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.columns import round_to_currency


def request_lines(requests: DataFrame, items_col: str = "items") -> DataFrame:
    """(request_id, pos, sku, quantity) for every line, pos 1-based."""
    return requests.select(
        "request_id", F.posexplode(items_col).alias("pos0", "item")
    ).select(
        "request_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("item.sku").alias("sku"),
        F.col("item.quantity").alias("quantity"),
    )


def _priced(lines: DataFrame, combinations: DataFrame) -> DataFrame:
    catalog = combinations.select("sku", "price", "stock", F.lit(True).alias("_known"))
    return lines.join(catalog, "sku", "left")


def request_totals(requests: DataFrame, combinations: DataFrame) -> DataFrame:
    """Unrounded catalog value of each request's items; one unknown SKU voids it.

    ``requests``: (request_id, items). Output: request_id, n_lines, total,
    unknown_sku, reason (unknown_sku, empty or null).
    """
    per_request = (
        _priced(request_lines(requests), combinations)
        .groupBy("request_id")
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("value"),
            F.count_if(F.col("_known").isNull()).alias("n_unknown"),
        )
    )
    n_lines = F.coalesce(F.size("items"), F.lit(0))
    unknown = F.coalesce(F.col("n_unknown") > 0, F.lit(False))
    reason = F.when(n_lines == 0, F.lit("empty")).when(unknown, F.lit("unknown_sku"))
    return requests.select("request_id", "items").join(per_request, "request_id", "left").select(
        "request_id",
        n_lines.cast("int").alias("n_lines"),
        F.when(reason.isNull(), F.col("value")).cast("decimal(36,4)").alias("total"),
        unknown.alias("unknown_sku"),
        reason.alias("reason"),
    )


def request_totals_rounded(requests: DataFrame, combinations: DataFrame) -> DataFrame:
    """Totals with every unit price first rounded to the request currency's scale.

    ``requests``: (request_id, currency, items).
    """
    lines = request_lines(requests).join(requests.select("request_id", "currency"), "request_id")
    per_request = (
        _priced(lines, combinations)
        .groupBy("request_id")
        .agg(
            F.sum(round_to_currency(F.col("price"), F.col("currency")) * F.col("quantity")).alias("value"),
            F.count_if(F.col("_known").isNull()).alias("n_unknown"),
        )
    )
    n_lines = F.coalesce(F.size("items"), F.lit(0))
    reason = F.when(n_lines == 0, F.lit("empty")).when(F.col("n_unknown") > 0, F.lit("unknown_sku"))
    return requests.select("request_id", "currency", "items").join(per_request, "request_id", "left").select(
        "request_id", "currency",
        F.when(reason.isNull(), F.col("value")).cast("decimal(36,4)").alias("total"),
        reason.alias("reason"),
    )


def stock_check_items(requests: DataFrame, combinations: DataFrame) -> DataFrame:
    """First failing line of each request: non_positive, else over_stock (known stock below it)."""
    checked = _priced(request_lines(requests), combinations).withColumn(
        "fail",
        F.when(F.col("quantity") <= 0, F.lit("non_positive")).when(
            F.col("stock").isNotNull() & (F.col("stock") < F.col("quantity")), F.lit("over_stock")
        ),
    )
    first_fail = (
        checked.where(F.col("fail").isNotNull())
        .groupBy("request_id")
        .agg(F.min(F.struct("pos", "sku", "fail")).alias("f"))
    )
    return requests.select("request_id").join(first_fail, "request_id", "left").select(
        "request_id",
        F.col("f").isNull().alias("passes"),
        F.col("f.pos").alias("failed_pos"),
        F.col("f.sku").alias("failed_sku"),
        F.col("f.fail").alias("reason"),
    )


def buy_now_quote(
    requests: DataFrame, products: DataFrame, combinations: DataFrame, cart_counts: DataFrame
) -> DataFrame:
    """Quote buying ``quantity`` of one SKU now, at currency scale, with the cart badge.

    ``requests``: (event_id, user_id, sku, product_id, quantity);
    ``cart_counts``: (user_id, cart_count) for users that have carts.
    """
    prods = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_product"))
    combos = combinations.select("product_id", "sku", "price", "currency", F.lit(True).alias("_combo"))
    unit = round_to_currency(F.col("price"), F.col("currency")).cast("decimal(15,4)")
    reason = (
        F.when(F.col("_product").isNull(), F.lit("no_product"))
        .when(F.col("_combo").isNull(), F.lit("no_combination"))
        .when(~F.col("currency").isin("USD", "COP"), F.lit("bad_currency"))
    )
    return (
        requests.join(prods, "product_id", "left")
        .join(combos, ["product_id", "sku"], "left")
        .join(cart_counts, "user_id", "left")
        .withColumn("reason", reason)
        .select(
            "event_id", "sku", "quantity",
            F.when(F.col("reason").isNull(), unit).alias("unit_amount"),
            F.when(F.col("reason").isNull(), unit * F.col("quantity")).cast("decimal(26,4)").alias("total"),
            F.coalesce("cart_count", F.lit(0)).cast("long").alias("cart_count"),
            "reason",
        )
    )
