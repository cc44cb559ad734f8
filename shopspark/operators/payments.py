"""What follows a payment: finding money to give back, and telling the warehouse where goods go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.documents import is_object, parse_json, vtype
from shopspark.operators.ingest import capture_rows

#: Address columns and where they lie in an order document's shipping details.
SHIPPING = {
    "recipient": "name.full_name",
    "address_line_1": "address.address_line_1",
    "city": "address.admin_area_2",
    "region": "address.admin_area_1",
    "postal_code": "address.postal_code",
    "country_code": "address.country_code",
}
#: Without these a parcel can't be sent.
NEEDED = ["recipient", "address_line_1", "city", "country_code"]


def payments_reconcile(capture_calls: DataFrame, settled: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Every capture of completed payments, with ``issue``: no_order, paid_twice, no_stock or null.

    ``settled``: all calls with their outcome, as ``checkout.checkout_settle`` gives them. A checkout is paid twice if
    an earlier settled call or a stored order names it too.
    """
    paid = settled.where(F.col("outcome") == "settled")
    first = paid.groupBy("reference_id").agg(F.min(F.struct("ts", "capture_id")).alias("first"))
    stored = store_orders.select(F.explode("reference_ids").alias("reference_id"), F.lit(True).alias("stored")).distinct()
    twice = F.coalesce("stored", F.lit(False)) | (F.col("first.capture_id") != F.col("capture_id"))
    issue = (
        F.when(F.col("outcome") != "settled", F.lit("no_order"))
        .when(twice, F.lit("paid_twice"))
        .when(~F.col("stock_applied"), F.lit("no_stock"))
    )
    calls = settled.join(first, "reference_id", "left").join(stored, "reference_id", "left").select("capture_id", "user_id", issue.alias("issue"))
    captures = capture_rows(capture_calls).where("route = 'settle' AND capture_pos IS NOT NULL")
    return captures.select("capture_id", "unit_pos", "capture_pos", "capture_key", "currency_code", "gross").join(calls, "capture_id").select(
        "capture_id", "unit_pos", "capture_pos", "capture_key", "user_id", "currency_code", "gross", "issue"
    )


def delivery_manifest(order_details: DataFrame, settled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items and delivery address of every settled call, from the latest readable document of its order.

    Returns (manifest; documents that are not JSON objects).
    """
    read = order_details.dropDuplicates(["detail_id"]).withColumn("v", parse_json(F.col("document")))
    read = read.withColumn("readable", F.coalesce(is_object(F.col("v")), F.lit(False)))
    fields = []
    for name, path in SHIPPING.items():
        value = F.try_variant_get("v", f"$.purchase_units[0].shipping.{path}", "variant")
        fields.append(F.when(vtype(value) == "STRING", F.try_variant_get(value, "$", "string")).alias(name))
    latest = read.where("readable").select("order_id", F.struct("ts", "detail_id", *fields).alias("d")).groupBy("order_id").agg(F.max("d").alias("d"))
    incomplete = F.lit(False)
    for name in NEEDED:
        incomplete = incomplete | (F.trim(F.coalesce(f"d.{name}", F.lit(""))) == "")
    status = F.when(F.col("d").isNull(), F.lit("no_document")).when(incomplete, F.lit("incomplete")).otherwise(F.lit("ready"))
    manifest = settled.where(F.col("outcome") == "settled").join(latest, "order_id", "left").select(
        "capture_id", "order_id", "items", *[F.col(f"d.{name}").alias(name) for name in SHIPPING], status.alias("status")
    )
    return manifest, read.where("NOT readable").select(order_details.columns)


def orders_verify(capture_calls: DataFrame, settled: DataFrame, prepared: DataFrame, requests: DataFrame, combinations: DataFrame) -> DataFrame:
    """Settled calls compared with the checkout they pay; ``issue`` says why to hold an order before shipping.

    ``prepared``: checkouts as ``checkout.checkout_prepare`` gives them; ``requests``: their decoded bodies. Issues, the
    first that holds: no_checkout, other_user, other_items, wrong_currency, other_amount, or null.
    """
    first = prepared.where("accepted").groupBy("reference_id").agg(F.min("request_id").alias("request_id"))
    checkouts = prepared.join(first, ["reference_id", "request_id"]).select(
        "reference_id", "request_id", F.col("user_id").alias("buyer"), F.col("currency").alias("agreed"), F.col("amount").cast("decimal(36,4)").alias("due")
    ).join(requests.select("request_id", F.col("d.items").alias("wanted")), "request_id")
    calls = settled.where("outcome = 'settled'").select("capture_id", "reference_id", "user_id", "items").join(checkouts, "reference_id", "left").checkpoint()

    matched = calls.where("request_id IS NOT NULL")
    resent = matched.select("capture_id", F.explode("items").alias("i")).select("capture_id", "i.sku", F.col("i.quantity").cast("long").alias("n"))
    agreed = matched.select("capture_id", "agreed", F.explode("wanted").alias("i")).select("capture_id", "agreed", "i.sku", F.col("i.quantity").cast("long").alias("n"))
    differences = resent.unionByName(agreed.select("capture_id", "sku", (-F.col("n")).alias("n"))).groupBy("capture_id", "sku").agg(F.sum("n").alias("n"))
    other_items = differences.where("n <> 0").select("capture_id", F.lit(True).alias("other_items")).distinct()
    priced = agreed.select("capture_id", "agreed", "sku").join(combinations.select("sku", "currency"), "sku", "left")
    other_prices = priced.where("NOT currency <=> agreed").select("capture_id", F.lit(True).alias("other_prices")).distinct()
    money = capture_rows(capture_calls).where("capture_pos IS NOT NULL").join(calls.select("capture_id", "agreed"), "capture_id").groupBy("capture_id").agg(
        F.when(F.count_if(F.col("amount").isNull()) == 0, F.sum("amount")).cast("decimal(28,4)").alias("paid"),
        (F.count_if(~F.col("currency_code").eqNullSafe(F.col("agreed"))) > 0).alias("other_money"),
    )
    issue = (
        F.when(F.col("request_id").isNull(), F.lit("no_checkout"))
        .when(~F.col("user_id").eqNullSafe(F.col("buyer")), F.lit("other_user"))
        .when(F.col("other_items"), F.lit("other_items"))
        .when(F.col("other_prices") | F.col("other_money"), F.lit("wrong_currency"))
        .when(~F.col("paid").eqNullSafe(F.col("due")), F.lit("other_amount"))
    )
    return calls.join(other_items, "capture_id", "left").join(other_prices, "capture_id", "left").join(money, "capture_id", "left").select(
        "capture_id", "request_id", "due", "paid", issue.alias("issue")
    )
