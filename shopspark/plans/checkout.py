"""Checkout jobs: prepare payments, settle captures, decrement stock, append orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.functions.columns import utc_day
from shopspark.operators import checkout as ops
from shopspark.operators import cartfold, ingest, inventory, payments, restocking, storereplay
from shopspark.schemas import CART_ITEMS, COMBINATIONS, STORE_ORDERS
from shopspark.sources import storage
from shopspark.sources.tables import Tables


def stock_decrement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all recorded orders to stock in order; write the new combinations snapshot."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "stock_decrement")
    decisions, new_stock = inventory.decrement_in_order(inventory.store_order_lines(t.store_orders), t.combinations)
    stored = storage.write_parquet(
        decisions.select(F.col("oid").alias("id"), "applied", "reason"), f"{run}/decisions"
    )
    storage.write_parquet(_with_stock(t.combinations, new_stock), f"{run}/combinations")
    return stored


def _with_stock(combinations: DataFrame, new_stock: DataFrame) -> DataFrame:
    return combinations.drop("stock").join(new_stock, "sku", "left").select(*COMBINATIONS.fieldNames())


def _created(t: Tables) -> DataFrame:
    return ops.orders_create(t.capture_calls, t.users, t.store_orders)


def orders_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate settled calls into orders; write the accepted ones as new rows of store_orders."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "orders_create")
    created = storage.write_parquet(_created(t), f"{run}/candidates")
    storage.write_parquet(ops.new_order_rows(created).select(*STORE_ORDERS.fieldNames()), f"{run}/new_store_orders")
    return created.select("capture_id", "order_id", "accepted", "reason", "new_id")


def tables_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted orders with assigned ids and defaults; return the stored rows."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "tables_append")
    created = storage.write_parquet(_created(t), f"{run}/candidates")
    rows = ops.new_order_rows(created).select(*STORE_ORDERS.fieldNames())
    stored = storage.write_parquet(rows, f"{run}/new_store_orders")
    storage.write_parquet(t.store_orders.unionByName(stored), f"{run}/store_orders")
    appended = stored.join(created.where("accepted").select(F.col("new_id").alias("id"), "capture_id"), "id")
    return appended.select("id", "capture_id", "order_id", "user_id", "status", "created_at", "updated_at")


def _prepared(t: Tables) -> tuple[DataFrame, DataFrame]:
    decoded = ingest.decoded_requests(t.checkout_requests)
    return ops.checkout_prepare(decoded, t.carts, t.cart_items, t.combinations)


def checkout_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare payments; write quarantine, repaired carts, documents and rejects."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "checkout_prepare")
    results, repaired = _prepared(t)
    stored = storage.write_parquet(results, f"{run}/results")
    undecodable = stored.where(F.col("reason") == "bad_json").select("request_id", "reason")
    storage.write_parquet(t.checkout_requests.dropDuplicates(["request_id"]).join(undecodable, "request_id"), f"{run}/quarantine")
    storage.write_parquet(stored.where(~F.col("accepted")), f"{run}/rejects")
    storage.write_parquet(repaired, f"{run}/cart_items")
    storage.write_text(ops.payment_documents(stored).select("document"), f"{run}/payment_documents")
    return stored.drop("ts")


def payment_requests_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one payment-creation document per accepted checkout, one JSON per line."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "payment_requests_export")
    results, _ = _prepared(t)
    docs = storage.write_parquet(ops.payment_documents(results), f"{run}/documents_table")
    storage.write_text(docs.select("document"), f"{run}/documents")
    return docs


def _settled(t: Tables) -> tuple[DataFrame, DataFrame]:
    return ops.checkout_settle(t.capture_calls, t.users, t.combinations, t.store_orders)


def checkout_settle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle capture calls: write new orders, new stock and cleared carts."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "checkout_settle")
    result, new_stock = _settled(t)
    stored = storage.write_parquet(result, f"{run}/calls")
    storage.write_parquet(_with_stock(t.combinations, new_stock), f"{run}/combinations")
    new_items, new_orders = ops.settle_side_effects(stored, t.carts, t.cart_items, t.store_orders)
    storage.write_parquet(new_items, f"{run}/cart_items")
    storage.write_parquet(new_orders.select(*STORE_ORDERS.fieldNames()), f"{run}/new_store_orders")
    return stored.select("capture_id", "outcome", "reason", "order_id", "total", "capture_ids", "stock_applied")


def store_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring carts, stock and orders up to date from all request logs together; return the final cart lines."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "store_replay")
    settled, new_stock = _settled(t)
    settled = storage.write_parquet(settled, f"{run}/calls")
    storage.write_parquet(_with_stock(t.combinations, new_stock), f"{run}/combinations")
    requests = ingest.decoded_requests(t.checkout_requests).where("d.reason IS NULL AND d.from_cart AND user_id IS NOT NULL")
    outcomes, lines = storereplay.store_replay(
        ingest.cart_commands_ingest(t.cart_commands),
        requests.select("request_id", "ts", "user_id", F.col("d.items").alias("items")),
        settled, t.carts, t.cart_items, t.combinations,
    )
    storage.write_parquet(outcomes, f"{run}/outcomes")
    stored = storage.write_parquet(lines.select(*CART_ITEMS.fieldNames()), f"{run}/cart_items")
    new_orders = ops.settled_order_rows(settled, t.store_orders)
    storage.write_parquet(new_orders.select(*STORE_ORDERS.fieldNames()), f"{run}/new_store_orders")
    owners = t.carts.select(F.col("id").alias("cart_id"), "user_id").dropDuplicates(["cart_id"])
    return stored.join(owners, "cart_id", "left").select("cart_id", "user_id", "sku", "product_id", "quantity")


def checkout_settle_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order rows that settled payments append to store_orders."""
    t = Tables(spark, tables_dir)
    settled, _ = ops.checkout_settle(t.capture_calls, t.users, t.combinations, t.store_orders, with_stock=False)
    orders = ops.settled_order_rows(settled.checkpoint(), t.store_orders)
    stored = storage.write_parquet(orders, storage.new_run_dir(spark, "checkout_settle_orders"))
    return stored.select("id", "capture_id", *[c for c in STORE_ORDERS.fieldNames() if c != "id"]).withColumn("total", F.col("total").cast("decimal(36,4)"))


def payable_checkouts(prepared: DataFrame) -> DataFrame:
    """Accepted checkouts that were not repaired: the ones a capture can pay."""
    return prepared.where(F.col("accepted") & ~F.col("updated_cart")).select("request_id", "reference_id", "ts")


def stream_checkout_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the checkout matcher: each call paired with the checkout it pays."""
    t = Tables(spark, tables_dir)
    prepared, _ = _prepared(t)
    calls = t.capture_calls.dropDuplicates(["capture_id"])
    return ops.match_checkouts(payable_checkouts(prepared), calls).drop("ts")


def checkout_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "checkout_outcomes")
    prepared = storage.write_parquet(_prepared(t)[0], f"{run}/prepared")
    calls = t.capture_calls.dropDuplicates(["capture_id"])
    matches = ops.match_checkouts(payable_checkouts(prepared), calls)
    return ops.checkout_outcomes(prepared, calls, matches)


def checkout_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, accepted checkouts, capture calls by route and settled calls per UTC day."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "checkout_funnel_daily")
    prepared = storage.write_parquet(_prepared(t)[0], f"{run}/prepared")
    outcomes, _ = ops.checkout_settle(t.capture_calls, t.users, t.combinations, t.store_orders, with_stock=False)
    settled = storage.write_parquet(outcomes, f"{run}/settled")
    reqs = prepared.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("accepted").alias("accepted")
    )
    caps = settled.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("route") == "settle").alias("settle"),
        F.count_if(F.col("route") == "retry").alias("retry"),
        F.count_if(F.col("route") == "failed").alias("failed"),
    )
    done = settled.where(F.col("outcome") == "settled").groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("settled")
    )
    cols = ["requests", "accepted", "captures", "settle", "retry", "failed", "settled"]
    return reqs.join(caps, "day", "full").join(done, "day", "full").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )


def payments_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured payments with what is wrong with them; write those that need work as a list."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "payments_reconcile")
    settled = storage.write_parquet(_settled(t)[0], f"{run}/calls")
    found = storage.write_parquet(payments.payments_reconcile(t.capture_calls, settled, t.store_orders), f"{run}/payments")
    storage.write_parquet(found.where("issue IS NOT NULL"), f"{run}/work_list")
    return found


def delivery_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where to send each settled order; write the ready ones, and set aside documents that can't be read."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "delivery_manifest")
    settled, _ = ops.checkout_settle(t.capture_calls, t.users, t.combinations, t.store_orders, with_stock=False)
    manifest, unreadable = payments.delivery_manifest(t.order_details, settled)
    stored = storage.write_parquet(manifest, f"{run}/orders")
    storage.write_parquet(stored.where("status = 'ready'").drop("status"), f"{run}/manifest")
    storage.write_parquet(unreadable, f"{run}/quarantine")
    return stored


def orders_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled orders checked against their checkout; write those to hold before shipping."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "orders_verify")
    requests = ingest.decoded_requests(t.checkout_requests).checkpoint()  # decoded once, read twice
    prepared, _ = ops.checkout_prepare(requests, t.carts, t.cart_items, t.combinations)
    settled, _ = ops.checkout_settle(t.capture_calls, t.users, t.combinations, t.store_orders, with_stock=False)
    stored = storage.write_parquet(payments.orders_verify(t.capture_calls, settled, prepared, requests, t.combinations), f"{run}/orders")
    storage.write_parquet(stored.where("issue IS NOT NULL"), f"{run}/hold_list")
    return stored


def unmet_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU, how often customers wanted more than the store had: what to restock first."""
    t = Tables(spark, tables_dir)
    outcomes, _ = cartfold.replay(ingest.cart_commands_ingest(t.cart_commands), t.carts, t.cart_items, t.combinations)
    requests = ingest.order_requests_ingest(t.checkout_requests).where("valid")
    return restocking.unmet_demand(outcomes, requests, _settled(t)[0].checkpoint(), t.combinations)
