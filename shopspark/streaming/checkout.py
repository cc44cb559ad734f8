"""Capture calls as a stream: match each call to the checkout it pays, then settle.

Every micro-batch is matched as a whole table. Calls without a checkout, or outside its 15-minute lifetime, are decided
at once. Calls inside the lifetime wait until the watermark passes them; then the earliest by (ts, capture_id) takes the
checkout, and later calls find it used. Calls of a checkout are remembered until the watermark passes the end of its
lifetime, so what is kept is bounded by the checkouts open in the last 15 minutes plus the delay. Calls that arrive later
than the delay are decided after the run, from the log.

Settlement takes the matched calls of each micro-batch, with the batch settlement rules. All that a micro-batch changes
(remembered calls, stock, orders, carts) is written as versions keyed by batch id, and each batch starts from the latest
version before it: a retried batch rewrites its own version, so nothing is settled twice across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopspark import schemas
from shopspark.operators import checkout as ops
from shopspark.streaming.common import DEFAULT_DELAY, latest_version, log_stream, read_batches, run_available, write_batch

MATCHED = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("reference_id", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
# Decisions carry the call itself, so settlement needs no second read of the log.
CALL_FIELDS = ["ts", "user_id", "order_id", "body", "response"]
DECIDED = T.StructType(
    list(MATCHED.fields) + [f for f in schemas.CAPTURE_CALLS.fields if f.name in CALL_FIELDS]
)


def call_stream(spark: SparkSession, source_dir: str, delay: str, *more: str) -> DataFrame:
    """Stream of the distinct capture calls: id, reference, time and the columns ``more``."""
    calls = log_stream(spark, source_dir, "capture_calls").select("capture_id", "reference_id", "ts", *more)
    return calls.withWatermark("ts", delay).dropDuplicates(["capture_id", "ts"])


def _passed(spark: SparkSession, arrived: DataFrame, batch_id: int, state_dir: str, delay: str) -> int | None:
    """The watermark of a micro-batch in microseconds: the largest ts of all earlier ones, less the delay."""
    path = f"{state_dir}/newest"
    before = latest_version(spark, path, batch_id)
    newest = arrived.select("ts")
    passed = None
    if before is not None:
        earlier = spark.read.schema("ts timestamp").parquet(f"{path}/batch_id={before}")
        newest = newest.union(earlier)
        # Spark's watermark has whole milliseconds; it drops later arrivals up to and including it.
        passed = earlier.select(F.unix_micros(F.date_trunc("millisecond", "ts") - F.expr(f"INTERVAL {delay}")).alias("t")).first().t
    write_batch(newest.agg(F.max("ts").alias("ts")).coalesce(1), path, batch_id)
    return passed


def decide_calls(
    spark: SparkSession, batch: DataFrame, batch_id: int, checkouts: DataFrame, state_dir: str, delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Take in one micro-batch of distinct calls; returns the calls decided now, with ``request_id`` and ``status``.

    ``checkouts``: (request_id, reference_id, ts) of payable checkouts.
    """
    write_batch(batch, f"{state_dir}/arrived", batch_id)
    arrived = spark.read.schema(batch.schema).parquet(f"{state_dir}/arrived/batch_id={batch_id}")
    passed = _passed(spark, arrived, batch_id, state_dir, delay)

    named = checkouts.where("reference_id <> ''").select("request_id", "reference_id", F.col("ts").alias("opens"))
    closes = F.col("opens") + F.expr(f"INTERVAL {ops.CHECKOUT_LIFETIME_SECONDS} SECONDS")
    in_time = F.coalesce(F.col("ts").between(F.col("opens"), closes), F.lit(False))
    calls = arrived.join(named, "reference_id", "left").withColumn("in_time", in_time).select(
        *batch.columns,
        F.when(F.col("in_time"), F.col("request_id")).alias("request_id"),
        F.when(F.col("in_time"), closes).alias("closes"),
        F.when(F.col("request_id").isNull(), "unknown").when(~F.col("in_time"), "expired").alias("status"),
        (~F.col("in_time")).alias("new"), F.col("in_time").alias("open"),
    )
    before = latest_version(spark, f"{state_dir}/calls", batch_id)
    if before is not None:
        remembered = spark.read.schema(calls.schema).parquet(f"{state_dir}/calls/batch_id={before}").where("open")
        calls = calls.unionByName(remembered.withColumn("new", F.lit(False)))

    # A call that was decided before stays first, whatever comes later.
    first = calls.where("open").groupBy("request_id").agg(F.min(F.struct(F.col("status").isNull(), "ts", "capture_id")).alias("first"))
    due = F.col("status").isNull() & (F.lit(False) if passed is None else F.unix_micros("ts") <= passed)
    verdict = F.when(F.col("capture_id") == F.col("first.capture_id"), "matched").otherwise("used")
    judged = calls.join(first, "request_id", "left").withColumn("due", due).select(
        *batch.columns, "request_id", "closes",
        F.when(F.col("due"), verdict).otherwise(F.col("status")).alias("status"),
        (F.col("new") | F.col("due")).alias("new"),
        (F.col("open") & (F.lit(True) if passed is None else F.unix_micros("closes") > passed)).alias("open"),
    )
    write_batch(judged, f"{state_dir}/calls", batch_id)
    decided = spark.read.schema(calls.schema).parquet(f"{state_dir}/calls/batch_id={batch_id}").where("new")
    return decided.withColumn("request_id", F.when(F.col("status") == "matched", F.col("request_id")))


def start_checkout_match(spark, source_dir, checkouts, out_dir, checkpoint, delay=DEFAULT_DELAY):
    def sink(batch: DataFrame, batch_id: int) -> None:
        decided = decide_calls(spark, batch, batch_id, checkouts, f"{out_dir}/_state", delay)
        write_batch(decided.select(*MATCHED.fieldNames()), out_dir, batch_id)

    return (
        call_stream(spark, source_dir, delay)
        .writeStream.queryName("checkout_match")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def run_checkout_match(spark, source_dir, checkouts, out_dir, checkpoint, delay=DEFAULT_DELAY):
    """Match everything that has arrived, then decide the calls that came too late for the stream."""
    query = start_checkout_match(spark, source_dir, checkouts, out_dir, checkpoint, delay)
    run_available(query)
    late = late_calls(spark, source_dir, checkouts, matched_calls(spark, out_dir), query)
    if late is not None:
        write_batch(late.select(*MATCHED.fieldNames()), f"{out_dir}/late", query.lastProgress["batchId"])


def matched_calls(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, MATCHED).union(read_batches(spark, f"{out_dir}/late", MATCHED)).drop("batch_id")


def late_calls(
    spark: SparkSession, source_dir: str, checkouts: DataFrame, decided: DataFrame, query: StreamingQuery
) -> DataFrame | None:
    """Decisions, with the calls, for those that reached a finished run behind its watermark; None if it read nothing.

    They are the calls of the log that have no decision although every checkout they could pay has closed, so no
    waiting call competes with them. A checkout that another call has paid meanwhile stays used.
    """
    watermark = ((query.lastProgress or {}).get("eventTime") or {}).get("watermark")
    if not watermark:
        return None
    closed = F.lit(watermark).cast("timestamp") - F.expr(f"INTERVAL {ops.CHECKOUT_LIFETIME_SECONDS + 1} SECONDS")
    log = spark.read.schema(schemas.CAPTURE_CALLS).parquet(source_dir).where(F.col("ts") < closed)
    missed = log.join(decided.select("capture_id"), "capture_id", "left_anti").dropDuplicates(["capture_id"]).checkpoint()
    paid = decided.where("status = 'matched'").select("request_id", F.lit(True).alias("paid"))
    found = ops.match_checkouts(checkouts, missed).join(paid, "request_id", "left").select(
        "capture_id", F.when(F.col("paid").isNull(), F.col("request_id")).alias("request_id"),
        F.when(F.col("paid"), "used").otherwise(F.col("status")).alias("status"),
    )
    return missed.join(found, "capture_id").select(*DECIDED.fieldNames())


# --- Settlement ---------------------------------------------------------------------


def settle_batch(
    spark: SparkSession,
    calls: DataFrame,
    batch_id: int,
    state_dir: str,
    users: DataFrame,
    carts: DataFrame,
    cart_items: DataFrame,
    combinations: DataFrame,
    store_orders: DataFrame,
) -> None:
    """Settle one micro-batch of matched calls on top of the latest earlier version."""
    prev = latest_version(spark, f"{state_dir}/combinations", batch_id)
    if prev is None:
        stock, items, orders = combinations, cart_items, store_orders
    else:
        stock = spark.read.schema(schemas.COMBINATIONS).parquet(f"{state_dir}/combinations/batch_id={prev}")
        items = spark.read.schema(schemas.CART_ITEMS).parquet(f"{state_dir}/cart_items/batch_id={prev}")
        orders = spark.read.schema(schemas.STORE_ORDERS).parquet(f"{state_dir}/store_orders/batch_id={prev}")
    result, new_stock = ops.checkout_settle(calls, users, stock, orders)
    settled = result.checkpoint()
    new_items, new_orders = ops.settle_side_effects(settled, carts, items, orders)
    full_stock = stock.drop("stock").join(new_stock, "sku", "left").select(*schemas.COMBINATIONS.fieldNames())
    write_batch(settled, f"{state_dir}/calls", batch_id)
    write_batch(full_stock, f"{state_dir}/combinations", batch_id)
    write_batch(new_items, f"{state_dir}/cart_items", batch_id)
    write_batch(orders.unionByName(new_orders.select(*schemas.STORE_ORDERS.fieldNames())), f"{state_dir}/store_orders", batch_id)


def settle_decided(spark: SparkSession, decided: DataFrame, version: int, state_dir: str, *tables: DataFrame) -> None:
    """Settle the matched calls among those decided, then record the decisions."""
    calls = decided.where(F.col("status") == "matched").select(*schemas.CAPTURE_CALLS.fieldNames())
    if not calls.isEmpty():  # with nothing paid the latest version stays current
        settle_batch(spark, calls, version, state_dir, *tables)
    write_batch(decided.select(*MATCHED.fieldNames()), f"{state_dir}/decided", version)


def start_settlement(
    spark: SparkSession,
    source_dir: str,
    checkouts: DataFrame,
    users: DataFrame,
    carts: DataFrame,
    cart_items: DataFrame,
    combinations: DataFrame,
    store_orders: DataFrame,
    state_dir: str,
    checkpoint: str,
    delay: str = DEFAULT_DELAY,
):
    """Start settling matched capture calls as they stream in."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        decided = decide_calls(spark, batch, batch_id, checkouts, f"{state_dir}/matching", delay)
        # Even versions belong to micro-batches, the odd one after each to calls that came too late for it.
        settle_decided(spark, decided, 2 * batch_id, state_dir, users, carts, cart_items, combinations, store_orders)

    return (
        call_stream(spark, source_dir, delay, *CALL_FIELDS[1:])
        .writeStream.queryName("settlement")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def run_settlement(
    spark: SparkSession, source_dir: str, checkouts: DataFrame, users: DataFrame, carts: DataFrame, cart_items: DataFrame,
    combinations: DataFrame, store_orders: DataFrame, state_dir: str, checkpoint: str, delay: str = DEFAULT_DELAY,
) -> None:
    """Settle everything that has arrived, calls that came too late for the stream last."""
    tables = (users, carts, cart_items, combinations, store_orders)
    query = start_settlement(spark, source_dir, checkouts, *tables, state_dir, checkpoint, delay)
    run_available(query)
    decided = read_batches(spark, f"{state_dir}/decided", MATCHED).drop("batch_id")
    late = late_calls(spark, source_dir, checkouts, decided, query)
    if late is not None:
        settle_decided(spark, late.checkpoint(), 2 * query.lastProgress["batchId"] + 1, state_dir, *tables)


def current_stock(spark: SparkSession, state_dir: str, combinations: DataFrame) -> DataFrame:
    """Stock per sku after every settled batch (the snapshot itself when none settled)."""
    latest = latest_version(spark, f"{state_dir}/combinations", 2**62)
    if latest is None:
        return combinations.select("sku", "stock")
    return spark.read.schema(schemas.COMBINATIONS).parquet(f"{state_dir}/combinations/batch_id={latest}").select(
        "sku", "stock"
    )
