"""Live cart state from the command stream.

Every micro-batch brings the cart lines up to date with the batch rules of ``cart_replay``, for all carts together.
Commands wait until the watermark, the largest ts seen minus the delay, has passed them, and are then applied in
(ts, event_id) order. A command that arrives already behind the watermark is dropped and counted. Each user whose
commands were applied is emitted with the unit count and exact balance of their carts.

The cart lines, the waiting commands and the largest ts are kept as one version per micro-batch, made from the
version before. A micro-batch retried after a failure replaces its own version, so no command is applied twice.
Waiting commands span about one ``delay``, however long the log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopspark.operators import cartfold
from shopspark.operators.ingest import validate_commands
from shopspark.schemas import CART_ITEMS
from shopspark.sources.tables import first_cart_per_user
from shopspark.streaming.commands import deduplicated_commands
from shopspark.streaming.common import DEFAULT_DELAY, latest_version, log_stream, read_batches, run_and_record_late, write_batch

EMITTED = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("cart_count", T.LongType()),
        T.StructField("balance", T.DecimalType(36, 4)),
    ]
)
WAITING = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity_value", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
    ]
)
SEEN = T.StructType([T.StructField("ts", T.TimestampType())])


def cart_totals(users: DataFrame, carts: DataFrame, lines: DataFrame, combinations: DataFrame) -> DataFrame:
    """Units and value of all carts of each of ``users`` who has a cart; a line with an unknown SKU has no value."""
    owned = carts.select(F.col("id").alias("cart_id"), "user_id").distinct().join(users, "user_id", "left_semi")
    priced = lines.select("cart_id", "sku", "quantity").join(combinations.select("sku", "price"), "sku", "left")
    return owned.join(priced, "cart_id", "left").groupBy("user_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("cart_count"),
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast("decimal(36,4)").alias("balance"),
    )


def update_carts(
    spark: SparkSession, batch: DataFrame, batch_id: int, carts: DataFrame, cart_items: DataFrame, combinations: DataFrame,
    out_dir: str, delay: str = DEFAULT_DELAY,
) -> None:
    """Take in one micro-batch of raw commands, apply those the watermark has passed, and emit the changed carts' totals."""
    state = f"{out_dir}/_state"

    def version(name: str, schema: T.StructType, before: int) -> DataFrame | None:
        n = latest_version(spark, f"{state}/{name}", before)
        return None if n is None else spark.read.schema(schema).parquet(f"{state}/{name}/batch_id={n}")

    write_batch(validate_commands(batch).select(*WAITING.fieldNames()), f"{state}/arrived", batch_id)
    arrived = version("arrived", WAITING, batch_id + 1)
    waiting, seen = version("waiting", WAITING, batch_id), version("seen", SEEN, batch_id)
    newest = arrived.select("ts") if seen is None else arrived.select("ts").union(seen)
    write_batch(newest.agg(F.max("ts").alias("ts")).coalesce(1), f"{state}/seen", batch_id)
    # Spark's watermark has whole milliseconds; it drops later arrivals up to and including it.
    watermark = F.date_trunc("millisecond", F.col("ts")) - F.expr(f"INTERVAL {delay}")
    passed = version("seen", SEEN, batch_id + 1).select(F.unix_micros(watermark).alias("t")).first().t

    commands = (arrived if waiting is None else arrived.union(waiting)).where("valid")
    is_due = F.lit(False) if passed is None else F.unix_micros("ts") <= passed
    write_batch(commands.where(~is_due), f"{state}/waiting", batch_id)
    due = commands.where(is_due)
    if due.isEmpty():  # the latest lines stay current
        return
    lines = version("lines", CART_ITEMS, batch_id)
    _, lines = cartfold.replay(due, carts, cart_items if lines is None else lines, combinations)
    write_batch(lines.select(*CART_ITEMS.fieldNames()), f"{state}/lines", batch_id)
    users = due.select("user_id").distinct().join(first_cart_per_user(carts), "user_id", "left_semi")
    write_batch(cart_totals(users, carts, version("lines", CART_ITEMS, batch_id + 1), combinations), out_dir, batch_id)


def start_cart_state(
    spark: SparkSession,
    source_dir: str,
    carts: DataFrame,
    cart_items: DataFrame,
    combinations: DataFrame,
    out_dir: str,
    checkpoint: str,
    delay: str = DEFAULT_DELAY,
):
    """Start the live cart stream; emissions are written per micro-batch to ``out_dir``."""
    return (
        deduplicated_commands(log_stream(spark, source_dir, "cart_commands"), delay)
        .writeStream.queryName("cart_state")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .foreachBatch(lambda batch, batch_id: update_carts(spark, batch, batch_id, carts, cart_items, combinations, out_dir, delay))
        .trigger(availableNow=True)
        .start()
    )


def run_cart_state(spark: SparkSession, source_dir: str, carts, cart_items, combinations, out_dir, checkpoint, delay=DEFAULT_DELAY):
    """Run over everything that has arrived; returns (and records) the commands dropped behind the watermark."""
    query = start_cart_state(spark, source_dir, carts, cart_items, combinations, out_dir, checkpoint, delay)
    return run_and_record_late(spark, query, f"{out_dir}/_dropped")


def latest_cart_state(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(latest unit count and balance per user, total commands dropped behind the watermark)."""
    carts = (
        read_batches(spark, out_dir, EMITTED)
        .groupBy("user_id")
        .agg(F.max_by(F.struct("cart_count", "balance"), "batch_id").alias("s"))
        .select("user_id", "s.cart_count", "s.balance")
    )
    late = spark.read.schema("run_id string, dropped long").parquet(f"{out_dir}/_dropped")
    return carts, late.agg(F.coalesce(F.sum("dropped"), F.lit(0)).alias("dropped"))
