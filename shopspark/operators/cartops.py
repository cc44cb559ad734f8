"""Batch cart changes: guarded adds, set, remove, clear and checkout repairs.

Each operator is a pure function from the snapshot and a batch of commands to
(results, new cart_items). Only adds need the ordered fold (``cartfold``); the
others are order-free once reduced per line: the latest set of a line wins, a
remove or clear deletes, and a repair's effect on a line depends only on whether
any request deletes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.operators import cartfold
from shopspark.operators.pricing import request_lines
from shopspark.operators.scans import running_aggregate, time_bucket
from shopspark.sources.tables import first_cart_per_user


def cart_add(
    commands: DataFrame, carts: DataFrame, cart_items: DataFrame, combinations: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Guarded add-to-cart commands in order. Returns (outcomes, outcomes with line detail
    inputs, new cart_items)."""
    outcomes, lines = cartfold.replay(commands, carts, cart_items, combinations, ops=("add",))
    result = outcomes.select(
        "event_id", "user_id", "sku", "accepted", "reason", "quantity_after"
    )
    return result, outcomes, lines


def cart_add_with_item(
    outcomes: DataFrame, cart_items: DataFrame, products: DataFrame, combinations: DataFrame
) -> DataFrame:
    """Accepted adds with the product, combination, line creation time and the cart's
    unit count just after each command (snapshot units plus accepted deltas so far)."""
    accepted = outcomes.where(F.col("accepted"))
    starts = cartfold.start_lines(cart_items).groupBy("cart_id").agg(
        F.sum("quantity").cast("long").alias("start_units")
    )
    running = running_aggregate(
        accepted.withColumn("_bucket", time_bucket(F.col("ts"))).withColumn("seq_ts", F.unix_micros("ts")),
        keys=["cart_id"],
        bucket="_bucket",
        order=["seq_ts", "event_id"],
        value=F.col("delta"),
        out="added",
        how="sum",
    )
    prods = products.select(F.col("id").alias("product_id"), "name", "short_description", "images")
    combos = combinations.select("sku", "price", "options")
    return (
        running.join(starts, "cart_id", "left")
        .join(prods, "product_id", "left")
        .join(combos, "sku", "left")
        .select(
            "event_id", "cart_id", "sku",
            F.col("quantity_after").alias("quantity"),
            "name", "short_description", "images", "price", "options",
            F.col("created_after").alias("line_created_at"),
            (F.coalesce("start_units", F.lit(0)) + F.col("added")).cast("long").alias("cart_count"),
        )
    )


def _cart_totals(lines: DataFrame, combinations: DataFrame) -> DataFrame:
    prices = combinations.select("sku", "price")
    return (
        lines.join(prices, "sku", "left")
        .groupBy("cart_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("cart_count"),
            F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast("decimal(36,4)").alias(
                "cart_balance"
            ),
        )
    )


def _with_carts(commands: DataFrame, carts: DataFrame, combinations: DataFrame) -> DataFrame:
    known = combinations.select("sku", F.lit(True).alias("known"))
    return (
        commands.join(first_cart_per_user(carts), "user_id", "left")
        .join(known, "sku", "left")
        .withColumn("known", F.coalesce("known", F.lit(False)))
    )


def cart_set_quantity(
    commands: DataFrame, carts: DataFrame, cart_items: DataFrame, combinations: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Unchecked set-quantity commands; the latest per line wins.

    Returns (touched lines with balances, rejects, new cart_items).
    """
    sets = _with_carts(
        commands.where(F.col("valid") & (F.col("op") == "set")).select(
            "event_id", "ts", "user_id", "sku", "product_id", F.col("quantity_value").alias("q")
        ),
        carts,
        combinations,
    )
    reason = F.when(F.col("cart_id").isNull(), F.lit("unknown_user")).when(~F.col("known"), F.lit("unknown_sku"))
    sets = sets.withColumn("reason", reason)
    rejects = sets.where(F.col("reason").isNotNull()).select("event_id", "user_id", "sku", "reason")
    latest, lines = lines_after_sets(sets.where(F.col("reason").isNull()), cart_items)
    totals = _cart_totals(lines, combinations)
    prices = combinations.select("sku", "price")
    touched = (
        latest.select("cart_id", "sku", F.col("set_q").alias("quantity"))
        .join(prices, "sku", "left")
        .join(totals, "cart_id")
        .select(
            "cart_id", "sku", "quantity",
            (F.col("price") * F.col("quantity")).cast("decimal(26,4)").alias("line_balance"),
            "cart_count", "cart_balance",
        )
    )
    return touched, rejects, lines


def lines_after_sets(sets: DataFrame, cart_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest of the accepted set commands for each line, and all cart lines after them."""
    latest = (
        sets.groupBy("cart_id", "sku")
        .agg(
            F.max_by(F.struct("q", "product_id", "ts"), F.struct("ts", "event_id")).alias("w")
        )
        .select(
            "cart_id", "sku",
            F.col("w.q").alias("set_q"), F.col("w.product_id").alias("set_pid"), F.col("w.ts").alias("set_ts"),
        )
    )
    starts = cartfold.start_lines(cart_items)
    lines = starts.join(latest, ["cart_id", "sku"], "full").select(
        "cart_id", "sku",
        F.coalesce("product_id", "set_pid").alias("product_id"),
        F.coalesce("set_q", "quantity").alias("quantity"),
        F.coalesce("created_at", "set_ts").alias("created_at"),
    )
    return latest, lines


def cart_set_checked(
    commands: DataFrame, carts: DataFrame, cart_items: DataFrame, combinations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Set-quantity commands that must be positive and within the stock.

    Whether a command is accepted doesn't depend on earlier ones, so a line's quantity after it is that of the latest
    accepted command so far. Returns (outcome per command, new cart_items).
    """
    sets = commands.where(F.col("valid") & (F.col("op") == "set")).select(
        "event_id", "ts", "user_id", "op", "sku", "product_id", F.col("quantity_value").alias("q")
    )
    checked = cartfold.pre_reject(cartfold.attach_carts(sets, carts, combinations)).withColumn(
        "reason",
        F.coalesce(
            F.col("pre_reason"),
            F.when(F.col("q") <= 0, F.lit("non_positive")).when(F.col("q") > F.col("stock"), F.lit("over_stock")),
        ),
    )
    done = F.when(F.col("reason").isNull(), F.struct("seq_ts", "event_id", "q"))
    latest = running_aggregate(
        checked.withColumn("_hour", time_bucket(F.col("ts"))), ["cart_id", "sku"], "_hour", ["seq_ts", "event_id"], done, "_last", "max"
    )
    starts = cartfold.start_lines(cart_items).select("cart_id", "sku", "quantity")
    after = F.when(F.col("pre_reason").isNull(), F.coalesce("_last.q", "quantity", F.lit(0)))
    outcomes = latest.join(starts, ["cart_id", "sku"], "left").select(
        "event_id", "user_id", "sku", F.col("reason").isNull().alias("accepted"), "reason", after.cast("int").alias("quantity_after")
    )
    return outcomes, lines_after_sets(checked.where("reason IS NULL"), cart_items)[1]


def cart_remove(
    commands: DataFrame, carts: DataFrame, cart_items: DataFrame, combinations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove-from-cart commands. Returns (per user remaining units and balance, new cart_items)."""
    removes = (
        commands.where(F.col("valid") & (F.col("op") == "remove"))
        .select("user_id", "sku")
        .join(first_cart_per_user(carts), "user_id")
    )
    gone = removes.select("cart_id", "sku").distinct()
    remaining = cart_items.join(gone, ["cart_id", "sku"], "left_anti")
    users = removes.select("user_id", "cart_id").distinct()
    totals = _cart_totals(remaining.join(users.select("cart_id"), "cart_id", "left_semi"), combinations)
    result = users.join(totals, "cart_id", "left").select(
        "user_id",
        F.coalesce("cart_count", F.lit(0)).cast("long").alias("cart_count"),
        F.coalesce("cart_balance", F.lit(0)).cast("decimal(36,4)").alias("cart_balance"),
    )
    return result, remaining


def cart_clear(commands: DataFrame, carts: DataFrame, cart_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clear commands. Returns (per user cart and lines removed, new cart_items)."""
    users = commands.where(F.col("valid") & (F.col("op") == "clear")).select("user_id").distinct()
    with_cart = users.join(first_cart_per_user(carts), "user_id", "left")
    counts = cart_items.groupBy("cart_id").agg(F.count(F.lit(1)).alias("n"))
    result = with_cart.join(counts, "cart_id", "left").select(
        "user_id", "cart_id", F.coalesce("n", F.lit(0)).cast("long").alias("lines_removed")
    )
    cleared = with_cart.where(F.col("cart_id").isNotNull()).select("cart_id")
    return result, cart_items.join(cleared, "cart_id", "left_anti")


def repair_actions(requests: DataFrame, carts: DataFrame, combinations: DataFrame) -> DataFrame:
    """Per requested line: the repair it asks for (delete, or cut to stock) on the user's cart."""
    lines = request_lines(requests.select("request_id", "items")).join(
        requests.select("request_id", "user_id"), "request_id"
    )
    stock = combinations.select("sku", "stock")
    return (
        lines.join(stock, "sku", "left")
        .join(first_cart_per_user(carts), "user_id", "left")
        .withColumn(
            "action",
            F.when(F.col("quantity") <= 0, F.lit("delete")).when(
                F.col("stock").isNotNull() & (F.col("stock") < F.col("quantity")), F.lit("cut")
            ),
        )
    )


def cart_repair(
    requests: DataFrame, carts: DataFrame, cart_items: DataFrame, combinations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Repair carts against requested checkout lines.

    ``requests``: (request_id, user_id, items) of from-cart checkouts. A line asking
    for quantity <= 0 deletes the cart line; one above a known stock cuts the cart
    line to that stock. Stock does not change here, so the final state of a cart
    line does not depend on the order of requests: deleted if any request deletes
    it, else cut to stock if any request cuts it. Returns (per-request report, new
    cart_items).
    """
    actions = repair_actions(requests, carts, combinations)
    counts = actions.groupBy("request_id").agg(
        F.count_if(F.col("action") == "cut").alias("n_stock"),
        F.count_if(F.col("action") == "delete").alias("n_qty"),
    )
    report = requests.select("request_id", "user_id").join(counts, "request_id", "left").select(
        "request_id", "user_id",
        (F.coalesce("n_stock", F.lit(0)) + F.coalesce("n_qty", F.lit(0)) > 0).alias("updated_cart"),
        F.when(
            F.coalesce("n_stock", F.lit(0)) + F.coalesce("n_qty", F.lit(0)) > 0,
            F.format_string(
                "encountered errors, error_stock: %d, error_item_quantity: %d",
                F.coalesce("n_stock", F.lit(0)),
                F.coalesce("n_qty", F.lit(0)),
            ),
        )
        .otherwise(F.lit(""))
        .alias("message"),
    )
    per_line = (
        actions.where(F.col("action").isNotNull() & F.col("cart_id").isNotNull())
        .groupBy("cart_id", "sku")
        .agg(
            F.bool_or(F.col("action") == "delete").alias("deleted"),
            F.first("stock").alias("cut_to"),
        )
    )
    repaired = (
        cart_items.join(per_line, ["cart_id", "sku"], "left")
        .where(~F.coalesce("deleted", F.lit(False)))
        .select(
            "cart_id", "sku", "product_id",
            F.coalesce("cut_to", "quantity").cast("int").alias("quantity"),
            "created_at",
        )
    )
    return report, repaired
