"""Checkout: prepare payment documents from requests, settle capture calls into orders.

Both sides are whole-table jobs. Requests are decoded once, repaired or checked
against stock, totalled and turned into provider documents; capture calls are
routed, totalled from their net amounts, matched to the checkout they pay,
de-duplicated on the provider order id and turned into orders, with the stock
decrement applied in call order, all or nothing per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.operators import cartops, inventory, pricing
from shopspark.operators.ingest import routed_calls, settle_calls, settlement_details
from shopspark.operators.ranking import with_global_rank
from shopspark.sources.tables import first_cart_per_user

CHECKOUT_LIFETIME_SECONDS = 15 * 60

# Fixed experience settings sent with every payment-creation document.
EXPERIENCE_CONTEXT = {
    "payment_method_preference": "IMMEDIATE_PAYMENT_REQUIRED",
    "payment_method_selected": "PAYPAL",
    "brand_name": "EXAMPLE INC",
    "locale": "en-US",
    "landing_page": "LOGIN",
    "shipping_preference": "GET_FROM_FILE",
    "user_action": "PAY_NOW",
    "return_url": "",
    "cancel_url": "",
}


def amount_text(total, currency):
    """A total rounded half away from zero to the currency's scale, as text with
    exactly that many places (2 for USD, 3 for COP)."""
    return (
        F.when(currency == "USD", F.round(total, 2).cast("decimal(38,2)").cast("string"))
        .when(currency == "COP", F.round(total, 3).cast("decimal(38,3)").cast("string"))
    )


def checkout_prepare(
    decoded: DataFrame, carts: DataFrame, cart_items: DataFrame, combinations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Decode, repair or check, total and accept or reject every checkout request.

    ``decoded``: one row per request_id with columns request_id, ts, user_id,
    reference_id and the decoded body struct ``d``. Returns (results, repaired
    cart_items).
    """
    base = decoded.select(
        "request_id", "ts", "user_id", "reference_id",
        F.col("d.reason").alias("body_reason"),
        F.col("d.currency").alias("currency"),
        F.col("d.from_cart").alias("from_cart"),
        F.col("d.items").alias("items"),
    ).withColumn(
        "early_reason",
        F.coalesce(F.col("body_reason"), F.when(F.col("user_id").isNull(), F.lit("no_user"))),
    ).checkpoint()  # decoded once, read several times
    live = base.where(F.col("early_reason").isNull())
    from_cart = live.where(F.col("from_cart"))
    report, repaired = cartops.cart_repair(
        from_cart.select("request_id", "user_id", "items"), carts, cart_items, combinations
    )
    checks = pricing.stock_check_items(live.where(~F.col("from_cart")).select("request_id", "items"), combinations)
    totals = pricing.request_totals(live.select("request_id", "items"), combinations)
    results = (
        base.join(report.select("request_id", "updated_cart"), "request_id", "left")
        .join(checks.select("request_id", "passes"), "request_id", "left")
        .join(totals.select("request_id", F.col("total").alias("t")), "request_id", "left")
        .withColumn(
            "reason",
            F.coalesce(
                F.col("early_reason"),
                F.when(~F.coalesce("passes", F.lit(True)), F.lit("stock")),
                F.when(F.col("t").isNull(), F.lit("no_total")),
            ),
        )
        .select(
            "request_id", "user_id", "reference_id",
            F.when(~F.coalesce(F.col("body_reason").isin("bad_json", "bad_currency"), F.lit(False)), F.col("currency")).alias("currency"),
            F.when(~F.coalesce(F.col("body_reason").isin("bad_json", "bad_currency"), F.lit(False)), F.col("from_cart")).alias("from_cart"),
            F.coalesce("updated_cart", F.lit(False)).alias("updated_cart"),
            F.when(F.col("reason").isNull(), F.col("t")).cast("decimal(36,4)").alias("total"),
            F.when(F.col("reason").isNull(), amount_text(F.col("t"), F.col("currency"))).alias("amount"),
            F.col("reason").isNull().alias("accepted"),
            "reason",
            "ts",
        )
    )
    return results, repaired


def payment_documents(prepared: DataFrame) -> DataFrame:
    """One payment-creation JSON document per accepted checkout."""
    experience = F.struct(*[F.lit(v).alias(k) for k, v in EXPERIENCE_CONTEXT.items()])
    doc = F.to_json(
        F.struct(
            F.array(
                F.struct(
                    F.struct(F.col("currency").alias("currency_code"), F.col("amount").alias("value")).alias("amount"),
                    F.col("reference_id").alias("reference_id"),
                )
            ).alias("purchase_units"),
            F.lit("CAPTURE").alias("intent"),
            F.struct(F.struct(experience.alias("experience_context")).alias("paypal")).alias("payment_source"),
        ),
        {"ignoreNullFields": "false"},
    )
    return prepared.where(F.col("accepted")).select("request_id", doc.alias("document"))


def capture_candidates(capture_calls: DataFrame) -> DataFrame:
    """Settle-routed calls with body, totals, capture ids and payer fields."""
    calls = settle_calls(capture_calls)
    r = F.col("reply")
    return calls.select(
        "capture_id", "ts", "user_id", "order_id", "reference_id",
        F.col("d.reason").alias("body_reason"),
        F.col("d.currency").alias("currency"),
        F.col("d.from_cart").alias("from_cart"),
        F.col("d.raw_items").alias("items"),
        F.try_variant_get(r, "$.payer.payer_id", "string").alias("payer_id"),
        F.try_variant_get(r, "$.payer.name.given_name", "string").alias("payer_name"),
        F.try_variant_get(r, "$.payer.email_address", "string").alias("payer_email"),
        "net_total", "total_reason", "capture_ids", "n_captures",
    )


def _first_per_order_id(valid: DataFrame, recorded: DataFrame) -> DataFrame:
    """capture_ids that are the earliest valid call of an order id not already recorded."""
    first = valid.groupBy("order_id").agg(F.min(F.struct("ts", "capture_id")).alias("f")).select(
        "order_id", F.col("f.capture_id").alias("capture_id")
    )
    return first.join(recorded.select("order_id").distinct(), "order_id", "left_anti").select("capture_id", F.lit(True).alias("_first"))


def orders_create(capture_calls: DataFrame, users: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Validate settled capture calls into new orders.

    Reasons, first failing: bad_currency, no_items, no_payer, unknown_user,
    bad_total, duplicate (an earlier accepted call or a recorded paypal order has
    the same order id). Accepted calls get fresh ids above every existing id, in
    (ts, capture_id) order.
    """
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user")).distinct()
    cands = capture_candidates(capture_calls).join(known, "user_id", "left")
    reason = (
        F.when(F.col("body_reason").isNotNull(), F.lit("bad_currency"))
        .when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit("no_items"))
        .when(F.coalesce(F.col("payer_id"), F.lit("")) == "", F.lit("no_payer"))
        .when(F.col("_user").isNull(), F.lit("unknown_user"))
        .when(F.coalesce(F.col("net_total"), F.lit(0)) <= 0, F.lit("bad_total"))
    )
    checked = cands.withColumn("reason", reason).checkpoint()  # decoded once, read several times
    valid = checked.where(F.col("reason").isNull())
    firsts = _first_per_order_id(valid, store_orders.where(F.col("payment_provider") == "paypal"))
    decided = checked.join(firsts, "capture_id", "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("_first").isNull(), F.lit("duplicate")))
    )
    accepted = decided.where(F.col("reason").isNull())
    ranked = with_global_rank(accepted.select("capture_id", "ts"), ["ts", "capture_id"], "rk").select(
        "capture_id", (F.lit(largest_id(store_orders)) + F.col("rk")).alias("new_id")
    )
    return decided.join(ranked, "capture_id", "left").select(
        "capture_id", "order_id", F.col("reason").isNull().alias("accepted"), "reason", "new_id",
        "ts", "user_id", "reference_id", "currency", "items", "payer_name", "payer_email", "payer_id",
        "net_total", "capture_ids",
    )


def largest_id(table: DataFrame) -> int:
    """The largest id of a table (0 when empty): one scalar brought to the driver."""
    return table.agg(F.max("id")).first()[0] or 0


def new_order_rows(created: DataFrame, *more: str) -> DataFrame:
    """store_orders rows for accepted calls: PENDING, provider paypal, times = call ts."""
    return created.where(F.col("accepted")).select(
        F.col("new_id").alias("id"), "order_id", "capture_ids",
        F.array(F.col("reference_id")).alias("reference_ids"), "user_id",
        F.col("items").alias("cart_items"), "payer_name", "payer_email", "payer_id", "currency",
        F.col("net_total").cast("decimal(15,4)").alias("total"),
        F.lit("PENDING").alias("status"), F.lit("paypal").alias("payment_provider"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"), *more,
    )


# Reasons a capture call does not settle, in the order they are checked.
SETTLE_CHECKS = (
    "bad_response", "not_completed", "no_reference", "unknown_user", "bad_currency",
    "no_captures", "bad_amount", "no_order_id", "duplicate",
)


def checkout_settle(
    capture_calls: DataFrame,
    users: DataFrame,
    combinations: DataFrame,
    store_orders: DataFrame,
    with_stock: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Settle capture calls in (ts, capture_id) order.

    Returns (one row per distinct call: capture_id, outcome, reason, order_id,
    total, capture_ids, stock_applied, plus the fields a new order needs and the
    call's route; new stock per sku).
    """
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user")).distinct()
    r = F.col("reply")
    calls = settlement_details(routed_calls(capture_calls)).select(
        "capture_id", "ts", "user_id", "order_id", "reference_id", "route", "first_issue",
        r.isNotNull().alias("parsed"),
        F.col("d.reason").alias("body_reason"), "currency",
        F.col("d.from_cart").alias("from_cart"), F.col("d.raw_items").alias("items"),
        "net_total", "total_reason", "capture_ids",
        F.try_variant_get(r, "$.payer.payer_id", "string").alias("payer_id"),
        F.try_variant_get(r, "$.payer.name.given_name", "string").alias("payer_name"),
        F.try_variant_get(r, "$.payer.email_address", "string").alias("payer_email"),
    )
    reason = (
        F.when(~F.col("parsed"), F.lit("bad_response"))
        .when(F.col("route") != "settle", F.lit("not_completed"))
        .when(F.coalesce(F.col("reference_id"), F.lit("")) == "", F.lit("no_reference"))
        .when(F.col("_user").isNull(), F.lit("unknown_user"))
        .when(F.col("body_reason").isNotNull(), F.lit("bad_currency"))
        .when(F.col("total_reason") == "no_captures", F.lit("no_captures"))
        .when(F.col("total_reason") == "bad_amount", F.lit("bad_amount"))
        .when(F.coalesce(F.col("order_id"), F.lit("")) == "", F.lit("no_order_id"))
    )
    checked = calls.join(known, "user_id", "left").withColumn("reason", reason).checkpoint()  # decoded once, read several times
    firsts = _first_per_order_id(checked.where(F.col("reason").isNull()), store_orders)
    decided = checked.join(firsts, "capture_id", "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("_first").isNull(), F.lit("duplicate")))
    ).withColumn(
        "outcome",
        F.when(F.col("reason").isNull(), F.lit("settled"))
        .when(F.col("first_issue") == "INSTRUMENT_DECLINED", F.lit("retry"))
        .otherwise(F.lit("failed")),
    )
    settled = decided.where(F.col("outcome") == "settled")
    if with_stock:
        lines = inventory.item_lines(
            settled.select(F.col("capture_id").alias("oid"), *inventory.order_key("ts", "capture_id"), "items")
        )
        decisions, new_stock = inventory.decrement_in_order(lines, combinations)
    else:
        # Outcomes do not depend on stock; callers that only count them skip the decrement.
        decisions = settled.select(F.col("capture_id").alias("oid"), F.lit(None).cast("boolean").alias("applied"))
        new_stock = combinations.select("sku", "stock")
    result = decided.join(
        decisions.select(F.col("oid").alias("capture_id"), F.col("applied").alias("stock_applied")),
        "capture_id", "left",
    ).select(
        "capture_id", "outcome", "reason", "order_id",
        F.when(F.col("outcome") == "settled", F.col("net_total")).cast("decimal(36,4)").alias("total"),
        F.when(F.col("outcome") == "settled", F.col("capture_ids")).alias("capture_ids"),
        "stock_applied",
        "ts", "user_id", "reference_id", "currency", "from_cart", "items",
        "payer_name", "payer_email", "payer_id", "net_total", "route",
    )
    return result, new_stock


def settle_side_effects(
    settled: DataFrame, carts: DataFrame, cart_items: DataFrame, store_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """New cart_items (carts of fromCart settlements cleared) and new store_orders rows."""
    clear_users = settled.where((F.col("outcome") == "settled") & F.col("from_cart")).select("user_id").distinct()
    cleared = clear_users.join(first_cart_per_user(carts), "user_id").select("cart_id")
    new_items = cart_items.join(cleared, "cart_id", "left_anti")
    return new_items, settled_order_rows(settled, store_orders)


def settled_order_rows(settled: DataFrame, store_orders: DataFrame) -> DataFrame:
    """New store_orders rows (and their capture_id) for settled calls, with ids above all others in (ts, capture_id) order."""
    accepted = settled.where(F.col("outcome") == "settled").withColumns(
        {"accepted": F.lit(True), **{c: F.coalesce(c, F.lit("")) for c in ("payer_name", "payer_email", "payer_id")}}
    )
    ranked = with_global_rank(accepted.select("capture_id", "ts"), ["ts", "capture_id"], "rk").select(
        "capture_id", (F.lit(largest_id(store_orders)) + F.col("rk")).alias("new_id")
    )
    return new_order_rows(accepted.join(ranked, "capture_id"), "capture_id")


def match_checkouts(checkouts: DataFrame, calls: DataFrame) -> DataFrame:
    """Pair each capture call with the checkout it pays.

    ``checkouts``: (request_id, reference_id, ts) of checkouts that can be paid;
    ``calls``: one row per capture_id with (capture_id, ts, reference_id). A call
    inside [checkout ts, ts + 15 min] takes the checkout if no earlier call did
    (matched), else it finds it used; a call outside the window finds it expired;
    without a checkout (or reference) the call is unknown.
    """
    ck = checkouts.select("request_id", "reference_id", F.col("ts").alias("ck_ts"))
    joined = calls.select("capture_id", "ts", "reference_id").join(ck, "reference_id", "left")
    in_window = (
        F.col("ck_ts").isNotNull()
        & (F.col("ts") >= F.col("ck_ts"))
        & (F.col("ts") <= F.col("ck_ts") + F.expr(f"INTERVAL {CHECKOUT_LIFETIME_SECONDS} SECONDS"))
    )
    joined = joined.withColumn("in_window", in_window)
    first = (
        joined.where("in_window")
        .groupBy("request_id")
        .agg(F.min(F.struct("ts", "capture_id")).alias("f"))
        .select("request_id", F.col("f.capture_id").alias("first_call"))
    )
    return joined.join(first, "request_id", "left").select(
        "capture_id", "reference_id",
        F.when(F.col("capture_id") == F.col("first_call"), F.col("request_id")).alias("request_id"),
        F.when(F.coalesce(F.col("reference_id"), F.lit("")) == "", F.lit("unknown"))
        .when(F.col("ck_ts").isNull(), F.lit("unknown"))
        .when(~F.col("in_window"), F.lit("expired"))
        .when(F.col("capture_id") == F.col("first_call"), F.lit("matched"))
        .otherwise(F.lit("used"))
        .alias("status"),
        "ts",
    )


def checkout_outcomes(prepared: DataFrame, calls: DataFrame, matches: DataFrame) -> DataFrame:
    """paid / late / abandoned per accepted checkout, with the paying call and delay."""
    accepted = prepared.where("accepted").select("request_id", "user_id", "reference_id", F.col("ts").alias("ck_ts"))
    paid = matches.where(F.col("status") == "matched").select(
        "request_id", F.col("capture_id").alias("paid_by"), F.col("ts").alias("paid_ts")
    )
    named = calls.where(F.col("reference_id").isNotNull() & (F.col("reference_id") != "")).select(
        "reference_id"
    ).distinct().withColumn("_named", F.lit(True))
    return (
        accepted.join(paid, "request_id", "left")
        .join(named, "reference_id", "left")
        .select(
            "request_id", "user_id", "reference_id",
            F.when(F.col("paid_by").isNotNull(), F.lit("paid"))
            .when(F.col("_named").isNotNull(), F.lit("late"))
            .otherwise(F.lit("abandoned"))
            .alias("outcome"),
            F.col("paid_by").alias("capture_id"),
            (F.unix_micros("paid_ts") - F.unix_micros("ck_ts")).cast("long").alias("_us"),
        )
        .withColumn("seconds_to_pay", F.floor(F.col("_us") / 1_000_000).cast("long"))
        .drop("_us")
    )
