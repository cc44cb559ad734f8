"""Validation and decoding of the raw request logs.

Each log is de-duplicated on its id (rows with one id are copies of one delivery),
which is a single hash shuffle on a near-unique key, and then validated row by row
with built-in expressions. Rejected rows are kept with a reason so that a job can
write them to a quarantine table instead of dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions import documents as doc
from shopspark.functions.columns import sku_product_id, strict_int


def with_value(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with ``value`` as column ``name``, computed once per row.

    Conditions on a plain column are moved below the projection that computes it, which then parses every document once
    for the condition and once for the result. They are not moved below a generator, here one of a single row.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def one_delivery(raw: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of a log.

    The rows are spread by number, as documents are small but take long to decode: partitions measured by their bytes
    would leave most cores idle. Few rows are copies, so none are looked for before the shuffle.
    """
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(parts, key).dropDuplicates([key])


# --- Cart commands --------------------------------------------------------------------


def validate_commands(commands: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Validate cart commands (already one row per event_id); the columns in ``keep`` stay as they are.

    First failing check gives the reason: bad_user, bad_op, bad_sku, bad_quantity.
    """
    op = F.col("op")
    suffix = sku_product_id(F.col("sku"))
    quantity = strict_int(F.col("quantity"))
    reason = (
        F.when(F.col("user_id").isNull() | (F.col("user_id") <= 0), F.lit("bad_user"))
        .when(~F.coalesce(op.isin("add", "set", "remove", "clear"), F.lit(False)), F.lit("bad_op"))
        .when((op != "clear") & suffix.isNull(), F.lit("bad_sku"))
        .when(op.isin("add", "set") & quantity.isNull(), F.lit("bad_quantity"))
    )
    return commands.select(
        "event_id", "ts", "user_id", "op", "sku",
        F.when(~F.coalesce(op == "clear", F.lit(False)), suffix).alias("product_id"),
        F.when(reason.isNull() & op.isin("add", "set"), quantity).alias("quantity_value"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        *(keep or []),
    )


def cart_commands_ingest(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One validated row per distinct event_id of the raw command log."""
    return validate_commands(one_delivery(raw, "event_id"), keep)


def quantities_normalize(raw: DataFrame) -> DataFrame:
    """Distinct raw quantity texts as the cart widget reads them.

    lead(t): after leading white space, an optional sign and the longest run of
    ASCII digits. typed = lead or 1; step_up / step_down = (lead or 0) +/- 1; all
    clamped to 1..99.
    """
    texts = raw.select(F.col("quantity").alias("quantity_text")).where(
        F.col("quantity_text").isNotNull()
    ).distinct()
    lead_text = F.regexp_extract("quantity_text", r"^\s*([+-]?[0-9]+)", 1)
    lead = F.when(lead_text != "", lead_text.try_cast("double"))

    def clamp(x):
        return F.least(F.greatest(x, F.lit(1.0)), F.lit(99.0)).cast("int")

    return texts.select(
        "quantity_text",
        clamp(F.coalesce(lead, F.lit(1.0))).alias("typed"),
        clamp(F.coalesce(lead, F.lit(0.0)) + 1).alias("step_up"),
        clamp(F.coalesce(lead, F.lit(0.0)) - 1).alias("step_down"),
    )


# --- Checkout requests ----------------------------------------------------------------


def decoded_requests(raw: DataFrame) -> DataFrame:
    """One row per request_id with the decoded body (struct column ``d``)."""
    return with_value(one_delivery(raw, "request_id"), "d", doc.decode_order_body(F.col("body")))


def order_requests_ingest(raw: DataFrame) -> DataFrame:
    return decoded_requests(raw).select(
        "request_id", "ts", "user_id", "reference_id",
        F.col("d.currency").alias("currency"),
        F.col("d.from_cart").alias("from_cart"),
        F.col("d.items").alias("items"),
        F.col("d.reason").isNull().alias("valid"),
        F.col("d.reason").alias("reason"),
    )


# --- Capture calls --------------------------------------------------------------------


def distinct_calls(raw: DataFrame) -> DataFrame:
    """One row per capture_id with its parsed reply ``reply`` (null when unparseable)."""
    return with_value(one_delivery(raw, "capture_id"), "reply", doc.parse_reply(F.col("response")))


CAPTURE_COLUMNS = [
    "capture_id", "transaction_id", "transaction_status", "unit_pos", "capture_pos", "reference_id",
    "capture_key", "capture_status", "currency_code", "amount", "gross", "fee", "net", "given_name",
    "surname", "email_address", "payer_id",
]


def captures_ingest(raw: DataFrame) -> DataFrame:
    """One row per capture of each parseable reply (units and captures in order)."""
    return capture_rows(raw).select(*CAPTURE_COLUMNS)


def capture_rows(raw: DataFrame) -> DataFrame:
    """Capture rows plus the call's ``ts`` and ``route``."""
    calls = distinct_calls(raw).where(F.col("reply").isNotNull()).withColumn(
        "route", doc.route(doc.text_at(F.col("reply"), "$.status"), doc.first_issue(F.col("reply")))
    )
    units = calls.select(
        "capture_id", "ts", "route", "reply",
        F.posexplode_outer(doc.units_of(F.col("reply"))).alias("u_pos", "unit"),
    )
    caps = units.select(
        "*", F.posexplode_outer(doc.captures_of(F.col("unit"))).alias("c_pos", "cap")
    )
    r, u, c = F.col("reply"), F.col("unit"), F.col("cap")
    return caps.select(
        "capture_id", "ts", "route",
        doc.text_or_number(r, "$.id").alias("transaction_id"),
        doc.text_or_number(r, "$.status").alias("transaction_status"),
        (F.col("u_pos") + 1).cast("int").alias("unit_pos"),
        (F.col("c_pos") + 1).cast("int").alias("capture_pos"),
        doc.text_or_number(u, "$.reference_id").alias("reference_id"),
        doc.text_or_number(c, "$.id").alias("capture_key"),
        doc.text_or_number(c, "$.status").alias("capture_status"),
        doc.text_or_number(c, "$.amount.currency_code").alias("currency_code"),
        doc.amount_value(c, "$.amount.value").alias("amount"),
        doc.amount_value(c, "$.seller_receivable_breakdown.gross_amount.value").alias("gross"),
        doc.amount_value(c, "$.seller_receivable_breakdown.paypal_fee.value").alias("fee"),
        doc.amount_value(c, "$.seller_receivable_breakdown.net_amount.value").alias("net"),
        doc.text_or_number(r, "$.payer.name.given_name").alias("given_name"),
        doc.text_or_number(r, "$.payer.name.surname").alias("surname"),
        doc.text_or_number(r, "$.payer.email_address").alias("email_address"),
        doc.text_or_number(r, "$.payer.payer_id").alias("payer_id"),
    )


def routed_calls(raw: DataFrame) -> DataFrame:
    """Distinct calls with status, first issue and route columns."""
    calls = distinct_calls(raw)
    status = doc.text_at(F.col("reply"), "$.status")
    issue = doc.first_issue(F.col("reply"))
    return calls.withColumn("transaction_status", status).withColumn("first_issue", issue).withColumn(
        "route", doc.route(F.col("transaction_status"), F.col("first_issue"))
    )


def captures_route(raw: DataFrame) -> DataFrame:
    return routed_calls(raw).select("capture_id", "transaction_status", "first_issue", "route")


def settle_calls(raw: DataFrame) -> DataFrame:
    """Calls routed to settle, with the decoded body, all captures and their net total."""
    return settlement_details(routed_calls(raw).where(F.col("route") == "settle"))


def settlement_details(calls: DataFrame) -> DataFrame:
    """Routed calls with the decoded body, all captures and their net total; null for calls that don't settle."""
    settles = F.col("route") == "settle"
    body = F.when(settles, doc.decode_order_body(F.col("body")))
    caps = F.when(settles, doc.all_captures(F.col("reply")))
    return (
        calls.withColumn("d", body)
        .withColumn("caps", caps)
        .withColumn("currency", F.col("d.currency"))
        .withColumn("n_captures", F.size("caps"))
        .withColumn("nets", doc.net_texts(F.col("caps")))
        .withColumn(
            "total_reason",
            F.when(F.col("d.reason").isNotNull(), F.lit("bad_currency"))
            .when(F.col("n_captures") == 0, F.lit("no_captures"))
            .when(doc.any_bad_net(F.col("nets")), F.lit("bad_amount")),
        )
        .withColumn(
            "net_total",
            F.when(F.col("total_reason").isNull(), doc.net_sum(F.col("nets"), F.col("currency"))),
        )
        .withColumn(
            "capture_ids",
            F.when(F.col("n_captures") > 0, F.transform("caps", lambda c: doc.text_or_number(c, "$.id"))),
        )
    )


def capture_net_totals(raw: DataFrame) -> DataFrame:
    return settle_calls(raw).select(
        "capture_id", "currency", F.col("n_captures").cast("int").alias("n_captures"),
        F.col("net_total").cast("decimal(18,4)").alias("net_total"),
        F.col("total_reason").alias("reason"),
    )


def capture_ids(raw: DataFrame) -> DataFrame:
    return settle_calls(raw).select(
        "capture_id", "capture_ids",
        F.when(F.col("n_captures") == 0, F.lit("no_captures")).alias("reason"),
    )


# The five paths projected out of provider replies, as written and as steps.
REPLY_PATHS: list[tuple[str, list[str | int]]] = [
    ("status", ["status"]),
    ("payer.name.given_name", ["payer", "name", "given_name"]),
    ("purchase_units[0].reference_id", ["purchase_units", 0, "reference_id"]),
    (
        "purchase_units[0].payments.captures[0].amount.value",
        ["purchase_units", 0, "payments", "captures", 0, "amount", "value"],
    ),
    ("details[0].issue", ["details", 0, "issue"]),
]


def json_extract(raw: DataFrame) -> DataFrame:
    """Per distinct call and path: the string found there or the reason there is none."""
    calls = one_delivery(raw, "capture_id").select(
        "capture_id", doc.parse_json(F.col("response")).alias("v")
    )
    found = F.array(
        *[
            F.struct(F.lit(text).alias("path"), doc.extract_path(F.col("v"), steps).alias("r"))
            for text, steps in REPLY_PATHS
        ]
    )
    return calls.select("capture_id", F.inline(found)).select(
        "capture_id", "path", F.col("r.value").alias("value"), F.col("r.reason").alias("reason")
    )
