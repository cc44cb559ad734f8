"""Decoding of the JSON documents the store receives, as Spark column expressions.

Bodies are parsed once into a VARIANT with ``try_parse_json`` (unparseable text and
duplicate keys give null) and then inspected with ``schema_of_variant`` so that a
missing key, a JSON null and a value of the wrong type can be told apart. Keys are
matched exactly as spelled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopspark.functions.columns import plain_decimal, round_to_currency

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_json(text: Column) -> Column:
    """The text as a variant; null unless all of it is one JSON value.

    The parser stops after the first value, so the text is parsed inside an array and inside an object:
    whatever follows the value breaks at least one of them.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(named.isNotNull(), F.variant_get(listed, "$[0]", "variant"))


def vtype(v: Column) -> Column:
    """JSON type of a variant: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID (null), ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return vtype(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return vtype(v).startswith("ARRAY")


def child(v: Column, key: str) -> Column:
    """Value under ``key`` of an object variant; SQL null when the key is missing."""
    return F.variant_get(v, f"$['{key}']", "variant")


def absent(v: Column) -> Column:
    """Missing key or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def string_or_default(v: Column, default: str = "") -> tuple[Column, Column]:
    """(value, ok): a JSON string, the default when absent; ok is false for other types."""
    ok = absent(v) | (vtype(v) == "STRING")
    value = F.when(absent(v), F.lit(default)).otherwise(F.try_variant_get(v, "$", "string"))
    return value, ok


def _item(e: Column) -> Column:
    """One element of "products", struct(sku, quantity) of variants or null, as struct(sku, quantity, ok)."""
    sku, sku_ok = string_or_default(e["sku"])
    q = e["quantity"]
    quantity = F.when(absent(q), F.lit(0)).when(vtype(q).isin(*_INTEGER_TYPES), F.try_variant_get(q, "$", "int"))
    return F.struct(sku.alias("sku"), quantity.alias("quantity"), (sku_ok & quantity.isNotNull()).alias("ok"))


def decode_order_body(body: Column) -> Column:
    """Decode a checkout body ``{"products":[{"sku","quantity"}],"currency","fromCart"}``.

    Returns struct(reason, currency, from_cart, items). Missing products is an empty
    list, missing fromCart false, missing sku '' and missing quantity 0. A body that
    is not a JSON object, a quantity that is not a 32-bit JSON integer, a non-string
    sku or currency or a non-boolean fromCart gives reason ``bad_json``; otherwise a
    currency other than exactly USD or COP gives ``bad_currency``. Fields are null
    when the body is rejected.
    """
    parts = F.try_variant_get(parse_json(body), "$", "struct<products: variant, currency: variant, fromCart: variant>")
    return once(once(parts, _body_fields), _judged_body)


def _body_fields(v: Column) -> Column:
    """Typed values of a body's parts (null unless it is an object): struct(currency, from_cart, items, decoded)."""
    # null if the products aren't an array or an element is neither an object nor null
    products = F.try_variant_get(v["products"], "$", "array<struct<sku: variant, quantity: variant>>")
    items = F.when(absent(v["products"]), F.array().cast("array<struct<sku: string, quantity: int, ok: boolean>>")).otherwise(
        F.transform(products, _item)
    )
    currency, currency_ok = string_or_default(v["currency"])
    from_cart_v = v["fromCart"]
    from_cart_ok = absent(from_cart_v) | (vtype(from_cart_v) == "BOOLEAN")
    from_cart = F.when(absent(from_cart_v), F.lit(False)).otherwise(F.try_variant_get(from_cart_v, "$", "boolean"))
    decoded = v.isNotNull() & currency_ok & from_cart_ok
    return F.struct(currency.alias("currency"), from_cart.alias("from_cart"), items.alias("items"), decoded.alias("decoded"))


def _judged_body(b: Column) -> Column:
    """What ``decode_order_body`` returns, from the parts of a body."""
    currency, from_cart = b["currency"], b["from_cart"]
    decoded = b["decoded"] & F.coalesce(F.forall(b["items"], lambda i: i["ok"]), F.lit(False))
    items = F.when(decoded, F.transform(b["items"], lambda i: F.struct(i["sku"].alias("sku"), i["quantity"].alias("quantity"))))
    judged = F.struct(decoded.alias("decoded"), items.alias("items"))

    def result(j: Column) -> Column:
        reason = F.when(~j["decoded"], F.lit("bad_json")).when(~currency.isin("USD", "COP"), F.lit("bad_currency"))
        ok = reason.isNull()
        return F.struct(
            reason.alias("reason"),
            F.when(ok, currency).alias("currency"),
            F.when(ok, from_cart).alias("from_cart"),
            F.when(ok, j["items"]).alias("items"),
            F.when(j["decoded"], currency).alias("raw_currency"),
            F.when(j["decoded"], from_cart).alias("raw_from_cart"),
            j["items"].alias("raw_items"),
        )

    return once(judged, result)


# --- Provider replies -----------------------------------------------------------------


def parse_reply(response: Column) -> Column:
    """The reply as a variant when it parses as a JSON object, else null."""
    # a JSON value is an object exactly if it begins with a brace
    return F.when(F.ltrim(response, F.lit(" \t\r\n")).startswith("{"), parse_json(response))


def text_at(v: Column, path: str) -> Column:
    """String value at a JSON path; null when missing or not a JSON string."""
    found = F.variant_get(v, path, "variant")
    return F.when(vtype(found) == "STRING", F.try_variant_get(found, "$", "string"))


def units_of(reply: Column) -> Column:
    return F.try_variant_get(reply, "$.purchase_units", "array<variant>")


def captures_of(unit: Column) -> Column:
    return F.try_variant_get(unit, "$.payments.captures", "array<variant>")


def all_captures(reply: Column) -> Column:
    """Every capture of every unit, units in order and captures in order."""
    return F.flatten(
        F.transform(
            F.coalesce(units_of(reply), F.array().cast("array<variant>")),
            lambda u: F.coalesce(captures_of(u), F.array().cast("array<variant>")),
        )
    )


def amount_value(capture: Column, path: str) -> Column:
    """A money value text at ``path`` of a capture, as decimal(18,4); null unless plain."""
    return plain_decimal(text_or_number(capture, path), 18, 4)


def text_or_number(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def first_issue(reply: Column) -> Column:
    return text_at(reply, "$.details[0].issue")


def route(status: Column, issue: Column) -> Column:
    """settle when the transaction is COMPLETED, retry on a declined instrument, else failed."""
    return (
        F.when(status == "COMPLETED", F.lit("settle"))
        .when(issue == "INSTRUMENT_DECLINED", F.lit("retry"))
        .otherwise(F.lit("failed"))
    )


def net_texts(captures: Column) -> Column:
    """The net value of each capture as text."""
    return F.transform(captures, lambda c: text_or_number(c, "$.seller_receivable_breakdown.net_amount.value"))


def net_total(captures: Column, currency: Column) -> Column:
    """Sum of net values, each rounded to the currency's scale (a plain sum)."""
    return net_sum(net_texts(captures), currency)


def net_sum(nets: Column, currency: Column) -> Column:
    """``net_total`` of the values that ``net_texts`` gives."""
    # read with more places than any amount has, so that rounding happens once
    return F.aggregate(
        F.transform(nets, lambda x: plain_decimal(x, 38, 18)),
        F.lit(0).cast("decimal(18,4)"),
        lambda acc, x: (acc + round_to_currency(x, currency)).cast("decimal(18,4)"),
    )


def any_bad_net(nets: Column) -> Column:
    return F.exists(nets, lambda x: plain_decimal(x, 18, 4).isNull())


# --- Path extraction ------------------------------------------------------------------


def extract_path(v: Column, steps: list[str | int]) -> Column:
    """Walk ``steps`` (keys and 0-based indexes) through a parsed document.

    Returns struct(value, reason): the string found, or a reason from the first
    failing step: bad_json, missing_key, bad_index, not_container, not_string.
    """
    reason = F.when(v.isNull(), F.lit("bad_json"))
    current = v
    for step in steps:
        if isinstance(step, int):
            fail = F.when(~is_array(current), F.lit("not_container")).when(
                F.array_size(F.try_variant_get(current, "$", "array<variant>")) <= step, F.lit("bad_index")
            )
            nxt = F.variant_get(current, f"$[{step}]", "variant")
        else:
            fail = F.when(~is_object(current), F.lit("not_container")).when(
                child(current, step).isNull(), F.lit("missing_key")
            )
            nxt = child(current, step)
        reason = F.coalesce(reason, fail)
        current = nxt
    reason = F.coalesce(reason, F.when(vtype(current) != "STRING", F.lit("not_string")))
    value = F.when(reason.isNull(), F.try_variant_get(current, "$", "string"))
    return F.struct(value.alias("value"), reason.alias("reason"))
