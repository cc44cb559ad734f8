"""Declared schemas of the store tables, the raw request logs and the documents they carry.

Tables are always read with these schemas; nothing is inferred. Money is
``decimal(15,4)`` end to end and is never held as a floating point number.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 4)

OPTION = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("variant_id", T.IntegerType()),
        T.StructField("option", T.StringType()),
    ]
)
OPTIONS = T.ArrayType(OPTION)

ITEM = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
ITEMS = T.ArrayType(ITEM)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


USERS = _s(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("created_at", T.TimestampType()),
)

PRODUCTS = _s(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("short_description", T.StringType()),
    ("images", T.ArrayType(T.StringType())),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

VARIANTS = _s(
    ("id", T.LongType()),
    ("label", T.StringType()),
    ("product_id", T.LongType()),
    ("options", OPTIONS),
)

COMBINATIONS = _s(
    ("sku", T.StringType()),
    ("price", MONEY),
    ("currency", T.StringType()),
    ("product_id", T.LongType()),
    ("stock", T.IntegerType()),
    ("options", OPTIONS),
)

CARTS = _s(("id", T.LongType()), ("user_id", T.LongType()))

FAVORITES = _s(("id", T.LongType()), ("user_id", T.LongType()))

CART_ITEMS = _s(
    ("cart_id", T.LongType()),
    ("sku", T.StringType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("created_at", T.TimestampType()),
)

FAVORITES_ITEMS = _s(
    ("id", T.LongType()),
    ("favorites_id", T.LongType()),
    ("product_id", T.LongType()),
)

STORE_ORDERS = _s(
    ("id", T.LongType()),
    ("order_id", T.StringType()),
    ("capture_ids", T.ArrayType(T.StringType())),
    ("reference_ids", T.ArrayType(T.StringType())),
    ("user_id", T.LongType()),
    ("cart_items", ITEMS),
    ("payer_name", T.StringType()),
    ("payer_email", T.StringType()),
    ("payer_id", T.StringType()),
    ("currency", T.StringType()),
    ("total", MONEY),
    ("status", T.StringType()),
    ("payment_provider", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

CART_COMMANDS = _s(
    ("event_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("user_id", T.LongType()),
    ("op", T.StringType()),
    ("sku", T.StringType()),
    ("quantity", T.StringType()),
)

CHECKOUT_REQUESTS = _s(
    ("request_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("user_id", T.LongType()),
    ("reference_id", T.StringType()),
    ("body", T.StringType()),
)

CAPTURE_CALLS = _s(
    ("capture_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("user_id", T.LongType()),
    ("order_id", T.StringType()),
    ("reference_id", T.StringType()),
    ("body", T.StringType()),
    ("response", T.StringType()),
)

ORDER_DETAILS = _s(
    ("detail_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("order_id", T.StringType()),
    ("document", T.StringType()),
)

SIGN_INS = _s(("sign_in_id", T.LongType()), ("ts", T.TimestampType()), ("claims", T.StringType()))

# The nine store snapshot tables, in declaration order.
STORE_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "products": PRODUCTS,
    "variants": VARIANTS,
    "combinations": COMBINATIONS,
    "carts": CARTS,
    "cart_items": CART_ITEMS,
    "store_orders": STORE_ORDERS,
    "favorites": FAVORITES,
    "favorites_items": FAVORITES_ITEMS,
}

# The raw logs.
LOG_TABLES: dict[str, T.StructType] = {
    "cart_commands": CART_COMMANDS,
    "checkout_requests": CHECKOUT_REQUESTS,
    "capture_calls": CAPTURE_CALLS,
    "order_details": ORDER_DETAILS,
    "sign_ins": SIGN_INS,
}

ALL_TABLES: dict[str, T.StructType] = {**STORE_TABLES, **LOG_TABLES}

# Enumerations of the store's domain.
CURRENCIES = ("USD", "COP")
ORDER_STATUSES = ("COMPLETED", "PENDING", "PARTIALLY_REFUNDED", "DECLINED", "REFUNDED", "FAILED")
PAYMENT_PROVIDERS = ("paypal",)
