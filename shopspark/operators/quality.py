"""Data-quality audits of the store tables: column rules, duplicate keys, orphans.

Spark enforces none of the store's declared constraints, so they are checked as
jobs. Column rules are evaluated in one scan per table: every rule becomes an
element of an array of (column, check) structs, nulls are compacted away and the
rest exploded. Duplicate keys are a grouped count; orphans a left-anti join per
declared reference. The rules below are the store's declared schema: required
columns, text limits, the four enumerations and the money precision.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.schemas import CURRENCIES, ORDER_STATUSES, PAYMENT_PROVIDERS

# Required (NOT NULL) columns that the tables' readers cannot assume.
REQUIRED = {
    "products": ["name", "description"],
    "variants": ["label", "product_id"],
    "combinations": ["price", "currency", "product_id"],
    "cart_items": ["cart_id", "sku", "product_id", "quantity"],
    "store_orders": ["order_id", "user_id", "cart_items", "payer_id", "currency", "total", "payment_provider"],
}

# Text limits in characters.
MAX_LENGTH = {
    "users": {"name": 50, "email": 50},
    "products": {"name": 255, "short_description": 255},
    "variants": {"label": 50},
    "combinations": {"sku": 255},
    "cart_items": {"sku": 255},
    "store_orders": {"order_id": 255, "payer_name": 255, "payer_email": 255, "payer_id": 255},
}
OPTION_MAX_LENGTH = 50

# Money columns are decimal(15,4): absolute values of 10^11 or more overflow.
MONEY_LIMIT = 10**11
MONEY_COLUMNS = {"combinations": ["price"], "store_orders": ["total"]}

ENUMS = {
    "combinations": {"currency": CURRENCIES},
    "store_orders": {"currency": CURRENCIES, "status": ORDER_STATUSES, "payment_provider": PAYMENT_PROVIDERS},
}

# Primary keys and unique keys, columns in declared order.
KEYS = [
    ("users", ["id"]),
    ("products", ["id"]),
    ("variants", ["id"]),
    ("combinations", ["sku"]),
    ("carts", ["id"]),
    ("store_orders", ["id"]),
    ("favorites", ["id"]),
    ("favorites_items", ["id"]),
    ("users", ["email"]),
    ("variants", ["product_id", "label"]),
    ("carts", ["user_id"]),
    ("cart_items", ["sku", "product_id", "cart_id"]),
    ("store_orders", ["id", "user_id", "order_id"]),
    ("favorites", ["user_id"]),
    ("favorites_items", ["favorites_id", "product_id"]),
]

# Declared foreign keys: (child table, column, parent table, parent column).
REFERENCES = [
    ("variants", "product_id", "products", "id"),
    ("combinations", "product_id", "products", "id"),
    ("carts", "user_id", "users", "id"),
    ("store_orders", "user_id", "users", "id"),
    ("favorites", "user_id", "users", "id"),
    ("cart_items", "cart_id", "carts", "id"),
    ("cart_items", "sku", "combinations", "sku"),
    ("favorites_items", "favorites_id", "favorites", "id"),
    ("favorites_items", "product_id", "products", "id"),
]


def row_key(table: str, df: DataFrame) -> Column:
    """How a row is named in reports: its first column as text; cart_items by its key."""
    if table == "cart_items":
        return F.concat_ws("|", F.col("cart_id").cast("string"), F.col("sku"), F.col("product_id").cast("string"))
    return F.col(df.columns[0]).cast("string")


def _rules(table: str, df: DataFrame) -> list[Column]:
    rules: list[Column] = []

    def rule(cond: Column, column: str, check: str) -> None:
        rules.append(F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check"))))

    for c in REQUIRED.get(table, []):
        rule(F.col(c).isNull(), c, "null_required")
    for c, limit in MAX_LENGTH.get(table, {}).items():
        rule(F.coalesce(F.length(c) > limit, F.lit(False)), c, "too_long")
    if "options" in df.columns:
        rule(
            F.coalesce(F.exists("options", lambda o: F.length(o["option"]) > OPTION_MAX_LENGTH), F.lit(False)),
            "options.option",
            "too_long",
        )
    for c, allowed in ENUMS.get(table, {}).items():
        rule(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), c, "bad_enum")
    for c in MONEY_COLUMNS.get(table, []):
        rule(F.coalesce(F.abs(c) >= F.lit(MONEY_LIMIT), F.lit(False)), c, "decimal_overflow")
    return rules


def breaks_a_rule(table: str, df: DataFrame) -> Column:
    """Whether a row breaks any column rule of its table."""
    return reduce(lambda a, b: a | b, [rule.isNotNull() for rule in _rules(table, df)], F.lit(False))


def column_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, column, check) that breaks a column rule."""
    parts = []
    for table in ["users", "products", "variants", "combinations", "cart_items", "store_orders"]:
        df = tables[table]
        rules = _rules(table, df)
        hits = df.select(row_key(table, df).alias("row_key"), F.array_compact(F.array(*rules)).alias("hits"))
        parts.append(
            hits.where(F.size("hits") > 0)
            .select(F.lit(table).alias("table_name"), "row_key", F.explode("hits").alias("h"))
            .select("table_name", "row_key", F.col("h.column_name").alias("column_name"), F.col("h.check").alias("check"))
        )
    return reduce(DataFrame.unionByName, parts)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key value held by two or more rows (rows with a null key part skipped)."""
    parts = []
    for table, cols in KEYS:
        df = tables[table]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        parts.append(
            df.where(not_null)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                "n_rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def fk_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference names no parent, for every declared reference."""
    parts = []
    for child, col, parent, pcol in REFERENCES:
        df = tables[child]
        parents = tables[parent].select(F.col(pcol).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        parts.append(
            df.where(F.col(col).isNotNull())
            .join(parents, F.col(col) == F.col("_ref"), "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit(col).alias("column_name"),
                row_key(child, df).alias("row_key"),
                F.col(col).cast("string").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def audit_summary(columns: DataFrame, keys: DataFrame, orphans: DataFrame) -> DataFrame:
    """Violations counted per (table, check, column)."""
    c = columns.groupBy("table_name", "check", "column_name").agg(F.count(F.lit(1)).alias("violating_rows"))
    k = keys.groupBy("table_name", F.col("key_columns").alias("column_name")).agg(
        F.sum("n_rows").cast("long").alias("violating_rows")
    ).withColumn("check", F.lit("duplicate_key"))
    o = orphans.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("violating_rows")).withColumn(
        "check", F.lit("orphan")
    )
    return c.unionByName(k).unionByName(o).select("table_name", "check", "column_name", "violating_rows")
