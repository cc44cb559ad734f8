"""The store's five read-only table functions, callable from Spark SQL.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN SELECT``), so Catalyst
inlines them: called per row of a whole table with ``LATERAL`` or as a scalar, a
function becomes a join and an aggregate, not a loop. They read the temporary
views ``carts``, ``cart_items``, ``combinations``, ``users`` and ``favorites``.

* ``get_cart_items(user_id)``: table (product_id, sku, quantity) of the user's carts.
* ``cart_count_items(user_id)``: units in the user's carts, 0 when none.
* ``cart_count_items_with_total(user_id)``: table (cart_count, balance), balance
  exact and unrounded over lines with a known SKU, 0 when none.
* ``total_items(items)``: catalog value of an item list; null when a SKU is unknown.
* ``get_core_user_data(id, email)``: table (id, name, email, created_at, cart_id, favorites_id)
  of the lowest-id user matching the id or the email. Its id-or-email condition
  would plan as a nested-loop join if applied per row of a whole table, so it is
  meant for single lookups; batches of lookups go through ``users.users_lookup``,
  which uses two equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION get_cart_items(uid BIGINT)
RETURNS TABLE (product_id BIGINT, sku STRING, quantity INT)
RETURN SELECT ci.product_id, ci.sku, ci.quantity
FROM carts c JOIN cart_items ci ON ci.cart_id = c.id WHERE c.user_id = uid""",
    """CREATE OR REPLACE TEMPORARY FUNCTION cart_count_items(uid BIGINT)
RETURNS BIGINT
RETURN SELECT CAST(COALESCE(SUM(ci.quantity), 0) AS BIGINT)
FROM carts c JOIN cart_items ci ON ci.cart_id = c.id WHERE c.user_id = uid""",
    """CREATE OR REPLACE TEMPORARY FUNCTION cart_count_items_with_total(uid BIGINT)
RETURNS TABLE (cart_count BIGINT, balance DECIMAL(36,4))
RETURN SELECT CAST(COALESCE(SUM(ci.quantity), 0) AS BIGINT),
              CAST(COALESCE(SUM(cb.price * ci.quantity), 0) AS DECIMAL(36,4))
FROM carts c JOIN cart_items ci ON ci.cart_id = c.id
LEFT JOIN combinations cb ON cb.sku = ci.sku
WHERE c.user_id = uid""",
    """CREATE OR REPLACE TEMPORARY FUNCTION total_items(items ARRAY<STRUCT<sku: STRING, quantity: INT>>)
RETURNS DECIMAL(36,4)
RETURN SELECT CASE WHEN COUNT(cb.price) = COUNT(*) AND COUNT(*) > 0
                   THEN CAST(SUM(cb.price * i.quantity) AS DECIMAL(36,4)) END
FROM (SELECT inline(items)) i LEFT JOIN combinations cb ON cb.sku = i.sku""",
    """CREATE OR REPLACE TEMPORARY FUNCTION get_core_user_data(uid BIGINT, mail STRING)
RETURNS TABLE (id BIGINT, name STRING, email STRING, created_at TIMESTAMP, cart_id BIGINT, favorites_id BIGINT)
RETURN SELECT u.id, u.name, u.email, u.created_at, c.cart_id, f.favorites_id
FROM users u
LEFT JOIN (SELECT user_id, MIN(id) AS cart_id FROM carts GROUP BY user_id) c ON c.user_id = u.id
LEFT JOIN (SELECT user_id, MIN(id) AS favorites_id FROM favorites GROUP BY user_id) f ON f.user_id = u.id
WHERE (uid > 0 AND u.id = uid) OR (mail <> '' AND u.email = mail)
ORDER BY u.id LIMIT 1""",
]


def register_store_functions(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register the tables as temporary views and create the five functions."""
    for name in ("carts", "cart_items", "combinations", "users", "favorites"):
        tables[name].createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)


def per_user_overview(spark: SparkSession) -> DataFrame:
    """Every user through the functions: units and balance of the cart, and line count."""
    return spark.sql(
        """
        SELECT u.id AS user_id,
               cart_count_items(u.id) AS cart_count,
               t.balance,
               CAST(COALESCE(l.n_lines, 0) AS BIGINT) AS n_lines
        FROM users u, LATERAL cart_count_items_with_total(u.id) t
        LEFT JOIN (
            SELECT x.id AS user_id, COUNT(*) AS n_lines
            FROM users x, LATERAL get_cart_items(x.id) g
            GROUP BY x.id
        ) l ON l.user_id = u.id
        """
    )
