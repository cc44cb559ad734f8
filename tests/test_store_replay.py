"""The replay of all logs equals a store that takes one event at a time."""

import duckdb
import pytest

from shopspark.plans import checkout
from shopspark.schemas import STORE_ORDERS

from . import cart_model
from .test_checkout import _settle_model
from .test_ingest import decode_body


def one_at_a_time(tables_dir):
    """Final lines and stock of a store in which every event meets carts and stock as all earlier events left them."""
    con = duckdb.connect()

    def rows(columns, table):
        return con.execute(f"SELECT DISTINCT {columns} FROM '{tables_dir}/{table}.parquet'").fetchall()

    commands, carts, items, stock = cart_model.load(tables_dir)
    calls = rows("capture_id, ts, user_id, order_id, reference_id, body, response", "capture_calls")
    users, orders = {u for (u,) in rows("id", "users")}, rows("order_id, payment_provider", "store_orders")
    settled = _settle_model(calls, users, orders, {sku: (None, s) for sku, s in stock.items()})
    events = [(ts, 0, event_id, user, (op, sku, product, q)) for event_id, ts, user, op, sku, product, q in commands]
    for request_id, ts, user, body in rows("request_id, ts, user_id, body", "checkout_requests"):
        reason, _, from_cart, products = decode_body(body)
        if reason is None and from_cart and user is not None:
            events.append((ts, 1, request_id, user, products))
    for capture_id, ts, user, _, _, body, _ in calls:
        if settled[capture_id][0] == "settled":
            events.append((ts, 2, capture_id, user, (decode_body(body), settled[capture_id][5])))

    _, lines = cart_model.replay([], carts, items, stock)
    cart_of = {user: min(c for c, u in carts if u == user) for _, user in carts if user is not None}
    for _, kind, _, user, what in sorted(events, key=lambda e: e[:3]):
        cart = cart_of.get(user)
        if kind == 0 and cart is not None:
            op, sku, product, q = what
            current = lines.get((cart, sku), (product, 0))
            if op == "clear":
                lines = {k: v for k, v in lines.items() if k[0] != cart}
            elif op == "remove":
                lines.pop((cart, sku), None)
            elif sku in stock:
                new = q if op == "set" else current[1] + q
                if op == "set" or (new > 0 and (stock[sku] is None or new <= stock[sku])):
                    lines[cart, sku] = (current[0], new)
        elif kind == 1:
            for sku, q in what:
                if q <= 0:
                    lines.pop((cart, sku), None)
                elif stock.get(sku) is not None and stock[sku] < q and (cart, sku) in lines:
                    lines[cart, sku] = (lines[cart, sku][0], stock[sku])
        elif kind == 2:
            (_, _, from_cart, products), applied = what
            for sku, q in products if applied else []:
                if stock.get(sku) is not None:
                    stock[sku] -= q
            if from_cart:
                lines = {k: v for k, v in lines.items() if k[0] != cart}
    return lines, stock


def test_settled_orders_get_ids_in_order_of_time(spark, data_root):
    orders = checkout.checkout_settle_orders(spark, f"{data_root}/odd").orderBy("created_at", "capture_id").collect()
    largest = spark.read.schema(STORE_ORDERS).parquet(f"{data_root}/odd/store_orders.parquet").agg({"id": "max"}).first()[0]
    assert [o.id for o in orders] == list(range(largest + 1, largest + 1 + len(orders)))
    assert {(o.status, o.payment_provider, o.updated_at == o.created_at, None in (o.payer_name, o.payer_email, o.payer_id)) for o in orders} == {("PENDING", "paypal", True, False)}
