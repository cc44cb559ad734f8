"""All-or-nothing stock decrements in rounds equal applying the orders one at a time."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from shopspark.plans import checkout

DATA_SETS = ["sf0.001", "odd", "sf0.01"]


def sequential(orders, stock):
    """orders: [(id, created_at, [(sku, quantity), ...])]; stock: {sku: stock or None}."""
    stock = dict(stock)
    decisions = {}
    far = dt.datetime.max.replace(tzinfo=dt.timezone.utc)
    for oid, created, items in sorted(orders, key=lambda o: (o[1] is None, o[1] or far, o[0])):
        if any(q is None or q <= 0 for _, q in items):
            decisions[oid] = (False, "non_positive")
            continue
        need = {}
        for sku, q in items:
            if sku is not None:
                need[sku] = need.get(sku, 0) + q
        if any(sku in stock and stock[sku] is not None and stock[sku] - n < 0 for sku, n in need.items()):
            decisions[oid] = (False, "over_stock")
            continue
        for sku, n in need.items():
            if sku in stock and stock[sku] is not None:
                stock[sku] -= n
        decisions[oid] = (True, None)
    return decisions, stock


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_decrement_equals_sequential(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    con = duckdb.connect()
    orders = [
        (oid, created, [(i["sku"], i["quantity"]) for i in items])
        for oid, created, items in con.execute(
            f"SELECT id, created_at, cart_items FROM '{tables_dir}/store_orders.parquet'"
        ).fetchall()
    ]
    stock = dict(con.execute(f"SELECT sku, stock FROM '{tables_dir}/combinations.parquet'").fetchall())
    want, _ = sequential(orders, stock)
    got = {r.id: (r.applied, r.reason) for r in checkout.stock_decrement(spark, tables_dir).collect()}
    assert got == want
