"""The ordered cart fold equals applying the commands one at a time."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shopspark.operators import cartops, ingest
from shopspark.plans import cart_changes

DATA_SETS = ["sf0.001", "odd", "sf0.01"]


def _commands(spark, rows):
    schema = "event_id long, ts timestamp, user_id long, op string, sku string, product_id long, quantity_value int, valid boolean"
    base = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(e, base + dt.timedelta(minutes=m), u, op, sku, 1, q, True) for e, m, u, op, sku, q in rows], schema
    )


def _snapshot(spark, carts, items, combos):
    return (
        spark.createDataFrame(carts, "id long, user_id long"),
        spark.createDataFrame(items, "cart_id long, sku string, product_id long, quantity int, created_at timestamp"),
        spark.createDataFrame(combos, "sku string, price decimal(15,4), currency string, product_id long, stock int, options array<struct<id:int,variant_id:int,option:string>>"),
    )


def test_add_with_item_counts_cart_units_after_each_command(spark):
    carts, items, combos = _snapshot(
        spark, [(10, 1)], [(10, "B-1", 1, 2, dt.datetime(2024, 5, 1))], [("A-1", D(1), "USD", 1, 5, None), ("B-1", D(1), "USD", 1, 9, None)]
    )
    cmds = _commands(spark, [(1, 0, 1, "add", "A-1", 3), (2, 1, 1, "add", "B-1", 1), (3, 2, 1, "add", "A-1", 9)])
    products = spark.createDataFrame([(1, "P", "d", "s", None, None, None)], "id long, name string, description string, short_description string, images array<string>, created_at timestamp, updated_at timestamp")
    _, outcomes, _ = cartops.cart_add(cmds, carts, items, combos)
    rows = sorted(
        (r.event_id, r.quantity, r.cart_count, r.line_created_at)
        for r in cartops.cart_add_with_item(outcomes, items, products, combos).collect()
    )
    assert rows == [(1, 3, 5, dt.datetime(2025, 1, 1, 0, 0)), (2, 3, 6, dt.datetime(2024, 5, 1))]


def _events(spark):
    # Made up for the test: one checkout (event 1) touches two lines, then the cart is cleared and filled again.
    rows = [(1, 10, "A-1", "add", 2), (1, 10, "B-2", "add", 3), (2, 20, None, "clear", None), (3, 30, "A-1", "add", 4)]
    return spark.createDataFrame(
        [(e, ts, 7, 1, op, sku, q, 9, None) for e, ts, sku, op, q in rows],
        "event_id long, seq_ts long, user_id long, cart_id long, op string, sku string, q long, stock int, pre_reason string",
    )


def _cart_lines(spark):
    # Cart 2 has no commands.
    rows = [(1, "B-2", 2, 1), (2, "A-1", 1, 5)]
    return spark.createDataFrame(rows, "cart_id long, sku string, product_id long, quantity int").selectExpr("*", "timestamp_micros(5) AS created_at")


def test_adding_reads_no_other_commands(spark, data_root, monkeypatch):
    """Copies are looked for, and rows checked, only among the commands that are applied."""
    checked = []
    ingested = ingest.cart_commands_ingest

    def spy(raw):
        checked.append({row.op for row in raw.select("op").distinct().collect()})
        return ingested(raw)

    monkeypatch.setattr(ingest, "cart_commands_ingest", spy)
    cart_changes.cart_add(spark, f"{data_root}/sf0.001")
    assert checked == [{"add"}]
