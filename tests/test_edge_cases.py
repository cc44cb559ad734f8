"""Small hand-built inputs for the rules that are easiest to get subtly wrong."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopspark.functions.columns import round_to_currency, sku_code, sku_product_id, strict_int
from shopspark.functions.documents import decode_order_body
from shopspark.operators import cartops, catalog, ingest

OPTION = "array<struct<id:int,variant_id:int,option:string>>"


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_sku_codes(spark):
    words = ["xl", "Aqua", "100", "XXL", "Comet Trail Sneaker", "T-Shirt", "Small", "Red", "Medium",
             "Blue", "Large", "Green", "40", "Black", "ab", "Ñu"]
    got = [r.c for r in _one_col(spark, words).select(sku_code(F.col("x")).alias("c")).collect()]
    assert got == ["xl", "Aq", "10", "XX", "CM", "TS", "SM", "RD", "MD", "BL", "LR", "GR", "40", "BL", "ab", "Ñu"]


def test_sku_suffix(spark):
    skus = ["TS-SM-RD-12", "-5", "A-007", "A-0", "123", "A-1x", "A-x1", "A-" + "9" * 20, "A-1\n", "A-１"]
    got = [r.p for r in _one_col(spark, skus).select(sku_product_id(F.col("x")).alias("p")).collect()]
    assert got == [12, 5, 7, 0, None, None, None, None, None, None]


def test_strict_quantities(spark):
    texts = ["007", "-0", "+2", " 3", "2.5", "", "abc", "2147483648", "-2147483648", "３", None]
    got = [r.q for r in _one_col(spark, texts).select(strict_int(F.col("x")).alias("q")).collect()]
    assert got == [7, 0, 2, None, None, None, None, None, -2147483648, None, None]


def test_quantity_widget_reading(spark):
    raw = spark.createDataFrame(
        [(t,) for t in ["2.5", "abc", "1e2", " 3", "99999999999", "-7", "+0"]], "quantity string"
    )
    got = {r.quantity_text: (r.typed, r.step_up, r.step_down) for r in ingest.quantities_normalize(raw).collect()}
    assert got == {
        "2.5": (2, 3, 1), "abc": (1, 1, 1), "1e2": (1, 2, 1), " 3": (3, 4, 2),
        "99999999999": (99, 99, 99), "-7": (1, 1, 1), "+0": (1, 1, 1),
    }


def test_exact_rounding_at_currency_scale(spark):
    rows = [(D("2.6750"), "USD"), (D("0.1250"), "USD"), (D("1.0005"), "COP"), (D("-2.6750"), "USD"), (D("1.0000"), "usd")]
    df = spark.createDataFrame(rows, "price decimal(15,4), currency string")
    got = [r.a for r in df.select(round_to_currency(F.col("price"), F.col("currency")).alias("a")).collect()]
    assert got == [D("2.68"), D("0.13"), D("1.001"), D("-2.68"), None]


def test_line_totals_and_unit_rounding(spark):
    from shopspark.operators import carts, pricing

    items = spark.createDataFrame([(1, "A-1", 1, 3, None)], "cart_id long, sku string, product_id long, quantity int, created_at timestamp")
    combos = spark.createDataFrame([("A-1", D("1.0040"), "USD", 1, 10, None)], f"sku string, price decimal(15,4), currency string, product_id long, stock int, options {OPTION}")
    line = carts.cart_line_totals(items, combos).first()
    assert (line.line_total, line.line_total_2) == (D("3.0120"), D("3.01"))
    reqs = spark.createDataFrame([(1, "USD", [("A-1", 3)])], "request_id long, currency string, items array<struct<sku:string,quantity:int>>")
    assert pricing.request_totals_rounded(reqs, combos).first().total == D("3.0000")
    assert pricing.request_totals(reqs.select("request_id", "items"), combos).first().total == D("3.0120")
    mixed = spark.createDataFrame([(2, [("A-1", 1), ("nope-1", 1)]), (3, [])], "request_id long, items array<struct<sku:string,quantity:int>>")
    got = {r.request_id: (r.total, r.unknown_sku, r.reason) for r in pricing.request_totals(mixed, combos).collect()}
    assert got == {2: (None, True, "unknown_sku"), 3: (None, False, "empty")}


def _tshirt(spark):
    def opts(*pairs):
        return [(i, v, o) for i, v, o in pairs]

    rows = [
        ("TS-SM-RD-1", D("2"), "USD", 1, 100, opts((1, 1, "Small"), (4, 2, "Red"))),
        ("TS-MD-BL-1", D("2"), "USD", 1, 50, opts((2, 1, "Medium"), (5, 2, "Blue"))),
        ("TS-LR-GR-1", D("2"), "USD", 1, 30, opts((3, 1, "Large"), (6, 2, "Green"))),
    ]
    return spark.createDataFrame(rows, f"sku string, price decimal(15,4), currency string, product_id long, stock int, options {OPTION}")


def test_variant_resolution_needs_the_exact_option_set(spark):
    selections = spark.createDataFrame(
        [(1, 1, [(2, 4), (1, 1)]), (2, 1, [(1, 1)]), (3, 1, [(1, 1), (2, 5)]), (4, 1, [(1, 1), (2, 4), (1, 1)])],
        "request_id long, product_id long, selected array<struct<variant_id:int,id:int>>",
    )
    got = {r.request_id: r.sku for r in catalog.variant_resolve(selections, _tshirt(spark)).collect()}
    assert got == {1: "TS-SM-RD-1", 2: None, 3: None, 4: "TS-SM-RD-1"}


def test_sku_assignment_from_name_and_options(spark):
    products = spark.createDataFrame([(1, "T-Shirt")], "id long, name string")
    got = {r.sku: (r.computed_sku, r.matches, r.collisions) for r in catalog.sku_assign(_tshirt(spark), products).collect()}
    assert got == {
        "TS-SM-RD-1": ("TS-SM-RD-1", True, 1),
        "TS-MD-BL-1": ("TS-MD-BL-1", True, 1),
        "TS-LR-GR-1": ("TS-LR-GR-1", True, 1),
    }


def test_cart_repair_deletes_cuts_and_reports(spark):
    combos = spark.createDataFrame(
        [("A-1", D(1), "USD", 1, 9, None), ("B-1", D(1), "USD", 1, 5, None), ("C-1", D(1), "USD", 1, 0, None)],
        f"sku string, price decimal(15,4), currency string, product_id long, stock int, options {OPTION}",
    )
    carts = spark.createDataFrame([(10, 7)], "id long, user_id long")
    items = spark.createDataFrame(
        [(10, "A-1", 1, 2, None), (10, "B-1", 1, 8, None), (10, "C-1", 1, 1, None)],
        "cart_id long, sku string, product_id long, quantity int, created_at timestamp",
    )
    reqs = spark.createDataFrame(
        [(1, 7, [("A-1", 0), ("B-1", 9), ("C-1", 1)]), (2, 7, [("A-1", 1)])],
        "request_id long, user_id long, items array<struct<sku:string,quantity:int>>",
    )
    report, repaired = cartops.cart_repair(reqs, carts, items, combos)
    assert {r.request_id: (r.updated_cart, r.message) for r in report.collect()} == {
        1: (True, "encountered errors, error_stock: 2, error_item_quantity: 1"),
        2: (False, ""),
    }
    assert sorted((r.sku, r.quantity) for r in repaired.collect()) == [("B-1", 5), ("C-1", 0)]


# Request bodies below are made up for the test, including the malformed ones.
BODIES = {
    1: ('{"products":[{"sku":"A-1","quantity":2}],"currency":"USD","fromCart":true}', (None, "USD", True, [("A-1", 2)])),
    2: ('{"products":[{"sku":"A-1","quantity":"2"}],"currency":"USD"}', ("bad_json", None, None, None)),
    3: ('{"products":[{"sku":"A-1","quantity":2}],"currency":"usd"}', ("bad_currency", None, None, None)),
    4: ('{"products":[{"sku":"A-1","quantity":2}', ("bad_json", None, None, None)),
    5: ('{"Products":[{"sku":"A-1","quantity":2}],"currency":"COP"}', (None, "COP", False, [])),
    6: ('{"products":[{"SKU":"A-1","quantity":2.0}],"currency":"USD"}', ("bad_json", None, None, None)),
    7: ('{"products":[{"quantity":3}],"currency":"USD","fromCart":null}', (None, "USD", False, [("", 3)])),
    8: ('[1, 2]', ("bad_json", None, None, None)),
    9: ('{"products":[{"sku":"A-1","quantity":2147483648}],"currency":"USD"}', ("bad_json", None, None, None)),
    10: ('{"products":[],"currency":"EUR","fromCart":"yes"}', ("bad_json", None, None, None)),
}


@pytest.mark.parametrize("rid", sorted(BODIES))
def test_checkout_body_decoding(spark, rid):
    body, want = BODIES[rid]
    df = spark.createDataFrame([(body,)], "body string").select(decode_order_body(F.col("body")).alias("d"))
    d = df.first().d
    items = None if d["items"] is None else [(i.sku, i.quantity) for i in d["items"]]
    assert (d.reason, d.currency, d.from_cart, items) == want
