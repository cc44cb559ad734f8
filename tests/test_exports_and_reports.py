"""Exports read back as JSON, approximate reports against exact answers, capture reports in Python."""

import decimal
import json

import duckdb
import pytest

from shopspark.plans import analytics, catalog, checkout

from .compare import canon
from .test_ingest import _captures, _load, _plain, _route

DATA_SETS = ["sf0.001", "odd"]


def _con():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_options_feed_round_trips(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    want = {
        sku: [{"option": {"id": o["id"], "variantId": o["variant_id"], "label": o["option"]}} for o in (opts or [])]
        for sku, opts in _con().execute(f"SELECT sku, options FROM '{tables_dir}/combinations.parquet'").fetchall()
    }
    got = {r.sku: json.loads(r.document)["options"] for r in catalog.catalog_options_export(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_payment_documents_carry_the_prepared_amounts(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    prepared = {r.request_id: r for r in checkout.checkout_prepare(spark, tables_dir).collect() if r.accepted}
    docs = {r.request_id: json.loads(r.document) for r in checkout.payment_requests_export(spark, tables_dir).collect()}
    assert set(docs) == set(prepared)
    for rid, doc in docs.items():
        unit = doc["purchase_units"][0]
        assert unit == {
            "amount": {"currency_code": prepared[rid].currency, "value": prepared[rid].amount},
            "reference_id": prepared[rid].reference_id,
        }
        assert doc["intent"] == "CAPTURE"
        assert doc["payment_source"]["paypal"]["experience_context"]["return_url"] == ""


@pytest.mark.parametrize("data_set", ["sf0.01"])
def test_cart_quantiles_within_rank_allowance(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    from shopspark.operators.sql import reference_sql

    con = _con()
    for t in ["users", "carts", "cart_items", "combinations"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rows = con.execute(f"SELECT cart_count, balance FROM ({reference_sql('cart_summary')}) WHERE cart_count > 0").fetchall()
    units = sorted(r[0] for r in rows)
    balances = sorted(float(r[1]) for r in rows)
    n = len(rows)
    for r in analytics.cart_value_quantiles(spark, tables_dir).collect():
        for values, got in ((units, r.units_q), (balances, r.balance_q)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.q, got)
            assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks), (r.q, got)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_capture_fee_summary_matches_python(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    want = {}
    for cid, ts, response in _con().execute(
        f"SELECT DISTINCT capture_id, ts, response FROM '{tables_dir}/capture_calls.parquet'"
    ).fetchall():
        doc = _load(response)
        if not isinstance(doc, dict) or _route(doc)[2] != "settle":
            continue
        for c in _captures(doc):
            amounts = []
            cur = None
            if isinstance(c, dict):
                a = c.get("amount")
                cur = a.get("currency_code") if isinstance(a, dict) else None
                b = c.get("seller_receivable_breakdown")
                for k in ("gross_amount", "paypal_fee", "net_amount"):
                    m = b.get(k) if isinstance(b, dict) else None
                    v = m.get("value") if isinstance(m, dict) else None
                    amounts.append(_plain(v if isinstance(v, str) else None))
            else:
                amounts = [None, None, None]
            key = (ts.date(), cur if isinstance(cur, str) else None)
            acc = want.setdefault(key, [0, decimal.Decimal(0), decimal.Decimal(0), decimal.Decimal(0), 0, [False] * 3])
            acc[0] += 1
            for i, v in enumerate(amounts):
                if v is not None:
                    acc[1 + i] += v
                    acc[5][i] = True
            acc[4] += any(v is None for v in amounts)
    want = {
        k: (v[0], *(canon(v[1 + i]) if v[5][i] else canon(None) for i in range(3)), v[4]) for k, v in want.items()
    }
    got = {
        (r.day, r.currency_code): (r.n_captures, canon(r.gross), canon(r.fee), canon(r.net), r.bad_amounts)
        for r in analytics.capture_fee_summary(spark, tables_dir).collect()
    }
    assert got == want
