"""Checkout preparation against a plain-Python reading of the same rules."""

import decimal

import duckdb
import pytest

from shopspark.operators.checkout import checkout_settle
from shopspark.plans import checkout
from shopspark.schemas import CAPTURE_CALLS, COMBINATIONS, STORE_ORDERS, USERS

from .test_ingest import decode_body

DATA_SETS = ["sf0.001", "odd"]


def _amount(total, currency):
    places = {"USD": "0.01", "COP": "0.001"}[currency]
    return str(total.quantize(decimal.Decimal(places), rounding=decimal.ROUND_HALF_UP))


def prepare(requests, catalog):
    """requests: {request_id: (user_id, reference_id, body)}; catalog: {sku: (price, stock)}."""
    out = {}
    for rid, (user_id, reference_id, body) in requests.items():
        reason, currency, from_cart, items = decode_body(body)
        if reason is None and user_id is None:
            reason = "no_user"
        updated = False
        if reason is None:
            if from_cart:
                updated = any(
                    q <= 0 or (sku in catalog and catalog[sku][1] is not None and catalog[sku][1] < q)
                    for sku, q in items
                )
            elif any(
                q <= 0 or (sku in catalog and catalog[sku][1] is not None and q > catalog[sku][1])
                for sku, q in items
            ):
                reason = "stock"
        total = None
        if reason is None:
            if not items or any(sku not in catalog for sku, _ in items):
                reason = "no_total"
            else:
                total = sum((catalog[sku][0] * q for sku, q in items), decimal.Decimal(0))
        decoded = decode_body(body)[0] is None
        out[rid] = (
            user_id, reference_id,
            currency if decoded else None,
            from_cart if decoded else None,
            updated,
            total,
            _amount(total, currency) if total is not None else None,
            reason is None,
            reason,
        )
    return out


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_checkout_prepare_matches_python(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    con = duckdb.connect()
    requests = {
        rid: (uid, ref, body)
        for rid, uid, ref, body in con.execute(
            f"SELECT DISTINCT request_id, user_id, reference_id, body FROM '{tables_dir}/checkout_requests.parquet'"
        ).fetchall()
    }
    catalog = {
        sku: (price, stock)
        for sku, price, stock in con.execute(f"SELECT sku, price, stock FROM '{tables_dir}/combinations.parquet'").fetchall()
    }
    want = prepare(requests, catalog)
    got = {
        r.request_id: (
            r.user_id, r.reference_id, r.currency, r.from_cart, r.updated_cart,
            None if r.total is None else r.total.normalize(), r.amount, r.accepted, r.reason,
        )
        for r in checkout.checkout_prepare(spark, tables_dir).collect()
    }
    want = {k: v[:5] + ((None if v[5] is None else v[5].normalize()),) + v[6:] for k, v in want.items()}
    assert got == want


def _settle_model(calls, users, orders, catalog):
    """calls: distinct rows (capture_id, ts, user_id, order_id, reference_id, body, response)."""
    from .test_ingest import _captures, _load, _plain, _route
    from .test_inventory import sequential

    recorded = {o for o, provider in orders if provider == "paypal"}
    settled_ids = set()
    out = {}
    to_stock = []
    for cid, ts, uid, order_id, ref, body, response in sorted(calls, key=lambda c: (c[1], c[0])):
        doc = _load(response)
        doc = doc if isinstance(doc, dict) else None
        status, issue, route = _route(doc)
        reason = None
        dec = decode_body(body)
        caps = _captures(doc) if doc else []
        nets = []
        for c in caps:
            b = c.get("seller_receivable_breakdown") if isinstance(c, dict) else None
            n = b.get("net_amount") if isinstance(b, dict) else None
            v = n.get("value") if isinstance(n, dict) else None
            nets.append(_plain(v if isinstance(v, str) else (str(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)))
        if doc is None:
            reason = "bad_response"
        elif route != "settle":
            reason = "not_completed"
        elif not ref:
            reason = "no_reference"
        elif uid not in users:
            reason = "unknown_user"
        elif dec[0] is not None:
            reason = "bad_currency"
        elif not caps:
            reason = "no_captures"
        elif any(n is None for n in nets):
            reason = "bad_amount"
        elif not order_id:
            reason = "no_order_id"
        elif order_id in recorded or order_id in settled_ids:
            reason = "duplicate"
        if reason is None:
            settled_ids.add(order_id)
            places = {"USD": "0.01", "COP": "0.001"}[dec[1]]
            total = sum((n.quantize(decimal.Decimal(places), rounding=decimal.ROUND_HALF_UP) for n in nets), decimal.Decimal(0))
            ids = [c.get("id") if isinstance(c, dict) else None for c in caps]
            out[cid] = ["settled", None, order_id, total.normalize(), ids, None]
            to_stock.append((cid, ts, dec[3]))
        else:
            outcome = "retry" if issue == "INSTRUMENT_DECLINED" else "failed"
            out[cid] = [outcome, reason, order_id, None, None, None]
    decisions, _ = sequential(to_stock, {sku: stock for sku, (_, stock) in catalog.items()})
    for cid, (applied, _) in decisions.items():
        out[cid][5] = applied
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_checkout_settle_matches_python(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    con = duckdb.connect()
    calls = con.execute(
        f"SELECT DISTINCT capture_id, ts, user_id, order_id, reference_id, body, response FROM '{tables_dir}/capture_calls.parquet'"
    ).fetchall()
    users = {u for (u,) in con.execute(f"SELECT id FROM '{tables_dir}/users.parquet'").fetchall()}
    orders = con.execute(f"SELECT order_id, payment_provider FROM '{tables_dir}/store_orders.parquet'").fetchall()
    catalog = {
        sku: (price, stock)
        for sku, price, stock in con.execute(f"SELECT sku, price, stock FROM '{tables_dir}/combinations.parquet'").fetchall()
    }
    want = _settle_model(calls, users, orders, catalog)
    got = {
        r.capture_id: (
            r.outcome, r.reason, r.order_id, None if r.total is None else r.total.normalize(),
            r.capture_ids, r.stock_applied,
        )
        for r in checkout.checkout_settle(spark, tables_dir).collect()
    }
    assert got == want


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_orders_create_matches_python(spark, data_root, data_set):
    from .test_ingest import _captures, _load, _plain, _route

    tables_dir = f"{data_root}/{data_set}"
    con = duckdb.connect()
    calls = con.execute(
        f"SELECT DISTINCT capture_id, ts, user_id, order_id, body, response FROM '{tables_dir}/capture_calls.parquet'"
    ).fetchall()
    users = {u for (u,) in con.execute(f"SELECT id FROM '{tables_dir}/users.parquet'").fetchall()}
    orders = con.execute(f"SELECT id, order_id, payment_provider FROM '{tables_dir}/store_orders.parquet'").fetchall()
    recorded = {o for _, o, p in orders if p == "paypal"}
    top = max(i for i, _, _ in orders)
    want, taken, accepted = {}, set(), []
    for cid, ts, uid, order_id, body, response in sorted(calls, key=lambda c: (c[1], c[0])):
        doc = _load(response)
        if not isinstance(doc, dict) or _route(doc)[2] != "settle":
            continue
        reason, currency, _, items = decode_body(body)
        caps = _captures(doc)
        nets = []
        for c in caps:
            b = c.get("seller_receivable_breakdown") if isinstance(c, dict) else None
            n = b.get("net_amount") if isinstance(b, dict) else None
            v = n.get("value") if isinstance(n, dict) else None
            nets.append(_plain(v if isinstance(v, str) else None))
        total = None
        if reason is None and caps and all(n is not None for n in nets):
            places = {"USD": "0.01", "COP": "0.001"}[currency]
            total = sum((n.quantize(decimal.Decimal(places), rounding=decimal.ROUND_HALF_UP) for n in nets), decimal.Decimal(0))
        payer = doc.get("payer") if isinstance(doc.get("payer"), dict) else {}
        payer_id = payer.get("payer_id")
        if reason is not None:
            why = "bad_currency"
        elif not items:
            why = "no_items"
        elif not payer_id:
            why = "no_payer"
        elif uid not in users:
            why = "unknown_user"
        elif total is None or total <= 0:
            why = "bad_total"
        elif order_id in recorded or order_id in taken:
            why = "duplicate"
        else:
            why = None
            taken.add(order_id)
            accepted.append(cid)
        want[cid] = (order_id, why is None, why)
    new_ids = {cid: top + i for i, cid in enumerate(accepted, 1)}
    want = {cid: v + (new_ids.get(cid),) for cid, v in want.items()}
    got = {r.capture_id: (r.order_id, r.accepted, r.reason, r.new_id) for r in checkout.orders_create(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_outcomes_and_funnel_agree_with_their_parts(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    prepared = {r.request_id: r for r in checkout.checkout_prepare(spark, tables_dir).collect()}
    matches = {r.capture_id: r for r in checkout.stream_checkout_match(spark, tables_dir).collect()}
    paid = {m.request_id: m.capture_id for m in matches.values() if m.status == "matched"}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    calls = con.execute(f"SELECT DISTINCT capture_id, ts, reference_id FROM '{tables_dir}/capture_calls.parquet'").fetchall()
    named = {ref for _, _, ref in calls if ref}
    outcomes = {r.request_id: r for r in checkout.checkout_outcomes(spark, tables_dir).collect()}
    assert set(outcomes) == {k for k, v in prepared.items() if v.accepted}
    for rid, o in outcomes.items():
        want = "paid" if rid in paid else ("late" if prepared[rid].reference_id in named else "abandoned")
        assert (o.outcome, o.capture_id) == (want, paid.get(rid))
        assert (o.seconds_to_pay is None) == (want != "paid")
    funnel = {r.day: r for r in checkout.checkout_funnel_daily(spark, tables_dir).collect()}
    assert sum(r.requests for r in funnel.values()) == len(prepared)
    assert sum(r.accepted for r in funnel.values()) == len(outcomes)
    assert sum(r.captures for r in funnel.values()) == len({c for c, _, _ in calls})
    settled = [r for r in checkout.checkout_settle(spark, tables_dir).collect() if r.outcome == "settled"]
    assert sum(r.settled for r in funnel.values()) == len(settled)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_item_checks_and_rounded_totals_match_python(spark, data_root, data_set):
    from shopspark.plans import pricing

    tables_dir = f"{data_root}/{data_set}"
    con = duckdb.connect()
    requests = con.execute(f"SELECT DISTINCT request_id, body FROM '{tables_dir}/checkout_requests.parquet'").fetchall()
    catalog = {
        sku: (price, stock)
        for sku, price, stock in con.execute(f"SELECT sku, price, stock FROM '{tables_dir}/combinations.parquet'").fetchall()
    }
    checks, totals = {}, {}
    for rid, body in requests:
        reason, currency, _, items = decode_body(body)
        if reason is not None:
            continue
        fail = None
        for pos, (sku, q) in enumerate(items, 1):
            stock = catalog.get(sku, (None, None))[1]
            why = "non_positive" if q <= 0 else ("over_stock" if stock is not None and stock < q else None)
            if why:
                fail = (False, pos, sku, why)
                break
        checks[rid] = fail or (True, None, None, None)
        if not items:
            totals[rid] = (currency, None, "empty")
        elif any(sku not in catalog for sku, _ in items):
            totals[rid] = (currency, None, "unknown_sku")
        else:
            places = {"USD": "0.01", "COP": "0.001"}[currency]
            total = sum(
                (catalog[sku][0].quantize(decimal.Decimal(places), rounding=decimal.ROUND_HALF_UP) * q for sku, q in items),
                decimal.Decimal(0),
            )
            totals[rid] = (currency, total.normalize(), None)
    got_checks = {
        r.request_id: (r.passes, r.failed_pos, r.failed_sku, r.reason)
        for r in pricing.stock_check_items(spark, tables_dir).collect()
    }
    got_totals = {
        r.request_id: (r.currency, None if r.total is None else r.total.normalize(), r.reason)
        for r in pricing.request_totals_rounded(spark, tables_dir).collect()
    }
    assert got_checks == checks
    assert got_totals == totals


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_cart_repair_reports_match_python(spark, data_root, data_set):
    from shopspark.plans import cart_changes

    tables_dir = f"{data_root}/{data_set}"
    con = duckdb.connect()
    requests = con.execute(f"SELECT DISTINCT request_id, user_id, body FROM '{tables_dir}/checkout_requests.parquet'").fetchall()
    stock = dict(con.execute(f"SELECT sku, stock FROM '{tables_dir}/combinations.parquet'").fetchall())
    want = {}
    for rid, uid, body in requests:
        reason, _, from_cart, items = decode_body(body, any_currency=True)
        if reason is not None or not from_cart or uid is None:
            continue
        n_qty = sum(1 for _, q in items if q <= 0)
        n_stock = sum(1 for sku, q in items if q > 0 and stock.get(sku) is not None and stock[sku] < q)
        msg = f"encountered errors, error_stock: {n_stock}, error_item_quantity: {n_qty}" if n_qty + n_stock else ""
        want[rid] = (uid, n_qty + n_stock > 0, msg)
    got = {r.request_id: (r.user_id, r.updated_cart, r.message) for r in cart_changes.cart_repair(spark, tables_dir).collect()}
    assert got == want


def test_settlement_tells_the_route_of_every_call(spark):
    # Made-up replies: completed, declined, refused and unreadable.
    replies = ['{"status":"COMPLETED"}', '{"details":[{"issue":"INSTRUMENT_DECLINED"}]}', '{"details":[{"issue":"OTHER"}]}', "{"]
    names = CAPTURE_CALLS.fieldNames()
    calls = [tuple({"capture_id": i, "response": reply}.get(name) for name in names) for i, reply in enumerate(replies)]
    tables = [spark.createDataFrame([], schema) for schema in (USERS, COMBINATIONS, STORE_ORDERS)]
    settled, _ = checkout_settle(spark.createDataFrame(calls, CAPTURE_CALLS), *tables, with_stock=False)
    assert [r.route for r in settled.orderBy("capture_id").collect()] == ["settle", "retry", "failed", "failed"]
