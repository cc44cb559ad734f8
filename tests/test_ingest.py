"""Decoding jobs against straightforward Python decoders of the same documents."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from shopspark.functions import documents as doc
from shopspark.operators.ingest import settle_calls
from shopspark.plans import ingest
from shopspark.schemas import CAPTURE_CALLS

from .compare import canon

DATA_SETS = ["sf0.001", "odd"]


def _rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.replace("{dir}", tables_dir)).fetchall()


class _Dup(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _load(text):
    try:
        return json.loads(text, object_pairs_hook=_no_dupes)
    except (ValueError, _Dup, TypeError):
        return None


def _is_int32(x):
    return isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31


def decode_body(body, any_currency=False):
    """(reason, currency, from_cart, items) as the checkout decoder defines them."""
    d = _load(body)
    bad = ("bad_json", None, None, None)
    if not isinstance(d, dict):
        return bad
    products = d.get("products")
    if products is None:
        products = []
    if not isinstance(products, list):
        return bad
    items = []
    for e in products:
        if e is None:
            items.append(("", 0))
            continue
        if not isinstance(e, dict):
            return bad
        sku = e.get("sku")
        q = e.get("quantity")
        sku = "" if sku is None else sku
        q = 0 if q is None else q
        if not isinstance(sku, str) or not _is_int32(q):
            return bad
        items.append((sku, q))
    currency = d.get("currency")
    currency = "" if currency is None else currency
    from_cart = d.get("fromCart")
    from_cart = False if from_cart is None else from_cart
    if not isinstance(currency, str) or not isinstance(from_cart, bool):
        return bad
    if currency not in ("USD", "COP") and not any_currency:
        return ("bad_currency", None, None, None)
    return (None, currency, from_cart, items)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_order_requests_match_python_decoder(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    raw = _rows(tables_dir, "SELECT DISTINCT request_id, body FROM '{dir}/checkout_requests.parquet'")
    want = {}
    for request_id, body in raw:
        reason, currency, from_cart, items = decode_body(body)
        want[request_id] = (reason, currency, from_cart, None if items is None else [list(i) for i in items])
    got = {
        r.request_id: (r.reason, r.currency, r.from_cart, None if r["items"] is None else [list(i) for i in r["items"]])
        for r in ingest.order_requests_ingest(spark, tables_dir).collect()
    }
    assert got == want


def _walk(doc, steps):
    if doc is None:
        return None, "bad_json"
    cur = doc
    for step in steps:
        if isinstance(step, int):
            if not isinstance(cur, list):
                return None, "not_container"
            if len(cur) <= step:
                return None, "bad_index"
            cur = cur[step]
        else:
            if not isinstance(cur, dict):
                return None, "not_container"
            if step not in cur:
                return None, "missing_key"
            cur = cur[step]
    if not isinstance(cur, str):
        return None, "not_string"
    return cur, None


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_json_extract_matches_python_walk(spark, data_root, data_set):
    from shopspark.operators.ingest import REPLY_PATHS

    tables_dir = f"{data_root}/{data_set}"
    raw = _rows(tables_dir, "SELECT DISTINCT capture_id, response FROM '{dir}/capture_calls.parquet'")
    want = set()
    for capture_id, response in raw:
        doc = _load(response)
        for text, steps in REPLY_PATHS:
            want.add((capture_id, text) + _walk(doc, steps))
    got = {tuple(r) for r in ingest.json_extract(spark, tables_dir).collect()}
    assert got == want


def _plain(text):
    import decimal
    import re

    if not isinstance(text, str) or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    return decimal.Decimal(text)


def _round(x, currency):
    import decimal

    places = {"USD": "0.01", "COP": "0.001"}[currency]
    return x.quantize(decimal.Decimal(places), rounding=decimal.ROUND_HALF_UP)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_capture_net_totals_match_python(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    raw = _rows(tables_dir, "SELECT DISTINCT capture_id, body, response FROM '{dir}/capture_calls.parquet'")
    want = {}
    for capture_id, body, response in raw:
        doc = _load(response)
        if not isinstance(doc, dict) or doc.get("status") != "COMPLETED":
            continue
        reason, currency, _, _ = decode_body(body)
        caps = []
        units = doc.get("purchase_units")
        for u in units if isinstance(units, list) else []:
            c = ((u or {}).get("payments") or {}).get("captures") if isinstance(u, dict) else None
            caps.extend(c if isinstance(c, list) else [])
        nets = []
        for c in caps:
            v = c.get("seller_receivable_breakdown", {}) if isinstance(c, dict) else {}
            v = ((v or {}).get("net_amount") or {}).get("value") if isinstance(v, dict) else None
            nets.append(_plain(v if isinstance(v, str) else (str(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)))
        if reason is not None:
            r = "bad_currency"
        elif not caps:
            r = "no_captures"
        elif any(n is None for n in nets):
            r = "bad_amount"
        else:
            r = None
        total = sum((_round(n, currency) for n in nets), start=__import__("decimal").Decimal(0)) if r is None else None
        want[capture_id] = (currency if reason is None else None, len(caps), canon(total), r)
    got = {
        x.capture_id: (x.currency, x.n_captures, canon(x.net_total), x.reason)
        for x in ingest.capture_net_totals(spark, tables_dir).collect()
    }
    assert got == want


def _route(doc):
    status = doc.get("status") if isinstance(doc, dict) else None
    status = status if isinstance(status, str) else None
    details = doc.get("details") if isinstance(doc, dict) else None
    issue = None
    if isinstance(details, list) and details and isinstance(details[0], dict):
        issue = details[0].get("issue") if isinstance(details[0].get("issue"), str) else None
    route = "settle" if status == "COMPLETED" else ("retry" if issue == "INSTRUMENT_DECLINED" else "failed")
    return status, issue, route


def _captures(doc):
    units = doc.get("purchase_units") if isinstance(doc, dict) else None
    out = []
    for u in units if isinstance(units, list) else []:
        payments = u.get("payments") if isinstance(u, dict) else None
        caps = payments.get("captures") if isinstance(payments, dict) else None
        out.extend(caps if isinstance(caps, list) else [])
    return out


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_capture_routes_and_ids_match_python(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    raw = _rows(tables_dir, "SELECT DISTINCT capture_id, response FROM '{dir}/capture_calls.parquet'")
    docs = {cid: _load(resp) for cid, resp in raw}
    want_routes = {cid: _route(d if isinstance(d, dict) else None) for cid, d in docs.items()}
    got_routes = {
        r.capture_id: (r.transaction_status, r.first_issue, r.route) for r in ingest.captures_route(spark, tables_dir).collect()
    }
    assert got_routes == want_routes
    want_ids = {}
    for cid, d in docs.items():
        if want_routes[cid][2] != "settle":
            continue
        caps = _captures(d)
        ids = [c.get("id") if isinstance(c, dict) else None for c in caps]
        want_ids[cid] = (ids or None, None if caps else "no_captures")
    got_ids = {r.capture_id: (r.capture_ids, r.reason) for r in ingest.capture_ids(spark, tables_dir).collect()}
    assert got_ids == want_ids


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_capture_rows_match_python(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    raw = _rows(tables_dir, "SELECT DISTINCT capture_id, response FROM '{dir}/capture_calls.parquet'")
    want = set()
    for cid, resp in raw:
        doc = _load(resp)
        if not isinstance(doc, dict):
            continue
        units = doc.get("purchase_units")
        placed = enumerate(units, 1) if isinstance(units, list) and units else [(None, None)]
        for upos, u in placed:
            payments = u.get("payments") if isinstance(u, dict) else None
            caps = payments.get("captures") if isinstance(payments, dict) else None
            caps = caps if isinstance(caps, list) and caps else [None]
            for cpos, c in enumerate(caps, 1):
                net = None
                if isinstance(c, dict):
                    b = c.get("seller_receivable_breakdown") or {}
                    n = (b.get("net_amount") or {}) if isinstance(b, dict) else {}
                    net = _plain(n.get("value")) if isinstance(n, dict) else None
                    net = None if net is None else round(net, 4)
                want.add((
                    cid,
                    upos,
                    cpos if c is not None else None,
                    c.get("id") if isinstance(c, dict) else None,
                    canon(net),
                ))
    got = {
        (r.capture_id, r.unit_pos, r.capture_pos, r.capture_key, canon(r.net))
        for r in ingest.captures_ingest(spark, tables_dir).collect()
    }
    assert got == want


def test_documents_are_parsed_once(spark):
    # However many fields are read, a document stands in the plan in the two forms that one parse needs.
    calls = spark.createDataFrame([], CAPTURE_CALLS)
    plan = calls.select(doc.decode_order_body(F.col("body")).alias("d"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("parse_json(") == 2


def test_conditions_on_a_reply_do_not_parse_it_again(spark):
    # The route is a condition on the parsed reply. Reply and body are parsed once each, in the two forms that a parse needs.
    calls = settle_calls(spark.createDataFrame([], CAPTURE_CALLS)).select("capture_id", "d", "net_total")
    assert calls._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 4
