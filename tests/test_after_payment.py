"""Sessions, payment work lists and delivery addresses against plain-Python readings of the same rules."""

import json

import pytest

from shopspark.plans import accounts, checkout, ingest
from shopspark.sources.tables import Tables
from .test_ingest import _load

DATA_SETS = ["sf0.001", "odd"]


def plain_sessions(t):
    """One session per sign-in, taken one after the other."""
    users, lists = {}, []
    for u in sorted(t.users.where("email IS NOT NULL").collect(), key=lambda u: u.id, reverse=True):
        users[u.email] = [u.id, u.name, u.created_at, None, None]
    for table in (t.carts, t.favorites):
        lists.append({r.user_id: r.id for r in sorted(table.collect(), key=lambda r: r.id, reverse=True)})
    for user in users.values():
        user[3:] = [own.get(user[0]) for own in lists]
    top = [df.agg({"id": "max"}).first()[0] for df in (t.users, t.carts, t.favorites)]
    for s in sorted({tuple(r) for r in t.sign_ins.collect()}, key=lambda r: (r[1], r[0])):
        sign_in_id, ts, text = s
        claims = _load(text)
        named = [claims.get(c) for c in ("name", "email", "picture")] if isinstance(claims, dict) else [None]
        reason, created, user = None, False, None
        if not all(isinstance(c, str) for c in named):
            reason = "bad_claims"
        elif named[1] == "":
            reason = "no_email"
        elif named[1] in users:
            user = users[named[1]]
            reason = "missing_cart" if user[3] is None else "missing_favorites" if user[4] is None else None
        elif named[0] == "":
            reason = "no_name"
        else:
            top = [i + 1 for i in top]
            user = users[named[1]] = [top[0], named[0], ts, *top[1:]]
            created = True
        if reason:
            yield (sign_in_id, *[None] * 8, False, reason)
        else:
            yield (sign_in_id, user[0], user[1], named[1], user[2], user[3], user[4], named[2], "google", created, None)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_sessions_equal_one_sign_in_at_a_time(spark, data_root, data_set):
    found = accounts.sign_in_sessions(spark, f"{data_root}/{data_set}").collect()
    assert sorted(map(tuple, found)) == sorted(plain_sessions(Tables(spark, f"{data_root}/{data_set}")))


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_addresses_come_from_the_latest_readable_document(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    latest = {}
    for detail_id, ts, order_id, text in sorted({tuple(r) for r in Tables(spark, tables_dir).order_details.collect()}, key=lambda r: (r[1], r[0])):
        document = _load(text)
        if isinstance(document, dict):
            latest[order_id] = document

    def at(value, *path):
        for key in path:
            value = value[key] if isinstance(value, list) and value[key:] else value.get(key) if isinstance(value, dict) else None
        return value

    settled = checkout.checkout_settle(spark, tables_dir).where("outcome = 'settled'").collect()
    found = {r.capture_id: r for r in checkout.delivery_manifest(spark, tables_dir).collect()}
    assert set(found) == {r.capture_id for r in settled}
    for call in settled:
        shipping = at(latest.get(call.order_id), "purchase_units", 0, "shipping")
        names = ["address_line_1", "admin_area_2", "admin_area_1", "postal_code", "country_code"]
        address = [v if isinstance(v, str) else None for v in (at(shipping, "name", "full_name"), *(at(shipping, "address", n) for n in names))]
        whole = all((address[i] or "").strip(" ") for i in (0, 1, 2, 5))
        status = "no_document" if call.order_id not in latest else "ready" if whole else "incomplete"
        row = found[call.capture_id]
        assert (*row[3:9], row.status) == (*address, status), json.dumps(latest.get(call.order_id))


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_payments_to_give_back(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    t = Tables(spark, tables_dir)
    calls = {r.capture_id: r for r in t.capture_calls.collect()}
    outcomes = {r.capture_id: r for r in checkout.checkout_settle(spark, tables_dir).collect()}
    to_settle = {r.capture_id for r in ingest.captures_route(spark, tables_dir).collect() if r.route == "settle"}
    seen = {reference for r in t.store_orders.collect() for reference in r.reference_ids or []}
    issues = {}
    for call in sorted(calls.values(), key=lambda c: (c.ts, c.capture_id)):
        outcome = outcomes[call.capture_id]
        settled = outcome.outcome == "settled"
        issues[call.capture_id] = (
            "no_order" if not settled else "paid_twice" if call.reference_id in seen else None if outcome.stock_applied else "no_stock"
        )
        seen |= {call.reference_id} if settled else set()
    expected = {
        (r.capture_id, r.unit_pos, r.capture_pos, r.capture_key, calls[r.capture_id].user_id, r.currency_code, r.gross, issues[r.capture_id])
        for r in ingest.captures_ingest(spark, tables_dir).collect()
        if r.capture_pos is not None and r.capture_id in to_settle
    }
    found = checkout.payments_reconcile(spark, tables_dir).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
