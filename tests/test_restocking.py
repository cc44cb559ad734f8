"""Reports on what customers can't buy, and on orders to hold, against plain-Python readings of the same rules."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from shopspark.operators import recommending
from shopspark.operators.lateness import late_commands
from shopspark.plans import cart_changes, catalog, checkout, ingest
from shopspark.sources.tables import Tables

DATA_SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_sellable_skus(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    t = Tables(spark, tables_dir)
    names = {p.id: p.name for p in t.products.collect()}
    named = {r.sku: int(n[1]) for r in t.combinations.collect() if (n := re.search(r"-([0-9]+)\Z", r.sku)) and int(n[1]) < 2**63}
    options, variants, skus = defaultdict(set), set(), defaultdict(dict)
    for v in t.variants.collect():
        variants.add(v.product_id)
        options[v.product_id] |= {(o.variant_id, o.id) for o in v.options or [] if o}
    combinations = t.combinations.collect()
    for c in combinations:
        skus[c.product_id][c.sku] = frozenset((o.variant_id, o.id) if o else (None, None) for o in c.options or [])

    def reason(c):
        own, choice = skus[c.product_id], skus[c.product_id][c.sku]
        order = sorted(own, key=str.encode)
        selected = (
            all(None not in o and o in options[c.product_id] for o in choice)
            and len({v for v, _ in choice}) == len(choice)
            and not any(s.encode() > c.sku.encode() and own[s] == choice for s in own)
        )
        page = bool(names.get(c.product_id)) and c.product_id in variants
        if c.product_id not in names:
            return "no_product"
        if named.get(c.sku) != c.product_id:
            return "bad_sku"
        if c.sku != order[0] and not (page and (c.sku == order[-1] or selected)):
            return "not_offered"
        return "out_of_stock" if c.stock is not None and c.stock <= 0 else None

    found = catalog.sellable_skus(spark, tables_dir).collect()
    assert Counter(map(tuple, found)) == Counter((c.sku, c.product_id, reason(c)) for c in combinations)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_unmet_demand(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    t = Tables(spark, tables_dir)
    stock = {c.sku: c.stock for c in t.combinations.collect()}
    wanted, users = defaultdict(Counter), defaultdict(set)

    def count(sku, place, user):
        wanted[sku][place] += 1
        users[sku] |= {user} - {None}

    for r in cart_changes.cart_replay_outcomes(spark, tables_dir).collect():
        if r.reason == "over_stock" and r.sku in stock:
            count(r.sku, 0, r.user_id)
    for r in ingest.order_requests_ingest(spark, tables_dir).where("valid").collect():
        for sku in {i["sku"] for i in r["items"] if stock.get(i.sku) is not None and i.quantity > stock[i.sku]}:
            count(sku, 1, r.user_id)
    calls, left = {c.capture_id: c for c in t.capture_calls.collect()}, dict(stock)
    settled = checkout._settled(t)[0].where("outcome = 'settled'").collect()
    for r in sorted(settled, key=lambda r: (calls[r.capture_id].ts, r.capture_id)):
        need = Counter()
        for i in r["items"]:
            need[i.sku] += i.quantity
        for sku, n in need.items():
            if left.get(sku) is not None and r.stock_applied:
                left[sku] -= n
            elif left.get(sku) is not None and n > left[sku]:
                count(sku, 2, r.user_id)
    found = checkout.unmet_demand(spark, tables_dir).collect()
    assert set(map(tuple, found)) == {(sku, *(n[i] for i in range(3)), len(users[sku])) for sku, n in wanted.items()}


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_orders_to_hold(spark, data_root, data_set):
    tables_dir = f"{data_root}/{data_set}"
    t = Tables(spark, tables_dir)
    currencies = {c.sku: c.currency for c in t.combinations.collect()}
    bodies = {r.request_id: r["items"] for r in ingest.order_requests_ingest(spark, tables_dir).collect()}
    checkouts, captures = {}, defaultdict(list)
    for r in checkout.checkout_prepare(spark, tables_dir).where("accepted").orderBy("request_id").collect():
        checkouts.setdefault(r.reference_id, r)
    for r in ingest.captures_ingest(spark, tables_dir).where("capture_pos IS NOT NULL").collect():
        captures[r.capture_id].append(r)

    def quantities(items):
        total = Counter()
        for i in items:
            total[i.sku] += i.quantity
        return {sku: n for sku, n in total.items() if n}

    expected = set()
    for call in checkout._settled(t)[0].where("outcome = 'settled'").collect():
        amounts = [c.amount for c in captures[call.capture_id]]
        paid, due, c = None if None in amounts else sum(amounts), None, checkouts.get(call.reference_id)
        if c is None:
            issue = "no_checkout"
        else:
            due = Decimal(c.amount)
            money = {x.currency_code for x in captures[call.capture_id]} | {currencies[i.sku] for i in bodies[c.request_id]}
            issue = (
                "other_user" if c.user_id != call.user_id
                else "other_items" if quantities(call["items"]) != quantities(bodies[c.request_id])
                else "wrong_currency" if money != {c.currency}
                else "other_amount" if paid != due else None
            )
        expected.add((call.capture_id, c and c.request_id, due, paid, issue))
    found = checkout.orders_verify(spark, tables_dir).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_late_commands_equal_one_at_a_time(spark, data_root, data_set):
    commands = ingest.cart_commands_ingest(spark, f"{data_root}/{data_set}")
    newest, total, late = None, 0, Counter()
    for r in sorted(commands.collect(), key=lambda r: r.event_id):
        total += r.valid
        for delay in (1, 10, 60, 1440):
            late[delay] += bool(r.valid and newest and (newest - r.ts).total_seconds() > 60 * delay)
        newest = max(newest or r.ts, r.ts)
    found = late_commands(commands, (1, 10, 60, 1440)).collect()
    assert set(map(tuple, found)) == {(delay, total, late[delay]) for delay in (1, 10, 60, 1440)}


def test_recommendations(spark):
    """Invented shop: products 1 and 2 are ordered together, as are 3 and 4; user 9 is new."""
    frame = spark.createDataFrame
    orders = frame([(n, n, [(f"S-{p}", 1) for p in ((1, 2) if n % 2 else (3, 4))]) for n in range(1, 7)] + [(7, 7, [("S-1", 1)])],
                   "id long, user_id long, cart_items array<struct<sku string, quantity int>>")
    found = recommending.user_recommendations(
        frame([(n,) for n in (1, 7, 8, 9)], "id long"), orders, frame([(f"S-{p}", p) for p in range(1, 5)], "sku string, product_id long"),
        frame([(1, 8)], "id long, user_id long"), frame([(1, "S-3", 3)], "cart_id long, sku string, product_id long"),
        frame([], "id long, user_id long"), frame([], "id long, favorites_id long, product_id long"), top=2,
    ).collect()
    pages = defaultdict(list)
    for r in sorted(found):
        pages[r.user_id].append(r.product_id)
    assert pages == {1: [3, 4], 7: [2, 3], 8: [4, 1], 9: [1, 3]}
