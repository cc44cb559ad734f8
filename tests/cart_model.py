"""A sequential, one-command-at-a-time model of the cart rules, for checking the folds."""

from __future__ import annotations

import duckdb

from shopspark.operators.sql import reference_sql


def load(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["cart_commands", "carts", "cart_items", "combinations"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cmds = con.execute(
        f"SELECT event_id, ts, user_id, op, sku, product_id, quantity_value FROM ({reference_sql('cart_commands_ingest')}) "
        "WHERE valid ORDER BY ts, event_id"
    ).fetchall()
    carts = con.execute("SELECT id, user_id FROM carts").fetchall()
    items = con.execute("SELECT DISTINCT cart_id, sku, product_id, quantity, created_at FROM cart_items").fetchall()
    combos = {sku: stock for sku, stock in con.execute("SELECT sku, stock FROM combinations").fetchall()}
    return cmds, carts, items, combos


def replay(cmds, carts, items, combos, ops=("add", "set", "remove", "clear")):
    cart_of = {}
    for cid, uid in carts:
        if uid is not None and (uid not in cart_of or cid < cart_of[uid]):
            cart_of[uid] = cid
    lines = {}
    for cid, sku, pid, q, _ in items:
        if cid is None or sku is None:
            continue
        if (cid, sku) in lines:
            lines[(cid, sku)][0] += q
            lines[(cid, sku)][1] = min(lines[(cid, sku)][1], pid)
        else:
            lines[(cid, sku)] = [q, pid]
    outcomes = {}
    for event_id, ts, user_id, op, sku, product_id, q in cmds:
        if op not in ops:
            continue
        cart = cart_of.get(user_id)
        if cart is None:
            outcomes[event_id] = (False, "unknown_user", None)
            continue
        if op in ("add", "set") and sku not in combos:
            outcomes[event_id] = (False, "unknown_sku", None)
            continue
        key = (cart, sku)
        cur = lines[key][0] if key in lines else 0
        if op == "add":
            new = cur + q
            stock = combos[sku]
            if new <= 0:
                outcomes[event_id] = (False, "non_positive", cur)
            elif stock is not None and new > stock:
                outcomes[event_id] = (False, "over_stock", cur)
            else:
                if key in lines:
                    lines[key][0] = new
                else:
                    lines[key] = [new, product_id]
                outcomes[event_id] = (True, None, new)
        elif op == "set":
            if key in lines:
                lines[key][0] = q
            else:
                lines[key] = [q, product_id]
            outcomes[event_id] = (True, None, q)
        elif op == "remove":
            lines.pop(key, None)
            outcomes[event_id] = (True, None, 0)
        elif op == "clear":
            for k in [k for k in lines if k[0] == cart]:
                del lines[k]
            outcomes[event_id] = (True, None, None)
    return outcomes, {k: (v[1], v[0]) for k, v in lines.items()}
