"""Streams on small hand-built logs: repeated deliveries, late commands and restarts."""

import datetime as dt
from decimal import Decimal

from shopspark.schemas import CAPTURE_CALLS, CART_COMMANDS, CART_ITEMS, CARTS, COMBINATIONS
from shopspark.streaming import cart_state, checkout, commands


def _deliver(spark, rows, folder):
    spark.createDataFrame(rows, CART_COMMANDS).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_keeps_late_commands_and_drops_repeats_across_a_restart(spark, tmp_path):
    # Made-up commands for the test.
    t0 = dt.datetime(2025, 3, 1, 10, 0)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(spark, [
        (1, t0, 7, "add", "A-1", "2"),
        (2, t0 + dt.timedelta(days=9), 7, "set", "A-1", "5"),
    ], src)
    commands.run_command_ingest(spark, src, out, ck)
    _deliver(spark, [
        (3, t0 - dt.timedelta(days=5), 7, "add", "A-1", "1"),   # two weeks late
        (2, t0 + dt.timedelta(days=9), 7, "set", "A-1", "5"),   # repeated delivery
        (1, t0, 7, "add", "A-1", "2"),                          # repeated days later
        (4, t0 + dt.timedelta(hours=2), 5, "add", "A-1", "x"),
    ], src)
    commands.run_command_ingest(spark, src, out, ck)
    rows = sorted((r.event_id, r.valid, r.reason) for r in commands.ingested_commands(spark, out).collect())
    assert rows == [(1, True, None), (2, True, None), (3, True, None), (4, False, "bad_quantity")]
    assert [r.quantity for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["x"]


def test_late_commands_are_counted(spark, tmp_path):
    # Made-up commands and carts for the test.
    t0 = dt.datetime(2025, 3, 1, 10, 0)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    carts = spark.createDataFrame([(1, 7)], CARTS)
    lines = spark.createDataFrame([], CART_ITEMS)
    catalog = spark.createDataFrame([], COMBINATIONS)

    def run():
        cart_state.run_cart_state(spark, src, carts, lines, catalog, f"{out}/carts", f"{out}/ck1", "1 hour")
        return commands.run_sku_demand(spark, src, f"{out}/demand", f"{out}/ck2", f"{out}/late", "1 hour")

    _deliver(spark, [(1, t0, 7, "add", "A-1", "2"), (2, t0 + dt.timedelta(hours=9), 7, "add", "A-1", "5")], src)
    assert run() == 0
    _deliver(spark, [(3, t0, 7, "add", "A-1", "1"), (4, t0, 7, "remove", "A-1", None), (5, t0 + dt.timedelta(hours=9), 7, "add", "A-1", "1")], src)
    assert run() == 2
    assert cart_state.latest_cart_state(spark, f"{out}/carts")[1].first().dropped == 2


def test_calls_behind_the_watermark_are_still_decided(spark, tmp_path):
    # Made-up checkouts and calls for the test.
    t0 = dt.datetime(2025, 3, 1, 10, 0)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    checkouts = spark.createDataFrame([(1, "a", t0), (2, "b", t0)], "request_id long, reference_id string, ts timestamp")

    def deliver(*calls):
        rows = [{"capture_id": i, "ts": t0 + dt.timedelta(minutes=m), "reference_id": ref, "order_id": f"o{i}", "user_id": 7} for i, m, ref in calls]
        names = CAPTURE_CALLS.fieldNames()
        rows = [tuple(r.get(n) for n in names) for r in rows]
        spark.createDataFrame(rows, CAPTURE_CALLS).write.mode("append").parquet(src)
        checkout.run_checkout_match(spark, src, checkouts, out, ck, "1 hour")
        return {r.capture_id: (r.request_id, r.status) for r in checkout.matched_calls(spark, out).collect()}

    assert deliver((1, 5, "a"), (2, 60 * 24 * 3, "none"))[1] == (1, "matched")
    got = deliver((3, 6, "a"), (4, 7, "b"), (5, 8, "b"), (6, 30, "b"), (7, 9, "zzz"), (1, 5, "a"), (8, 60 * 24 * 3, "none"))
    assert got == {
        1: (1, "matched"), 2: (None, "unknown"), 3: (None, "used"), 4: (2, "matched"), 5: (None, "used"),
        6: (None, "expired"), 7: (None, "unknown"), 8: (None, "unknown"),
    }


def test_a_checkout_is_used_once_across_micro_batches_and_retries(spark, tmp_path):
    # Made-up checkouts and calls for the test; calls with the reference "none" only move the watermark.
    t0 = dt.datetime(2025, 3, 1, 10, 0)
    checkouts = spark.createDataFrame([(1, "a", t0), (2, "b", t0), (3, "", t0)], "request_id long, reference_id string, ts timestamp")

    def batch(number, *calls):
        rows = [(i, ref, t0 + dt.timedelta(minutes=m)) for i, m, ref in calls]
        rows = spark.createDataFrame(rows, "capture_id long, reference_id string, ts timestamp")
        decided = checkout.decide_calls(spark, rows, number, checkouts, str(tmp_path / "state"), "5 minutes")
        return {(r.capture_id, r.request_id, r.status) for r in decided.collect()}

    assert batch(0, (1, 4, "a"), (2, 3, "a"), (3, 16, "b"), (4, 1, ""), (5, 9, "none")) == {
        (3, None, "expired"), (4, None, "unknown"), (5, None, "unknown"),
    }
    second = {(2, 1, "matched"), (1, None, "used")}
    assert batch(1, (6, 14, "a"), (7, 12, "b")) == second
    assert batch(1, (6, 14, "a"), (7, 12, "b")) == second
    assert batch(2, (8, 60, "none")) == {(8, None, "unknown")}
    assert batch(3) == {(6, None, "used"), (7, 2, "matched")}
    assert batch(4) == set()


def test_hourly_demand_counts_distinct_users_per_window(spark, tmp_path):
    # Made-up commands for the test; the last one only closes the windows.
    t0 = dt.datetime(2025, 3, 1, 10, 5)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(spark, [
        (1, t0, 7, "add", "A-1", "2"),
        (2, t0 + dt.timedelta(minutes=10), 7, "add", "A-1", "3"),
        (3, t0 + dt.timedelta(minutes=20), 8, "add", "A-1", "1"),
        (4, t0 + dt.timedelta(hours=1), 8, "add", "A-1", "4"),
        (5, t0 + dt.timedelta(minutes=30), 8, "set", "A-1", "9"),
    ], src)
    _deliver(spark, [(6, t0 + dt.timedelta(days=3), None, "close", None, None)], src)
    commands.run_sku_demand(spark, src, out, ck, str(tmp_path / "dropped"), delay="1 hour")
    got = {(r.sku, r.hour_start.hour): (r.adds, r.units, r.users) for r in spark.read.parquet(out).collect()}
    assert got == {("A-1", 10): (3, 6, 2), ("A-1", 11): (1, 4, 1)}


def test_a_retried_micro_batch_changes_all_carts_once(spark, tmp_path):
    # Made-up commands and carts for the test.
    t0 = dt.datetime(2025, 3, 1, 10, 0)
    out = str(tmp_path / "out")
    carts = spark.createDataFrame([(1, 7), (2, 8), (3, 8)], CARTS)
    lines = spark.createDataFrame([(3, "A-1", 1, 4, t0)], "cart_id long, sku string, product_id long, quantity int, created_at timestamp")
    lines = lines.select(*CART_ITEMS.fieldNames())
    catalog = spark.createDataFrame([("A-1", 1, Decimal("2.50"), 9)], "sku string, product_id long, price decimal(18,4), stock int")

    def batch(number, *rows):
        commands = spark.createDataFrame([(i, t0 + dt.timedelta(hours=h), user, "add", "A-1", q) for i, h, user, q in rows], CART_COMMANDS)
        cart_state.update_carts(spark, commands, number, carts, lines, catalog, out, "1 hour")
        emitted = spark.read.schema(cart_state.EMITTED).parquet(f"{out}/batch_id=*") if list((tmp_path / "out").glob("batch_id=*")) else None
        return emitted and {(r.user_id, r.cart_count, r.balance) for r in emitted.collect()}

    assert batch(0, (1, 1, 7, "2"), (2, 1, 8, "3")) is None  # all within the delay
    first = batch(1, (3, 5, 7, "1"))
    assert first == {(7, 2, Decimal("5")), (8, 7, Decimal("17.5"))}
    assert batch(1, (3, 5, 7, "1")) == first
    assert batch(2, (4, 9, 9, "1")) == first | {(7, 3, Decimal("7.5"))}
