"""Index of the jobs by name, for tooling that runs them generically (tests, timing).

Each job is a function ``(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

from shopspark.plans import accounts, analytics, cart_changes, carts, catalog, checkout, ingest, pricing, quality, users

JOBS = {
    "cart_lines": carts.cart_lines,
    "cart_detail": carts.cart_detail,
    "cart_detail_ranked": carts.cart_detail_ranked,
    "cart_count": carts.cart_count,
    "cart_summary": carts.cart_summary,
    "cart_line_totals": carts.cart_line_totals,
    "stock_check": carts.stock_check,
    "stock_exposure": carts.stock_exposure,
    "product_documents": catalog.product_documents,
    "products_by_id": catalog.products_by_id,
    "products_by_name": catalog.products_by_name,
    "products_page": catalog.products_page,
    "product_cards": catalog.product_cards,
    "catalog_browse": catalog.catalog_browse,
    "sku_assign": catalog.sku_assign,
    "sku_resolve": catalog.sku_resolve,
    "price_list": catalog.price_list,
    "sku_images": catalog.sku_images,
    "catalog_options_export": catalog.catalog_options_export,
    "cart_commands_ingest": ingest.cart_commands_ingest,
    "quantities_normalize": ingest.quantities_normalize,
    "order_requests_ingest": ingest.order_requests_ingest,
    "captures_ingest": ingest.captures_ingest,
    "captures_route": ingest.captures_route,
    "capture_net_totals": ingest.capture_net_totals,
    "capture_ids": ingest.capture_ids,
    "json_extract": ingest.json_extract,
    "request_totals": pricing.request_totals,
    "request_totals_rounded": pricing.request_totals_rounded,
    "stock_check_items": pricing.stock_check_items,
    "buy_now_quote": pricing.buy_now_quote,
    "sku_units_sold": analytics.sku_units_sold,
    "order_revenue_daily": analytics.order_revenue_daily,
    "capture_fee_summary": analytics.capture_fee_summary,
    "order_id_repeats": analytics.order_id_repeats,
    "user_order_history": analytics.user_order_history,
    "cart_activity_daily": analytics.cart_activity_daily,
    "sku_reach_approx": analytics.sku_reach_approx,
    "cart_value_quantiles": analytics.cart_value_quantiles,
    "user_profiles": users.user_profiles,
    "cart_replay": cart_changes.cart_replay,
    "cart_add": cart_changes.cart_add,
    "cart_add_with_item": cart_changes.cart_add_with_item,
    "cart_set_quantity": cart_changes.cart_set_quantity,
    "cart_remove": cart_changes.cart_remove,
    "cart_clear": cart_changes.cart_clear,
    "cart_repair": cart_changes.cart_repair,
    "stock_decrement": checkout.stock_decrement,
    "orders_create": checkout.orders_create,
    "tables_append": checkout.tables_append,
    "checkout_prepare": checkout.checkout_prepare,
    "payment_requests_export": checkout.payment_requests_export,
    "checkout_settle": checkout.checkout_settle,
    "stream_checkout_match": checkout.stream_checkout_match,
    "checkout_outcomes": checkout.checkout_outcomes,
    "checkout_funnel_daily": checkout.checkout_funnel_daily,
    "tables_ingest": quality.tables_ingest,
    "column_violations": quality.column_violations,
    "key_violations": quality.key_violations,
    "fk_orphans": quality.fk_orphans,
    "data_quality_audit": quality.data_quality_audit,
    "sql_functions": users.sql_functions,
    "favorite_products": analytics.favorite_products,
    "bought_together": analytics.bought_together,
    "cart_replay_outcomes": cart_changes.cart_replay_outcomes,
    "cart_set_checked": cart_changes.cart_set_checked,
    "store_replay": checkout.store_replay,
    "checkout_settle_orders": checkout.checkout_settle_orders,
    "payments_reconcile": checkout.payments_reconcile,
    "delivery_manifest": checkout.delivery_manifest,
    "snapshot_clean": quality.snapshot_clean,
    "sign_in_sessions": accounts.sign_in_sessions,
    "accounts_merge": accounts.accounts_merge,
    "sellable_skus": catalog.sellable_skus,
    "orders_verify": checkout.orders_verify,
    "unmet_demand": checkout.unmet_demand,
    "user_recommendations": analytics.user_recommendations,
}
