"""Reference SQL stating what a query returns, for checking the Spark jobs.

Each ``sql/<name>.sql`` file is one DuckDB statement over the raw tables,
registered as views under their table names. It follows the same cleaning and
rounding rules as the job, so comparing the two catches planning mistakes; the
rules themselves are tested against literal values.
"""

from __future__ import annotations

from importlib import resources

# Streaming jobs whose final table equals the result of a batch job.
SAME_RESULT = {
    "stream_clean_order_lines": "clean_order_lines",
    "stream_clean_deliveries": "clean_deliveries",
    "stream_courier_success": "delivery_success_rate",
    "stream_customer_spend": "customer_spend",
    "stream_delivered_revenue": "revenue",
}

# Report jobs: one (result, n_rows) row per listed result, in this order.
REPORTS = {
    "loyalty_report": [
        "customer_spend", "visit_days", "first_purchases", "top_products",
        "top_customer_products", "favourite_products", "first_after_join",
        "purchases_before_join", "last_before_join", "spend_before_join",
        "loyalty_points", "member_points", "promo_points", "membership_ledger",
        "ranked_ledger"],
    "delivery_report": [
        "items_ordered", "unique_customers", "unique_orders", "successful_deliveries",
        "customer_distance_whole", "customer_product_counts", "largest_order",
        "largest_delivered_order", "orders_with_changes", "orders_without_changes",
        "delivered_change_counts", "delivered_by_product", "delivered_with_both_changes",
        "volume_by_hour", "volume_by_weekday", "signups_by_iso_week", "signups_by_period",
        "avg_pickup_minute", "avg_pickup_wait", "order_prep_times", "prep_time_correlation",
        "customer_distance", "duration_spread", "delivery_speed", "delivery_success_rate",
        "standard_ingredients", "extra_counts", "exclusion_counts", "order_item_labels",
        "revenue", "revenue_with_surcharge", "revenue_with_extras"],
}


def _files() -> list[str]:
    folder = resources.files("orderlens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(set(_files()) | set(SAME_RESULT) | set(REPORTS))


def _file(name: str) -> str:
    return (resources.files("orderlens.plans") / "sql" / f"{name}.sql").read_text()


def sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    if name in SAME_RESULT:
        return _file(SAME_RESULT[name])
    if name in REPORTS:
        parts = [f"SELECT '{r}' AS result, CAST(count(*) AS BIGINT) AS n_rows FROM (\n{_file(r)}\n)"
                 for r in REPORTS[name]]
        return "\nUNION ALL\n".join(parts)
    return _file(name)
