"""Delivery jobs: each reads the raw tables under a dataset root and returns a
DataFrame (nothing is collected). ``prepare_delivery_tables`` and
``delivery_report`` also write tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import strip_ws
from orderlens.operators import cleaning, couriers, forecasts, ingredients, orders, pricing, quality, shifts
from orderlens.plans.writing import write_results
from orderlens.session import work_dir
from orderlens.sources.tables import read_raw, read_table, write_table


class DeliveryTables:
    """Clean delivery tables, derived on first use from the raw ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_order_lines(self.raw("customer_orders"))

    @cached_property
    def deliveries(self) -> DataFrame:
        return cleaning.clean_deliveries(self.raw("runner_orders"))

    @cached_property
    def delivery_rows(self) -> DataFrame:
        """Clean courier rows before copies collapse.

        Enough wherever a result depends only on which orders have a
        delivered row, or on a minimum, maximum or distinct count: copies
        change none of those, and skipping the collapse lets the optimizer
        drop the parsing of unused columns.
        """
        return cleaning.delivery_columns(self.raw("runner_orders"))

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """Lines of delivered orders, without order times."""
        return orders.delivered_lines(self.lines, self.delivery_rows).drop("order_time")

    @cached_property
    def prep_times(self) -> DataFrame:
        return couriers.order_prep_times(self.lines, self.delivery_rows)

    @cached_property
    def recipes(self) -> DataFrame:
        return cleaning.clean_recipes(self.raw("pizza_recipes"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("pizza_names"))

    @cached_property
    def toppings(self) -> DataFrame:
        return cleaning.clean_toppings(self.raw("pizza_toppings"))

    @cached_property
    def names(self) -> DataFrame:
        return cleaning.topping_names(self.toppings)

    @cached_property
    def couriers(self) -> DataFrame:
        return cleaning.clean_couriers(self.raw("runners"))

    @cached_property
    def registry(self) -> DataFrame:
        return cleaning.courier_registry(self.couriers)


# Clean tables written by the preparation run, with how each is built. Raw lines of an
# order go to one task, which removes copies; so later counts per order find them together.
CLEAN_TABLES: dict[str, Callable[[DeliveryTables], DataFrame]] = {
    "lines": lambda t: cleaning.clean_order_lines(t.raw("customer_orders").repartition("order_id")),
    "deliveries": lambda t: t.deliveries,
    "recipes": lambda t: t.recipes,
    "products": lambda t: t.products,
    "toppings": lambda t: t.toppings,
    "couriers": lambda t: t.couriers,
}


class WrittenTables(DeliveryTables):
    """Clean delivery tables read back from a folder written by :func:`prepare`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        for name in CLEAN_TABLES:
            self.__dict__[name] = read_table(spark, f"{folder}/{name}")
        self.__dict__["delivery_rows"] = self.__dict__["deliveries"]


def prepare(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the clean delivery tables and the key checks under ``out``.

    Tables are replaced whole, so a rerun writes identical tables; the raw
    tables are only read. Key violations are written beside the tables and
    never stop the run. Returns table_name, n_rows (from the written files).
    """
    t = DeliveryTables(spark, root)
    tables = {name: (lambda build=build: build(t)) for name, build in CLEAN_TABLES.items()}
    written = write_results(spark, tables, out).withColumnRenamed("result", "table_name")
    clean = WrittenTables(spark, out)
    checks = {
        "topping_key_violations": lambda: topping_key_check(t.raw("pizza_toppings")),
        "recipe_topping_orphans": lambda: recipe_topping_check(clean.recipes, t.raw("pizza_toppings")),
    }
    write_results(spark, checks, f"{out}/checks")
    return written


def topping_key_check(raw_toppings: DataFrame) -> DataFrame:
    """topping_id values that are NULL or on several rows of the raw ingredient list."""
    return quality.key_violations(raw_toppings, "topping_id", n_names=F.count_distinct(strip_ws("topping_name")))


def recipe_topping_check(recipes: DataFrame, raw_toppings: DataFrame) -> DataFrame:
    """(pizza_id, topping_id) recipe pairs whose ingredient is not listed."""
    return quality.missing_parents(recipes, raw_toppings, "topping_id").select("pizza_id", "topping_id")


def prepare_delivery_tables(spark: SparkSession, root: str) -> DataFrame:
    """Whole cleaning run into the shared work folder; one row per table written."""
    return prepare(spark, root, work_dir(spark, "delivery_tables", root))


def _t(spark: SparkSession, root: str) -> DeliveryTables:
    return DeliveryTables(spark, root)


# ------------------------------------------------------------ cleaning jobs

def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Write one clean table to its work folder, replacing an earlier one, and read it back."""
    out = work_dir(spark, f"clean_{name}", root)
    write_table(getattr(_t(spark, root), name), out)
    return read_table(spark, out)


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines as typed lines with id lists; identical lines collapse."""
    return _stored(spark, root, "lines")


def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Raw courier rows as typed deliveries; identical rows collapse."""
    return _stored(spark, root, "deliveries")


def clean_recipes(spark: SparkSession, root: str) -> DataFrame:
    """One row per product and standard ingredient id."""
    return _stored(spark, root, "recipes")


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """One display name per product id."""
    return _stored(spark, root, "products")


# ------------------------------------------------------------- quality jobs

def order_line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines held by two or more raw rows, with their count."""
    lines = cleaning.order_line_columns(read_raw(spark, root, "customer_orders"))
    return quality.duplicate_groups(lines, cleaning.LINE_COLUMNS)


def delivery_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Raw courier rows stored more than once exactly as typed."""
    return quality.duplicate_groups(read_raw(spark, root, "runner_orders"), cleaning.DELIVERY_COLUMNS)


def topping_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Ingredient ids that are NULL or on several rows."""
    return topping_key_check(read_raw(spark, root, "pizza_toppings"))


def recipe_topping_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Recipe ingredients missing from the ingredient list."""
    t = _t(spark, root)
    return recipe_topping_check(t.recipes, t.raw("pizza_toppings"))


def delivery_order_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Order ids with courier rows but no order lines."""
    counts = quality.count_by(read_raw(spark, root, "runner_orders"), "order_id", "n_rows")
    return quality.missing_parents(counts, read_raw(spark, root, "customer_orders"), "order_id")


def orders_missing_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Orders with lines but no courier row yet."""
    raw = read_raw(spark, root, "customer_orders")
    missing = quality.missing_parents(raw, read_raw(spark, root, "runner_orders"), "order_id")
    return missing.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("n_lines"))


def line_product_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Product ids of clean lines that have no product name."""
    t = _t(spark, root)
    counts = quality.count_by(t.lines, "pizza_id", "n_lines")
    return quality.missing_parents(counts, t.raw("pizza_names"), "pizza_id")


def purchase_product_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Product ids bought that the menu does not list."""
    counts = quality.count_by(read_raw(spark, root, "purchases"), "product_id", "n_rows")
    return quality.missing_parents(counts, read_raw(spark, root, "menu"), "product_id")


def member_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Customers with several member rows."""
    members = read_raw(spark, root, "members").select(
        strip_ws("customer_id").alias("customer_id"), "join_date")
    return quality.key_violations(members, "customer_id", n_dates=F.count_distinct("join_date"),
                                  first_join=F.min("join_date")).where("n_rows > 1")


def courier_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Couriers whose registry entries, central and by area, give different registration dates."""
    entries = [read_raw(spark, root, t).select("runner_id", "registration_date") for t in ("runners", "runner_areas")]
    return quality.differing_dates(entries[0].union(entries[1]), "runner_id", "registration_date")


def values_lost_in_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Every stored value that the cleaning of order lines and courier rows discards."""
    return quality.values_lost_in_cleaning(
        read_raw(spark, root, "customer_orders"), read_raw(spark, root, "runner_orders"))


def deliveries_before_registration(spark: SparkSession, root: str) -> DataFrame:
    """Per courier, the deliveries picked up before the registration date."""
    t = _t(spark, root)
    return couriers.deliveries_before_registration(t.delivery_rows, t.registry)


def peak_deliveries_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How many deliveries are under way at each day's busiest moment."""
    return couriers.peak_deliveries_by_day(_t(spark, root).deliveries)


def overlapping_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Orders that one courier was delivering at the same time: joint trips or wrongly entered times."""
    return shifts.overlapping_deliveries(_t(spark, root).delivery_rows)


def courier_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each courier's shifts began and ended, and how much of them was spent delivering."""
    return shifts.courier_shifts(_t(spark, root).deliveries)


def area_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Success and speed of deliveries per home area of the courier at the time."""
    t = _t(spark, root)
    return couriers.area_delivery_report(t.deliveries, t.raw("customer_orders"), t.raw("runner_areas"))


def arrival_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Minutes until arrival of the latest month's orders, estimated from earlier months."""
    t = _t(spark, root)
    return forecasts.arrival_estimates(t.lines, t.delivery_rows)


def ingredient_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Ingredients needed per day in the coming week, and how the last four weeks were forecast."""
    t = _t(spark, root)
    return forecasts.ingredient_demand_forecast(t.lines, t.delivery_rows, t.recipes, t.toppings)


def raw_delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, NULL and sentinel counts per column of the raw courier table."""
    return quality.profile_columns(read_raw(spark, root, "runner_orders"))


def raw_order_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, NULL and sentinel counts per column of the raw order-line table."""
    return quality.profile_columns(read_raw(spark, root, "customer_orders"))


# -------------------------------------------------------------- volume jobs

def items_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Number of clean order lines, cancelled orders included."""
    return orders.items_ordered(_t(spark, root).lines)


def unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Number of different delivery customers."""
    return orders.unique_customers(read_raw(spark, root, "customer_orders"))


def approx_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of different delivery customers (HyperLogLog sketch)."""
    return orders.approx_unique_customers(read_raw(spark, root, "customer_orders"))


def unique_orders(spark: SparkSession, root: str) -> DataFrame:
    """Number of different orders."""
    return orders.unique_orders(read_raw(spark, root, "customer_orders"))


def customer_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per customer and product name."""
    t = _t(spark, root)
    return orders.customer_product_counts(t.lines, t.products)


def largest_order(spark: SparkSession, root: str) -> DataFrame:
    """Most lines in one order, delivered or not."""
    return orders.largest_order(_t(spark, root).lines)


def largest_delivered_order(spark: SparkSession, root: str) -> DataFrame:
    """Most lines in one delivered order."""
    t = _t(spark, root)
    return orders.largest_delivered_order(t.lines, t.delivery_rows)


def orders_with_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, orders with at least one changed line."""
    return orders.orders_with_changes(_t(spark, root).lines)


def orders_without_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, orders with at least one unchanged line."""
    return orders.orders_without_changes(_t(spark, root).lines)


def delivered_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, delivered changed lines against unchanged ones."""
    t = _t(spark, root)
    return orders.delivered_change_counts(t.lines, t.delivery_rows)


def delivered_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines per product name."""
    t = _t(spark, root)
    return orders.delivered_by_product(t.lines, t.delivery_rows, t.products)


def delivered_with_both_changes(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines with both an exclusion and an extra."""
    t = _t(spark, root)
    return orders.delivered_with_both_changes(t.lines, t.delivery_rows)


def volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Lines per hour of day, all dates together."""
    return orders.volume_by_hour(_t(spark, root).lines)


def volume_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Orders and lines per day of the week."""
    return orders.volume_by_weekday(_t(spark, root).lines)


# ------------------------------------------------------------- courier jobs

def successful_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders per courier."""
    return couriers.successful_deliveries(_t(spark, root).delivery_rows)


def customer_distance(spark: SparkSession, root: str) -> DataFrame:
    """Mean distance per customer, weighted by lines, 2 decimals."""
    t = _t(spark, root)
    return couriers.customer_distance(t.lines, t.deliveries)


def customer_distance_whole(spark: SparkSession, root: str) -> DataFrame:
    """Mean distance per customer, weighted by lines, in whole km."""
    t = _t(spark, root)
    return couriers.customer_distance_whole(t.lines, t.deliveries)


def customer_distance_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Mean distance per customer with each order counted once."""
    t = _t(spark, root)
    return couriers.customer_distance_by_order(t.lines, t.deliveries)


def duration_spread(spark: SparkSession, root: str) -> DataFrame:
    """Longest minus shortest delivery duration in minutes."""
    return couriers.duration_spread(_t(spark, root).deliveries)


def delivery_speed(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed in km/h per order and courier."""
    return couriers.delivery_speed(_t(spark, root).deliveries)


def delivery_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Whole percent of each courier's delivery rows not cancelled."""
    return couriers.delivery_success_rate(_t(spark, root).deliveries)


def courier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per registered courier: assigned, delivered, km, speed, success."""
    t = _t(spark, root)
    return couriers.courier_scorecard(t.registry, t.deliveries)


def delivery_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of each courier's durations."""
    return couriers.delivery_duration_percentiles(_t(spark, root).deliveries)


def signups_by_iso_week(spark: SparkSession, root: str) -> DataFrame:
    """Couriers registered per ISO week number, years merged."""
    return couriers.signups_by_iso_week(_t(spark, root).registry)


def signups_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Couriers registered per 7-day period from 2021-01-01."""
    return couriers.signups_by_period(_t(spark, root).registry)


def avg_pickup_minute(spark: SparkSession, root: str) -> DataFrame:
    """Mean clock minute of pickup per courier."""
    return couriers.avg_pickup_minute(_t(spark, root).deliveries)


def avg_pickup_wait(spark: SparkSession, root: str) -> DataFrame:
    """Mean minutes from order to pickup per courier, each order once."""
    t = _t(spark, root)
    return couriers.avg_pickup_wait(t.lines, t.delivery_rows)


def pickup_before_order(spark: SparkSession, root: str) -> DataFrame:
    """Orders picked up before they were placed, a clock or entry error."""
    t = _t(spark, root)
    return couriers.pickup_before_order(t.lines, t.delivery_rows)


def order_prep_times(spark: SparkSession, root: str) -> DataFrame:
    """Per order: first order time, lines and minutes to the first pickup."""
    t = _t(spark, root)
    return couriers.order_prep_times(t.lines, t.delivery_rows)


def prep_time_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of order size and preparation minutes over all orders."""
    return couriers.prep_time_correlation(order_prep_times(spark, root))


def prep_time_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of preparation minutes on order size."""
    return couriers.prep_time_per_item(order_prep_times(spark, root))


# ---------------------------------------------------------- ingredient jobs

def standard_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Each product's recipe as one readable list of names."""
    t = _t(spark, root)
    return ingredients.standard_ingredients(t.recipes, t.names)


def extra_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each ingredient was added as an extra."""
    t = _t(spark, root)
    return ingredients.extra_counts(t.lines, t.names)


def extra_counts_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """How often each ingredient was added, per position in the extras list."""
    t = _t(spark, root)
    return ingredients.extra_counts(t.lines, t.names, by_slot=True)


def exclusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each ingredient was excluded."""
    t = _t(spark, root)
    return ingredients.exclusion_counts(t.lines, t.names)


def exclusion_counts_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """How often each ingredient was excluded, per position in the list."""
    t = _t(spark, root)
    return ingredients.exclusion_counts(t.lines, t.names, by_slot=True)


def most_common_extra(spark: SparkSession, root: str) -> DataFrame:
    """The most added ingredients, ties kept."""
    t = _t(spark, root)
    return ingredients.most_common_extra(t.lines, t.names)


def most_common_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """The most excluded ingredients, ties kept."""
    t = _t(spark, root)
    return ingredients.most_common_exclusion(t.lines, t.names)


def ingredient_usage(spark: SparkSession, root: str) -> DataFrame:
    """Ingredients used in delivered items: recipe minus exclusions, plus extras."""
    t = _t(spark, root)
    return ingredients.ingredient_usage(t.lines, t.delivery_rows, t.recipes, t.names)


def order_item_labels(spark: SparkSession, root: str) -> DataFrame:
    """One readable label per order line: product, exclusions, extras."""
    t = _t(spark, root)
    return ingredients.order_item_labels(t.lines, t.products, t.names)


# ------------------------------------------------------------- pricing jobs

def revenue(spark: SparkSession, root: str) -> DataFrame:
    """Money from delivered items at fixed prices per product."""
    t = _t(spark, root)
    return pricing.revenue(t.lines, t.delivery_rows, t.products)


def revenue_with_surcharge(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue plus 1 per item with extra cheese (ingredient 4)."""
    t = _t(spark, root)
    return pricing.revenue_with_surcharge(t.lines, t.delivery_rows, t.products)


def revenue_with_extras(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue plus 1 for every extra."""
    t = _t(spark, root)
    return pricing.revenue_with_extras(t.lines, t.delivery_rows, t.products)


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered items and revenue per product."""
    t = _t(spark, root)
    return pricing.product_revenue(t.lines, t.delivery_rows, t.products)


def daily_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per order day: orders, lines, delivered and cancelled orders, amount."""
    t = _t(spark, root)
    return pricing.daily_delivery_report(t.lines, t.delivery_rows, t.products)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery customer: orders, lines, delivered lines, amount, first and last order."""
    t = _t(spark, root)
    return pricing.customer_order_summary(t.lines, t.delivery_rows, t.products)


def write_order_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the table of orders to ``out``, replacing an earlier one, and read it back."""
    t = _t(spark, root)
    write_table(pricing.order_table(t.lines, t.delivery_rows, t.products), out)
    return read_table(spark, out)


def order_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with items, value, outcome, courier, waiting time and speed, for analysts."""
    return write_order_table(spark, root, work_dir(spark, "order_table", root))


def profit_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue per month, less the couriers' pay by the kilometre."""
    t = _t(spark, root)
    return pricing.profit_by_month(t.lines, t.deliveries, t.products)


# -------------------------------------------------------------- the report

# Results written by the delivery report, in the order they are computed.
REPORT_QUERIES: dict[str, Callable[[DeliveryTables], DataFrame]] = {
    "items_ordered": lambda t: orders.items_ordered(t.lines),
    "unique_customers": lambda t: orders.unique_customers(t.lines),
    "unique_orders": lambda t: orders.unique_orders(t.lines),
    "successful_deliveries": lambda t: couriers.successful_deliveries(t.delivery_rows),
    "customer_distance_whole": lambda t: couriers.customer_distance_whole(t.lines, t.deliveries),
    "customer_product_counts": lambda t: orders.customer_product_counts(t.lines, t.products),
    "largest_order": lambda t: orders.largest_order(t.lines),
    "largest_delivered_order": lambda t: orders.largest_delivered_order(t.delivered_lines, None),
    "orders_with_changes": lambda t: orders.orders_with_changes(t.lines),
    "orders_without_changes": lambda t: orders.orders_without_changes(t.lines),
    "delivered_change_counts": lambda t: orders.delivered_change_counts(t.delivered_lines, None),
    "delivered_by_product": lambda t: orders.delivered_by_product(t.delivered_lines, None, t.products),
    "delivered_with_both_changes": lambda t: orders.delivered_with_both_changes(t.delivered_lines, None),
    "volume_by_hour": lambda t: orders.volume_by_hour(t.lines),
    "volume_by_weekday": lambda t: orders.volume_by_weekday(t.lines),
    "signups_by_iso_week": lambda t: couriers.signups_by_iso_week(t.registry),
    "signups_by_period": lambda t: couriers.signups_by_period(t.registry),
    "avg_pickup_minute": lambda t: couriers.avg_pickup_minute(t.deliveries),
    "avg_pickup_wait": lambda t: couriers.avg_pickup_wait(t.lines, t.delivery_rows),
    "order_prep_times": lambda t: t.prep_times,
    "prep_time_correlation": lambda t: couriers.prep_time_correlation(t.prep_times),
    "customer_distance": lambda t: couriers.customer_distance(t.lines, t.deliveries),
    "duration_spread": lambda t: couriers.duration_spread(t.deliveries),
    "delivery_speed": lambda t: couriers.delivery_speed(t.deliveries),
    "delivery_success_rate": lambda t: couriers.delivery_success_rate(t.deliveries),
    "standard_ingredients": lambda t: ingredients.standard_ingredients(t.recipes, t.names),
    "extra_counts": lambda t: ingredients.extra_counts(t.lines, t.names),
    "exclusion_counts": lambda t: ingredients.exclusion_counts(t.lines, t.names),
    "order_item_labels": lambda t: ingredients.order_item_labels(t.lines, t.products, t.names),
    "revenue": lambda t: pricing.revenue(t.delivered_lines, None, t.products),
    "revenue_with_surcharge": lambda t: pricing.revenue_with_surcharge(t.delivered_lines, None, t.products),
    "revenue_with_extras": lambda t: pricing.revenue_with_extras(t.delivered_lines, None, t.products),
}


def run_delivery_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Clean, then compute every delivery result into ``out/<name>``.

    The clean tables are written first (``out/tables``) and every result
    reads them back, so cleaning runs once and each result's lineage starts
    at a written table. So are the lines of delivered orders and the orders'
    preparation times, which several results need: lines meet deliveries once.
    Returns result, n_rows (from the written files).
    """
    prepare(spark, root, f"{out}/tables")
    tables = WrittenTables(spark, f"{out}/tables")
    shared = {"delivered_lines": tables.delivered_lines, "prep_times": tables.prep_times}
    write_results(spark, {name: (lambda df=df: df) for name, df in shared.items()}, f"{out}/tables")
    tables.__dict__.update({name: read_table(spark, f"{out}/tables/{name}") for name in shared})
    results = {name: (lambda build=build: build(tables)) for name, build in REPORT_QUERIES.items()}
    return write_results(spark, results, out)


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery result written to its own folder; one summary row each."""
    return run_delivery_report(spark, root, work_dir(spark, "delivery_report", root))
