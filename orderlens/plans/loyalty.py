"""Loyalty jobs: each reads the raw tables under a dataset root and returns a
DataFrame (nothing is collected). ``loyalty_report`` and
``load_loyalty_tables`` also write tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning, forecasts, loyalty, visits
from orderlens.plans.writing import write_results
from orderlens.session import work_dir
from orderlens.sources.tables import read_raw, read_table, write_table


@dataclass
class LoyaltyTables:
    """The three loyalty tables, loaded (codes trimmed, one member row each)."""
    purchases: DataFrame
    menu: DataFrame
    members: DataFrame
    #: Only in the report: see :func:`orderlens.operators.loyalty.member_purchase_counts`.
    counts: DataFrame | None = None


def raw_loyalty_tables(spark: SparkSession, root: str) -> LoyaltyTables:
    """Load the raw loyalty tables with their declared schemas."""
    return LoyaltyTables(
        purchases=cleaning.load_purchases(read_raw(spark, root, "purchases")),
        menu=cleaning.load_menu(read_raw(spark, root, "menu")),
        members=cleaning.load_members(read_raw(spark, root, "members")))


def write_loyalty_tables(spark: SparkSession, root: str, out: str) -> LoyaltyTables:
    """Write the loaded purchases, menu and members under ``out``; read them back."""
    t = raw_loyalty_tables(spark, root)
    for name in ("purchases", "menu", "members"):
        write_table(getattr(t, name), f"{out}/{name}")
    return LoyaltyTables(*(read_table(spark, f"{out}/{n}") for n in ("purchases", "menu", "members")))


def load_loyalty_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write typed purchases, menu and members tables; return the purchases table."""
    out = work_dir(spark, "loyalty_tables", root)
    return write_loyalty_tables(spark, root, out).purchases


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total menu price of each customer's purchases; off-menu purchases are left out."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.customer_spend(t.purchases, t.menu)


def visit_days(spark: SparkSession, root: str) -> DataFrame:
    """Number of different days each customer bought anything."""
    return loyalty.visit_days(raw_loyalty_tables(spark, root).purchases)


def first_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The items each customer bought on their first day of purchase, repeats kept."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.first_purchases(t.purchases, t.menu)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The most bought menu name and its count; ties go to the least name."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.top_products(t.purchases, t.menu)


def top_customer_products(spark: SparkSession, root: str) -> DataFrame:
    """The three customer and item pairs bought most, ranked 1 to 3."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.top_customer_products(t.purchases, t.menu)


def favourite_products(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most bought item names, ties kept."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.favourite_products(t.purchases, t.menu)


def first_after_join(spark: SparkSession, root: str) -> DataFrame:
    """What each member bought on their first purchase day after the join day."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.first_after_join(t.purchases, t.menu, t.members)


def purchases_before_join(spark: SparkSession, root: str) -> DataFrame:
    """The distinct items, dates and prices members bought before joining."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.purchases_before_join(t.purchases, t.menu, t.members)


def last_before_join(spark: SparkSession, root: str) -> DataFrame:
    """The items of each member's last purchase day before joining."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.last_before_join(t.purchases, t.menu, t.members)


def spend_before_join(spark: SparkSession, root: str) -> DataFrame:
    """Items bought and amount spent by each member before joining."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.spend_before_join(t.purchases, t.menu, t.members)


def loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    """Points of every customer: 10 per unit spent, 20 for sushi."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.loyalty_points(t.purchases, t.menu)


def member_points(spark: SparkSession, root: str) -> DataFrame:
    """Members' doubled points from joining up to 2021-01-31 (exclusive)."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.member_points(t.purchases, t.menu, t.members)


def promo_points(spark: SparkSession, root: str) -> DataFrame:
    """Members' points through 2021-01-31 with a double first week and double sushi otherwise."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.promo_points(t.purchases, t.menu, t.members)


def membership_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every matched purchase with whether the buyer was a member that day."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.membership_ledger(t.purchases, t.menu, t.members)


def ranked_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The membership ledger with a date rank on each customer's member purchases."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.ranked_ledger(t.purchases, t.menu, t.members)


def customer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per purchasing customer: visits, purchases, spend, points, join date."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.customer_scorecard(t.purchases, t.menu, t.members)


def member_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Each member's items and spend before joining against from the join day on."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.member_before_after(t.purchases, t.menu, t.members)


def monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyers per month and how many of them buy again the following month."""
    return loyalty.monthly_retention(raw_loyalty_tables(spark, root).purchases)


def member_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention, split into members and others."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.member_retention_by_month(t.purchases, t.members)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month still buy later, and what they spend."""
    t = raw_loyalty_tables(spark, root)
    return loyalty.customer_cohorts(t.purchases, t.menu)


def basket_size_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Items and money per restaurant visit, month by month."""
    return visits.basket_size_by_month(read_raw(spark, root, "visit_items"), read_raw(spark, root, "menu"))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which menu items share visits, and how much more often than by chance."""
    return visits.items_bought_together(read_raw(spark, root, "visit_items"), read_raw(spark, root, "menu"))


def items_bought_in_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of three or more menu items that are often bought in one visit, as candidates for set menus."""
    out = work_dir(spark, "items_bought_in_groups", root)

    def keep(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out}/{name}")
        return read_table(spark, f"{out}/{name}")

    return visits.items_bought_in_groups(read_raw(spark, root, "visit_items"), read_raw(spark, root, "menu"), keep)


def buyers_in_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated different buyers of any period of months, from one small stored summary per day."""
    out = f"{work_dir(spark, 'buyers_in_any_period', root)}/days"
    write_table(loyalty.buyer_summaries(raw_loyalty_tables(spark, root).purchases), out)
    return loyalty.buyers_in_any_period(read_table(spark, out))


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of different buyers per day (HyperLogLog sketch)."""
    return loyalty.approx_daily_buyers(raw_loyalty_tables(spark, root).purchases)


def customer_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What each customer will probably spend next month, and how the latest month was forecast."""
    t = raw_loyalty_tables(spark, root)
    return forecasts.customer_spend_forecast(t.purchases, t.menu)


# Results written by the loyalty report, in the order they are computed.
REPORT_QUERIES = {
    "customer_spend": lambda t: loyalty.customer_spend(t.counts, None),
    "visit_days": lambda t: loyalty.visit_days(t.purchases),
    "first_purchases": lambda t: loyalty.first_purchases(t.counts, None),
    "top_products": lambda t: loyalty.top_products(t.counts, None),
    "top_customer_products": lambda t: loyalty.top_customer_products(t.counts, None),
    "favourite_products": lambda t: loyalty.favourite_products(t.counts, None),
    "first_after_join": lambda t: loyalty.first_after_join(t.counts, None, None),
    "purchases_before_join": lambda t: loyalty.purchases_before_join(t.counts, None, None),
    "last_before_join": lambda t: loyalty.last_before_join(t.counts, None, None),
    "spend_before_join": lambda t: loyalty.spend_before_join(t.counts, None, None),
    "loyalty_points": lambda t: loyalty.loyalty_points(t.counts, None),
    "member_points": lambda t: loyalty.member_points(t.counts, None, None),
    "promo_points": lambda t: loyalty.promo_points(t.counts, None, None),
    "membership_ledger": lambda t: loyalty.membership_ledger(t.counts, None, None),
    "ranked_ledger": lambda t: loyalty.ranked_ledger(t.counts, None, None),
}


def run_loyalty_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Compute every loyalty result and write each to ``out/<name>``.

    The loaded tables are written once under ``out/_tables`` and every result
    reads them from there, so loading runs once and lineage stays short. So
    are the purchases counted per customer, day and product, with which most begin.
    Returns result, n_rows (counted from the written files).
    """
    tables = write_loyalty_tables(spark, root, f"{out}/_tables")
    write_table(loyalty.member_purchase_counts(tables.purchases, tables.menu, tables.members), f"{out}/_tables/counts")
    tables.counts = read_table(spark, f"{out}/_tables/counts")
    results = {name: (lambda build=build: build(tables)) for name, build in REPORT_QUERIES.items()}
    return write_results(spark, results, out)


def loyalty_report(spark: SparkSession, root: str) -> DataFrame:
    """Every loyalty result written to its own folder; one summary row each."""
    return run_loyalty_report(spark, root, work_dir(spark, "loyalty_report", root))
