"""Loyalty-programme analytics over purchases, menu and members.

Inputs are the loaded tables (:func:`orderlens.operators.cleaning.load_purchases`,
``load_menu``, ``load_members``): trimmed customer codes and at most one
member row per customer. A purchase is *matched* when its product is on the
menu; repeated purchase rows are real purchases and each counts.

Scale notes. The menu is a fixed product list; its joins are left to the
planner, which broadcasts it after checking its size. Per-customer totals
use map-side partial aggregation, so a customer holding a third of all rows
costs one partial row per task. Queries that join members or pick a
customer's first or last day first reduce purchases to (customer, day,
product) counts, which bounds any customer by days x products rows before
a shuffle or window on customer id; results that list individual purchases
expand the counts again in bounded chunks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.common import expand_counts, lit_date, top_rows

# Points earned per currency unit spent.
POINTS_PER_UNIT = 10
# Product names whose points are multiplied, with their multiplier.
PRODUCT_MULTIPLIERS = {"sushi": 2}
# Multiplier for members during a promotion window.
MEMBER_BOOST = 2
# Last day counted by the January promotions (exclusive for member_points,
# inclusive for promo_points), and the length of the first-week promotion.
PROMO_END = _dt.date(2021, 1, 31)
PROMO_DAYS = 7

# Purchases that one task adds up per customer and day.
ROWS_PER_TASK = 500_000

CUST, DAY, PID = "customer_id", "order_date", "product_id"


def matched_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with product name and price; off-menu purchases dropped."""
    return purchases.join(menu, PID)


def purchase_counts(purchases: DataFrame) -> DataFrame:
    """(customer_id, order_date, product_id, n): purchase rows collapsed by count."""
    return purchases.groupBy(CUST, DAY, PID).agg(F.count(F.lit(1)).alias("n"))


def member_purchase_counts(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Matched purchase counts with product name, price and the customer's join date, NULL for others.

    Written once, they serve several results: functions that are given them as
    ``purchases``, and None for the other tables, neither count nor join again.
    A customer's rows are put together, which are days x products at most.
    """
    return purchase_counts(purchases).repartition(CUST).join(menu, PID).join(members, CUST, "left")


def _matched_counts(purchases: DataFrame, menu: DataFrame | None) -> DataFrame:
    return purchases if menu is None else purchase_counts(purchases).join(menu, PID)


def _matched_rows(purchases: DataFrame, menu: DataFrame | None) -> DataFrame:
    """Matched purchases with ``n``, how many of them each row stands for."""
    return purchases if menu is None else matched_purchases(purchases, menu).withColumn("n", F.lit(1))


def _member_counts(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Matched purchase counts of members, with their join date."""
    if members is None:
        return purchases.where("join_date is not null")
    return _matched_counts(purchases, menu).join(members, CUST)


def _product_factor(multipliers: dict[str, int]) -> Column:
    factor = F.lit(1)
    for name, mult in multipliers.items():
        factor = F.when(F.col("product_name") == name, F.lit(mult)).otherwise(factor)
    return factor


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """customer_id, total_spent: sum of menu price over matched purchases."""
    return (_matched_rows(purchases, menu).groupBy(CUST)
            .agg(F.sum(F.col("price") * F.col("n")).alias("total_spent")))


def visit_days(purchases: DataFrame) -> DataFrame:
    """customer_id, n_days: distinct purchase dates, on the menu or not."""
    return purchases.groupBy(CUST).agg(F.count_distinct(DAY).alias("n_days"))


def first_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every matched purchase on each customer's earliest matched purchase day."""
    counts = _matched_counts(purchases, menu).select(CUST, DAY, "product_name", "n")
    return expand_counts(top_rows(counts, [CUST], DAY, lowest=True))


def product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """product_name, n: matched purchases per name (ids sharing a name add up)."""
    return _matched_rows(purchases, menu).groupBy("product_name").agg(F.sum("n").alias("n"))


def top_products(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most bought names; ties go to the least name by code point."""
    return product_counts(purchases, menu).orderBy(F.desc("n"), F.asc("product_name")).limit(k)


def customer_product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """customer_id, product_name, n: matched purchases per customer and name."""
    return _matched_rows(purchases, menu).groupBy(CUST, "product_name").agg(F.sum("n").alias("n"))


def top_customer_products(purchases: DataFrame, menu: DataFrame, k: int = 3) -> DataFrame:
    """ranking, customer_id, product_name, n: the ``k`` most bought pairs overall.

    Ordered by count descending, then customer and name ascending; a
    top-k sort, not a full one.
    """
    order = [F.desc("n"), F.asc(CUST), F.asc("product_name")]
    top = customer_product_counts(purchases, menu).orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    ranking = F.row_number().over(Window.orderBy(*order)).alias("ranking")
    return top.select(ranking, CUST, "product_name", "n")


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """customer_id, product_name, n: each customer's most bought names, ties kept."""
    counts = customer_product_counts(purchases, menu)
    return top_rows(counts, [CUST], "n").select(CUST, "product_name", "n")


def first_after_join(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                     inclusive: bool = False) -> DataFrame:
    """Members' matched purchases on their first purchase day after joining.

    The join day itself counts only with ``inclusive=True``. Repeated
    purchases give repeated rows.
    """
    counts = _member_counts(purchases, menu, members)
    cond = F.col(DAY) >= F.col("join_date") if inclusive else F.col(DAY) > F.col("join_date")
    after = counts.where(cond).select(CUST, DAY, "product_name", "n")
    return expand_counts(top_rows(after, [CUST], DAY, lowest=True))


def _before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return _member_counts(purchases, menu, members).where(F.col(DAY) < F.col("join_date"))


def purchases_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_date, product_name, price) bought before joining."""
    return (_before_join(purchases, menu, members)
            .select(CUST, DAY, "product_name", "price").distinct())


def last_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct items of each member's last purchase day before joining."""
    before = _before_join(purchases, menu, members).select(CUST, DAY, "product_name", "price")
    return top_rows(before, [CUST], DAY).distinct()


def spend_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """customer_id, n_items, total_spent of matched purchases before joining."""
    return (_before_join(purchases, menu, members).groupBy(CUST)
            .agg(F.sum("n").alias("n_items"),
                 F.sum(F.col("price") * F.col("n")).alias("total_spent")))


def loyalty_points(purchases: DataFrame, menu: DataFrame, rate: int = POINTS_PER_UNIT,
                   multipliers: dict[str, int] | None = None) -> DataFrame:
    """customer_id, points: price x rate per matched purchase, product bonus applied."""
    multipliers = PRODUCT_MULTIPLIERS if multipliers is None else multipliers
    points = F.col("price").cast("long") * rate * _product_factor(multipliers) * F.col("n")
    return (_matched_rows(purchases, menu).groupBy(CUST)
            .agg(F.sum(points).alias("points")))


def member_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                  before: _dt.date | str = PROMO_END, rate: int = POINTS_PER_UNIT,
                  boost: int = MEMBER_BOOST) -> DataFrame:
    """customer_id, points for purchases in [join date, ``before``), all boosted."""
    counts = _member_counts(purchases, menu, members).where(
        (F.col(DAY) >= F.col("join_date")) & (F.col(DAY) < lit_date(before)))
    points = F.col("price").cast("long") * (rate * boost) * F.col("n")
    return counts.groupBy(CUST).agg(F.sum(points).alias("points"))


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 through: _dt.date | str = PROMO_END, days: int = PROMO_DAYS,
                 rate: int = POINTS_PER_UNIT, boost: int = MEMBER_BOOST,
                 multipliers: dict[str, int] | None = None) -> DataFrame:
    """customer_id, points of members' purchases up to ``through`` (inclusive).

    In [join date, join date + ``days``) every purchase earns ``boost``;
    otherwise the product bonus applies. Factors never multiply together.
    """
    multipliers = PRODUCT_MULTIPLIERS if multipliers is None else multipliers
    counts = _member_counts(purchases, menu, members).where(F.col(DAY) <= lit_date(through))
    in_promo = (F.col(DAY) >= F.col("join_date")) & (F.col(DAY) < F.date_add("join_date", days))
    factor = F.when(in_promo, F.lit(boost)).otherwise(_product_factor(multipliers))
    points = F.col("price").cast("long") * rate * factor * F.col("n")
    return counts.groupBy(CUST).agg(F.sum(points).alias("points"))


def _ledger_counts(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    counts = purchases if members is None else _matched_counts(purchases, menu).join(members, CUST, "left")
    member = F.col("join_date").isNotNull() & (F.col(DAY) >= F.col("join_date"))
    return counts.select(CUST, DAY, "product_name", "price",
                         F.when(member, "Y").otherwise("N").alias("membership"), "n")


def membership_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every matched purchase with membership 'Y' from the join day on, else 'N'."""
    return expand_counts(_ledger_counts(purchases, menu, members))


def ranked_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The ledger plus ``ranking``: date rank among a customer's 'Y' rows, with gaps.

    rank = 1 + number of the customer's 'Y' purchases on earlier days: a
    range window over counted rows ordered by day number. A customer holds
    at most days x products counted rows, whatever their purchase volume.
    """
    ledger = _ledger_counts(purchases, menu, members)
    day_number = F.datediff(DAY, F.lit("1970-01-01").cast("date"))
    earlier = (Window.partitionBy(CUST, "membership").orderBy(day_number)
               .rangeBetween(Window.unboundedPreceding, -1))
    rank = (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1).cast("int")
    ranked = ledger.withColumn("ranking", F.when(F.col("membership") == "Y", rank))
    return expand_counts(ranked.select(CUST, DAY, "product_name", "price", "membership", "ranking", "n"))


def customer_scorecard(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                       rate: int = POINTS_PER_UNIT,
                       multipliers: dict[str, int] | None = None) -> DataFrame:
    """One row per purchasing customer: visits, purchases, spend, points, join date.

    Hardly any two purchases share customer and day, so a task would hold totals for
    nearly every row it reads. Rows are therefore dealt by customer and day to as many
    tasks as leave each about ``ROWS_PER_TASK``, however many there are.
    """
    multipliers = PRODUCT_MULTIPLIERS if multipliers is None else multipliers
    dealt = purchases.repartition(purchases.count() // ROWS_PER_TASK + 1, CUST, DAY)
    points = F.col("price").cast("long") * rate * _product_factor(multipliers)
    days = dealt.join(menu, PID, "left").groupBy(CUST, DAY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"), F.sum(points).alias("points"))
    stats = days.groupBy(CUST).agg(
        F.sum("n").alias("n_purchases"),
        F.count(DAY).alias("n_days"),
        F.min(DAY).alias("first_order_date"),
        F.max(DAY).alias("last_order_date"),
        F.sum("spent").alias("total_spent"),
        F.sum("points").alias("points"))
    return stats.join(members, CUST, "left").select(
        CUST, "n_purchases", "n_days", "first_order_date", "last_order_date",
        "total_spent", "points", "join_date")


def member_before_after(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: items and spend before joining against on or after joining."""
    counts = _member_counts(purchases, menu, members)
    before = F.col(DAY) < F.col("join_date")
    spent = F.col("price") * F.col("n")
    sums = counts.groupBy(CUST).agg(
        F.sum(F.when(before, F.col("n"))).alias("n_before"),
        F.sum(F.when(before, spent)).alias("spent_before"),
        F.sum(F.when(~before, F.col("n"))).alias("n_after"),
        F.sum(F.when(~before, spent)).alias("spent_after"))
    zero = F.lit(0).cast("long")
    return members.join(sums, CUST, "left").select(
        CUST, "join_date",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("n_before", "spent_before", "n_after", "spent_after")])


def approx_daily_buyers(purchases: DataFrame, lg_k: int = 14) -> DataFrame:
    """order_date, n_customers: HyperLogLog sketch estimate of buyers per day.

    Sketches (2^lg_k buckets, about 0.8% relative error at 14) are built
    map-side and merged per day, so a busy day never gathers its customer
    ids in one task.
    """
    sketch = F.hll_sketch_agg(CUST, lg_k)
    return purchases.groupBy(DAY).agg(F.hll_sketch_estimate(sketch).alias("n_customers"))


def buyer_summaries(purchases: DataFrame, lg_k: int = 14) -> DataFrame:
    """order_date, buyers: one sketch per day of who bought, of at most 2^lg_k bytes and a little more."""
    return purchases.where(DAY + " is not null").groupBy(DAY).agg(F.hll_sketch_agg(CUST, lg_k).alias("buyers"))


def buyers_in_any_period(summaries: DataFrame) -> DataFrame:
    """first_month, last_month, n_customers: estimated different buyers of each period of whole months.

    Reads only the sketches of :func:`buyer_summaries`. Someone who buys in several
    months counts once. Periods begin and end with months that have purchases.
    """
    months = summaries.groupBy(F.trunc(DAY, "month").alias("month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    months = months.withColumn("all", months.agg(F.collect_set("month")).scalar())
    # Each month's sketch goes to every period around it.
    periods = months.select("month", "buyers", "all", F.explode(F.filter("all", lambda m: m <= F.col("month"))).alias("first_month"))
    periods = periods.select("buyers", "first_month", F.explode(F.filter("all", lambda m: m >= F.col("month"))).alias("last_month"))
    return periods.groupBy("first_month", "last_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("n_customers"))


def _buying_months(purchases: DataFrame) -> DataFrame:
    """customer_id, month, returns: each customer's months, and whether they buy in the next one too.

    Purchases are first reduced to distinct (customer, month) pairs, so the
    window of a customer is bounded by the number of months, whatever they buy.
    """
    months = purchases.select(CUST, F.trunc(DAY, "month").alias("month")).distinct()
    following = F.lead("month").over(Window.partitionBy(CUST).orderBy("month"))
    returns = F.col(CUST).isNotNull() & F.coalesce(following == F.add_months("month", 1), F.lit(False))
    return months.withColumn("returns", returns)


def monthly_retention(purchases: DataFrame) -> DataFrame:
    """month, n_customers, n_returning: buyers per calendar month, and how many
    of them buy again in the following month.
    """
    return _buying_months(purchases).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if("returns").alias("n_returning"))


def member_retention_by_month(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """month, membership, n_customers, n_returning: retention of members ('Y') and others ('N').

    Membership is that of the month's first day. Purchases without a customer or date are left out.
    """
    known = purchases.where(F.col(CUST).isNotNull() & F.col(DAY).isNotNull())
    months = _buying_months(known).join(members, CUST, "left")
    member = F.when(F.col("join_date") <= F.col("month"), "Y").otherwise("N")
    return months.groupBy("month", member.alias("membership")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if("returns").alias("n_returning"))


def customer_cohorts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Customers by month of first purchase: how many buy in each later month, and for how much.

    Columns: cohort, month, months_since, cohort_size, n_customers, amount.
    Purchases without a customer or date are left out.
    """
    known = purchases.where(F.col(CUST).isNotNull() & F.col(DAY).isNotNull())
    months = known.join(menu, PID, "left").groupBy(CUST, F.trunc(DAY, "month").alias("month")).agg(
        F.sum("price").alias("amount"))
    cohort = F.min("month").over(Window.partitionBy(CUST))
    counts = months.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("n_customers"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    # All customers of a cohort buy in its own month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("n_customers"))).over(Window.partitionBy("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    return counts.select("cohort", "month", since.alias("months_since"), size.alias("cohort_size"), "n_customers", "amount")
