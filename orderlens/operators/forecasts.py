"""Estimates learned from the past: arrival times, daily ingredient demand and customers' spend.

The models are small tables of medians or means, built by aggregations that
combine map-side, so training reads all history whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ingredients import used_ingredients

# Orders of a wider group that are added to each narrower one, which steadies medians of few orders.
PRIOR_ORDERS = 20
# Months of purchases that a forecast of spend looks back on.
SPEND_MONTHS = 12


def arrival_estimates(lines: DataFrame, deliveries: DataFrame, prior: int = PRIOR_ORDERS, unknown: float = 30.0) -> DataFrame:
    """order_id, order_time, minutes, estimate: orders of the latest month and when they arrive.

    ``minutes`` run from the order to its earliest arrival (NULL if unknown).
    ``estimate`` blends three medians of earlier months' orders: of those with as
    many items and as many whole kilometres, of those with as many items, and of all.
    Each counts by its number of orders, against ``prior`` for the next wider one.
    Without earlier orders it is ``unknown``.
    """
    placed = lines.where("order_id is not null and order_time is not null").groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("items"))
    arrival = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))
    arrivals = deliveries.where("order_id is not null").groupBy("order_id").agg(
        F.min(F.when(F.col("cancellation").isNull(), arrival)).alias("arrival"), F.min("distance").alias("distance"))
    seconds = F.timestamp_diff("SECOND", F.col("order_time"), F.col("arrival"))
    orders = placed.join(arrivals, "order_id", "left").select(
        "order_id", "order_time", "items", F.coalesce(F.round("distance"), F.lit(-1.0)).alias("km"), (seconds / 60).alias("minutes"))

    month = F.date_trunc("month", lines.agg(F.max("order_time")).scalar())
    earlier = orders.where((F.col("order_time") < month) & F.col("minutes").isNotNull())
    median = F.percentile_approx("minutes", 0.5, 1000)
    medians = earlier.rollup("items", "km").agg(
        F.grouping_id().alias("level"), median.alias("median"), F.count(F.lit(1)).alias("n"))
    alike = medians.where("level = 0").select("items", "km", F.col("median").alias("alike"), F.col("n").alias("n_alike"))
    as_large = medians.where("level = 1").select("items", F.col("median").alias("as_large"), F.col("n").alias("n_as_large"))
    latest = orders.where(F.col("order_time") >= month).join(alike, ["items", "km"], "left").join(as_large, "items", "left")

    def blended(own: str, wider: Column) -> Column:
        n = F.col(f"n_{own}")
        return F.coalesce((n * F.col(own) + prior * wider) / (n + prior), wider)

    every = F.coalesce(earlier.agg(median).scalar(), F.lit(unknown))
    return latest.select("order_id", "order_time", "minutes", blended("alike", blended("as_large", every)).alias("estimate"))


def ingredient_demand_forecast(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame,
                               shown: int = 28, ahead: int = 7, weeks: int = 8) -> DataFrame:
    """topping_id, day, quantity, forecast for the last ``shown`` days and ``ahead`` more.

    A forecast is the use of all ingredients on that weekday, averaged over the last
    ``weeks`` weeks, times the ingredient's share in all use. The days shown are
    forecast from earlier days only, those to come from all days. ``quantity`` is
    NULL for days to come. Without order times there are no rows.
    """
    day = F.col("order_time").cast("date")
    first, last = lines.agg(F.min(day)).scalar(), lines.agg(F.max(day)).scalar()
    # One row per ingredient and day, few whatever the number of orders.
    use = used_ingredients(lines.withColumn("day", day), deliveries, recipes, "day")

    # Each model learns from the days before one date.
    past, now = F.date_add(last, 1 - shown), F.date_add(last, 1)
    learned = use.withColumn("until", F.explode(F.array(past, now))).where("day < until")
    shares = learned.groupBy("until", "topping_id").agg(F.sum("n").alias("own"))
    shares = shares.select("until", "topping_id", (F.col("own") / F.sum("own").over(Window.partitionBy("until"))).alias("share"))
    known_weeks = F.least(F.lit(weeks), F.greatest(F.lit(1), F.ceil(F.datediff("until", first) / 7)))
    levels = learned.where(F.datediff("until", "day") <= 7 * weeks).groupBy(
        "until", F.dayofweek("day").alias("weekday")).agg(F.sum("n").alias("total"))
    levels = levels.select("until", "weekday", (F.col("total") / known_weeks).alias("level"))

    days = toppings.where("topping_id is not null").select("topping_id").distinct().select(
        "topping_id", F.explode(F.sequence(past, F.date_add(last, ahead))).alias("day"))
    days = days.withColumn("until", F.when(F.col("day") <= last, past).otherwise(now)).withColumn(
        "weekday", F.dayofweek("day"))
    found = days.join(shares, ["until", "topping_id"], "left").join(levels, ["until", "weekday"], "left").join(
        use, ["day", "topping_id"], "left")
    return found.select(
        "topping_id", "day", F.when(F.col("day") <= last, F.coalesce("n", F.lit(0))).cast("long").alias("quantity"),
        F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)).alias("forecast"))


def customer_spend_forecast(purchases: DataFrame, menu: DataFrame, months: int = SPEND_MONTHS) -> DataFrame:
    """customer_id, month, amount, forecast: each customer's spend in the latest month and in the next.

    A forecast is the customer's mean monthly spend over the ``months`` before, or
    as many as there are, months without a purchase included. So it follows from
    earlier purchases alone, and a single large month moves it little. The latest
    month lists customers who bought before it, with what they really spent; the
    next one lists all, with a NULL amount. Purchases without a price count as 0.
    """
    month = F.trunc("order_date", "month")
    spent = purchases.where(F.col("order_date").isNotNull()).join(menu.select("product_id", "price"), "product_id", "left")
    spent = spent.groupBy("customer_id", month.alias("month")).agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("long").alias("amount"))
    first, latest = purchases.agg(F.min(month), F.max(month)).first()
    first, latest = F.lit(first).cast("date"), F.lit(latest).cast("date")
    following = F.add_months(latest, 1)

    def mean_before(target: Column) -> Column:
        known = F.least(F.lit(months), F.greatest(F.lit(1), F.months_between(target, first).cast("int")))
        recent = (F.col("month") < target) & (F.col("month") >= F.add_months(target, -months))
        return F.coalesce(F.sum(F.when(recent, F.col("amount"))), F.lit(0)) / known

    customers = spent.groupBy("customer_id").agg(
        F.min("month").alias("since"), mean_before(latest).alias("then"), mean_before(following).alias("next"),
        F.coalesce(F.sum(F.when(F.col("month") == latest, F.col("amount"))), F.lit(0).cast("long")).alias("spent"))
    row = lambda target, amount, forecast: F.struct(
        target.alias("month"), amount.cast("long").alias("amount"), F.col(forecast).cast("double").alias("forecast"))
    rows = F.array(row(latest, F.col("spent"), "then"), row(following, F.lit(None), "next"))
    return customers.select("customer_id", "since", F.inline(rows)).where(F.col("since") < F.col("month")).drop("since")
