"""Arrival estimates and demand forecasts against plain averages, on held-out days."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from statistics import mean, median

from pyspark.sql import functions as F

from orderlens.operators import forecasts
from orderlens.plans import delivery, loyalty

LINES = ("order_id long, customer_id long, pizza_id long, exclusions array<bigint>, extras array<bigint>, "
         "order_time timestamp_ntz")
DELIVERIES = ("order_id long, runner_id long, pickup_time timestamp_ntz, distance double, duration int, "
              "cancellation string")


def test_arrival_estimates_beat_the_median(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = delivery.arrival_estimates(spark, root).collect()
    tables = delivery.DeliveryTables(spark, root)
    start = min(r.order_time for r in rows).replace(day=1, hour=0, minute=0, second=0)
    placed = {r[0]: r[1] for r in tables.lines.groupBy("order_id").agg({"order_time": "min"}).collect()}
    assert {r.order_id for r in rows} == {o for o, t in placed.items() if t >= start}
    arrivals: dict[int, dt.datetime] = {}
    for r in tables.deliveries.where("cancellation is null and pickup_time is not null and duration is not null").collect():
        at = r.pickup_time + dt.timedelta(minutes=r.duration)
        arrivals[r.order_id] = min(at, arrivals.get(r.order_id, at))
    minutes = {o: (arrivals[o] - t).total_seconds() / 60 for o, t in placed.items() if o in arrivals}
    assert all(r.minutes == minutes.get(r.order_id) for r in rows)
    usual = median(m for o, m in minutes.items() if placed[o] < start)
    known = [r for r in rows if r.minutes is not None]
    assert median(abs(r.estimate - r.minutes) for r in known) <= 0.8 * median(abs(usual - r.minutes) for r in known)


def test_first_month_gets_estimates_too(spark):
    lines = spark.createDataFrame([(1, 1, 1, [], [], dt.datetime(2021, 5, 1, 12)), (None, 1, 1, [], [], None)], LINES)
    deliveries = spark.createDataFrame([(1, 1, dt.datetime(2021, 5, 1, 12, 10), None, 5, None)], DELIVERIES)
    assert [tuple(r)[2:] for r in forecasts.arrival_estimates(lines, deliveries).collect()] == [(15.0, 30.0)]
    assert forecasts.arrival_estimates(lines.limit(0), deliveries).collect() == []


def test_demand_forecast_beats_the_mean(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = delivery.ingredient_demand_forecast(spark, root).collect()
    last = max(r.day for r in rows) - dt.timedelta(7)
    by_topping = defaultdict(list)
    for r in rows:
        by_topping[r.topping_id].append(r.day)
        assert r.forecast >= 0 and (r.quantity is None) == (r.day > last)
    days = [last + dt.timedelta(k) for k in range(-27, 8)]
    assert all(sorted(own) == days for own in by_topping.values())

    # Use over all days, and so before those shown, is that of the usage report.
    usage = {r.topping_id: r.n for r in delivery.ingredient_usage(spark, root).collect()}
    shown = [r for r in rows if r.day <= last]
    within = defaultdict(int)
    for r in shown:
        within[r.topping_id] += r.quantity
    first = delivery.DeliveryTables(spark, root).lines.agg({"order_time": "min"}).first()[0].date()
    n_days = (days[0] - first).days
    usual = {t: (usage.get(t, 0) - within[t]) / n_days for t in within}
    error = sum(abs(r.forecast - r.quantity) for r in shown)
    assert error <= 0.9 * sum(abs(usual[r.topping_id] - r.quantity) for r in shown)
    assert mean(r.forecast for r in rows if r.day > last) > 0


def test_demand_of_a_steady_shop(spark):
    # Made-up orders: one product with two ingredients, sold once a day for ten weeks.
    start = dt.datetime(2021, 3, 1, 12)
    lines = spark.createDataFrame([(k, 1, 1, [], [], start + dt.timedelta(k)) for k in range(70)], LINES)
    deliveries = spark.createDataFrame([(k, 1, None, None, None, None) for k in range(70)], DELIVERIES)
    recipes = spark.createDataFrame([(1, 1), (1, 2)], "pizza_id long, topping_id long")
    toppings = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "topping_id long, topping_name string")
    rows = forecasts.ingredient_demand_forecast(lines, deliveries, recipes, toppings).collect()
    assert len(rows) == 3 * 35
    assert all(abs(r.forecast - (r.topping_id < 3)) < 1e-9 for r in rows)
    assert {r.quantity for r in rows if r.topping_id == 3} == {0, None}
    assert forecasts.ingredient_demand_forecast(lines.limit(0), deliveries, recipes, toppings).collect() == []


def test_customer_spend_forecast_follows_earlier_months(spark):
    day = lambda month, n=3: dt.date(2021, month, n)
    rows = [("a", day(1), 1), ("a", day(1), 1), ("a", day(3), 2), ("a", day(4), 1), ("b", day(4), 2), ("c", day(2), 9)]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date date, product_id long")
    menu = spark.createDataFrame([(1, "tea", 3), (2, "rice", 12), (9, "gift", None)], "product_id long, product_name string, price int")
    found = forecasts.customer_spend_forecast(purchases, menu).orderBy("month", "customer_id").collect()
    assert [tuple(r) for r in found] == [
        ("a", day(4, 1), 3, 6.0), ("c", day(4, 1), 0, 0.0),
        ("a", day(5, 1), None, 5.25), ("b", day(5, 1), None, 3.0), ("c", day(5, 1), None, 0.0)]
    assert forecasts.customer_spend_forecast(purchases.limit(0), menu).count() == 0


def test_customer_spend_forecast_beats_repeating_the_last_month(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    latest = loyalty.customer_spend_forecast(spark, root).where("amount IS NOT NULL")
    month = latest.first().month
    before = (month - dt.timedelta(days=1)).replace(day=1)
    t = loyalty.raw_loyalty_tables(spark, root)
    repeated = t.purchases.where(F.trunc("order_date", "month") == F.lit(before)).join(t.menu, "product_id").groupBy(
        "customer_id").agg(F.sum("price").alias("repeated"))
    errors = latest.join(repeated, "customer_id", "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("amount"))), F.sum(F.abs(F.coalesce("repeated", F.lit(0)) - F.col("amount"))), F.count("*")).first()
    assert errors[2] >= 1000 and errors[0] <= 0.9 * errors[1], errors
