"""Retention and pickup anomalies on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from orderlens.operators import couriers, loyalty

D, T = dt.date, dt.datetime


def test_monthly_retention_against_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"C{rng.randint(1, 30)}", D(2021, rng.randint(1, 12), rng.randint(1, 28)), 1)
            for _ in range(400)]
    rows += [("HOT", D(2021, 3, d), 2) for d in range(1, 29)] * 20  # one very busy customer
    purchases = spark.createDataFrame(rows, "customer_id string, order_date date, product_id long")
    got = {r.month: (r.n_customers, r.n_returning) for r in loyalty.monthly_retention(purchases).collect()}
    months = {}
    for cust, day, _ in rows:
        months.setdefault(day.replace(day=1), set()).add(cust)
    expected = {}
    for month, custs in months.items():
        nxt = D(month.year + (month.month == 12), month.month % 12 + 1, 1)
        expected[month] = (len(custs), len(custs & months.get(nxt, set())))
    assert got == expected


def test_pickup_before_order(spark):
    lines = spark.createDataFrame([
        (1, 10, 1, [], [], T(2021, 5, 1, 12, 0, 0)),
        (1, 10, 2, [], [], T(2021, 5, 1, 12, 0, 0)),
        (2, 11, 1, [], [], T(2021, 5, 1, 13, 0, 0)),
        (3, 12, 1, [], [], T(2021, 5, 1, 14, 0, 0)),
    ], "order_id long, customer_id long, pizza_id long, exclusions array<bigint>, "
       "extras array<bigint>, order_time timestamp_ntz")
    deliveries = spark.createDataFrame([
        (1, 7, T(2021, 5, 1, 11, 30, 0), 3.0, 10, None),   # picked up before it was ordered
        (2, 7, T(2021, 5, 1, 13, 20, 0), 3.0, 10, None),
        (3, None, T(2021, 5, 1, 13, 59, 0), None, None, None),
        (4, 8, T(2021, 5, 1, 9, 0, 0), 1.0, 5, None),      # no order lines
    ], "order_id long, runner_id long, pickup_time timestamp_ntz, distance double, "
       "duration int, cancellation string")
    got = sorted((r.order_id, r.runner_id, r.minutes_early)
                 for r in couriers.pickup_before_order(lines, deliveries).collect())
    assert got == [(1, 7, 30.0), (3, None, 1.0)]
