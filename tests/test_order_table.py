"""The table of orders, monthly profit and changes between versions on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from orderlens.operators import pricing, quality

T = dt.datetime
LINES = "order_id long, customer_id long, pizza_id long, order_time timestamp_ntz"
DELIVERIES = ("order_id long, runner_id long, pickup_time timestamp_ntz, distance double, duration int, "
              "cancellation string")


@pytest.fixture(scope="module")
def tables(spark):
    lines = [(1, 7, 1, T(2021, 1, 31, 23, 50)), (1, 7, 2, T(2021, 2, 1)), (2, 8, 99, T(2021, 2, 3, 12)),
             (3, 8, 1, T(2021, 2, 4, 12)), (4, 9, 2, T(2021, 2, 5, 12)), (5, 9, 1, T(2021, 3, 5, 12))]
    deliveries = [(1, 5, T(2021, 2, 1, 0, 20), 10.0, 20, None), (1, 6, T(2021, 2, 1, 0, 5), 2.5, 0, None),
                  (1, 4, T(2021, 1, 31, 23, 55), 1.0, 9, "Customer"), (2, 5, None, None, None, None),
                  (3, 5, None, None, None, "Restaurant"), (5, None, T(2021, 3, 5, 12, 1, 30), 4.1, 10, None),
                  (6, 5, T(2021, 4, 1), 50.0, 10, None)]
    return (spark.createDataFrame(lines, LINES), spark.createDataFrame(deliveries, DELIVERIES),
            spark.createDataFrame([(1, "Meat Lovers"), (2, "Vegetarian")], "pizza_id long, pizza_name string"))


def test_order_table(tables):
    rows = [tuple(r) for r in pricing.order_table(*tables).orderBy("order_id").collect()]
    assert rows == [
        (1, 7, T(2021, 1, 31, 23, 50), 2, 22, "delivered", 6, T(2021, 2, 1, 0, 5), 2.5, 0, 15.0, None),
        (2, 8, T(2021, 2, 3, 12), 1, 0, "delivered", 5, None, None, None, None, None),
        (3, 8, T(2021, 2, 4, 12), 1, 12, "cancelled", 5, None, None, None, None, None),
        (4, 9, T(2021, 2, 5, 12), 1, 10, "waiting", None, None, None, None, None, None),
        (5, 9, T(2021, 3, 5, 12), 1, 12, "delivered", None, T(2021, 3, 5, 12, 1, 30), 4.1, 10, 1.5, pytest.approx(24.6))]


def test_profit_by_month(tables):
    rows = [tuple(r) for r in pricing.profit_by_month(*tables).orderBy("month").collect()]
    assert rows == [(dt.date(2021, 1, 1), 22, 12.5, 3.75, 18.25), (dt.date(2021, 2, 1), 0, 0.0, 0.0, 0.0),
                    (dt.date(2021, 3, 1), 12, 4.1, pytest.approx(1.23), pytest.approx(10.77))]


def test_changed_counts(spark):
    draw = random.Random(2)
    version = lambda: [(draw.choice(["a", "b", None]), draw.randint(1, 4)) for _ in range(60)]
    before, after = version(), version()
    frames = [spark.createDataFrame(rows, "code string, n long") for rows in (before, after)]
    old, new = Counter(before), Counter(after)
    expected = {row: (old[row], new[row]) for row in old | new if old[row] != new[row]}
    found = quality.changed_counts(*frames).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected) > 5
    assert quality.changed_counts(frames[0], frames[0]).count() == 0
