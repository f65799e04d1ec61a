"""Shifts, overlapping deliveries, item groups and buyers of periods against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning, loyalty, pricing, quality, shifts, visits

START, MINUTE = dt.datetime(2021, 5, 1, 9), dt.timedelta(minutes=1)
DELIVERIES = ("order_id long, runner_id long, pickup_time timestamp_ntz, distance double, duration int, "
              "cancellation string")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    found = [(draw.randint(1, 150), draw.choice([1, 1, 1, 2, 3, None]), START + draw.randint(0, 6000) * MINUTE,
              draw.choice([None, 2.5, 4.0]), draw.choice([None, 0, 5, 20, 33, 64, 1500]) if k % 5 else 12,
              "no" if k % 11 == 0 else None) for k in range(260)]
    return found + found[:20] + [(7, 1, None, 1.0, 5, None), (1, 4, START, None, 10, None), (2, 4, START + 10 * MINUTE, None, 10, None)]


def under_way(rows):
    return [(o, r, t, t + (n or 0) * MINUTE, km) for o, r, t, km, n, note in rows if r and t and not note]


def test_overlapping_deliveries(spark, rows):
    expected: dict[tuple, float] = {}
    for (o1, r1, s1, e1, _), (o2, r2, s2, e2, _) in combinations(under_way(rows), 2):
        overlap = (min(e1, e2) - max(s1, s2)) / MINUTE
        if r1 == r2 and o1 != o2 and overlap > 0 and e1 > s1 and e2 > s2:
            key = r1, min(o1, o2), max(o1, o2)
            expected[key] = max(overlap, expected.get(key, 0))
    found = shifts.overlapping_deliveries(spark.createDataFrame(rows, DELIVERIES)).collect()
    assert len(expected) > 50 and {tuple(r)[:3]: r.overlap_minutes for r in found} == expected and len(found) == len(expected)


def test_courier_shifts(spark, rows):
    expected = []
    for courier in (1, 2, 3, 4):
        own = sorted((s, e, km or 0) for _, r, s, e, km in under_way(rows) if r == courier)
        for i, (s, e, km) in enumerate(own):
            before = [other_end for t, other_end, _ in own if t < s]
            new = s not in [t for t, _, _ in own[:i]] and (not before or s > max(before) + 120 * MINUTE)
            if new:
                expected.append([courier, s, e, 0, 0.0, set()])
            shift = expected[-1]
            shift[2], shift[3], shift[4] = max(shift[2], e), shift[3] + 1, shift[4] + km
            shift[5].update(s + k * MINUTE for k in range(int((e - s) / MINUTE)))
    found = shifts.courier_shifts(spark.createDataFrame(rows, DELIVERIES)).orderBy("runner_id", "shift_start").collect()
    assert [tuple(r) for r in found] == [(*x[:5], float(len(x[5]))) for x in expected] and len(found) > 12


def test_items_bought_in_groups(spark, scratch):
    draw = random.Random(5)
    menu = [(k, f"item {k % 11}", k) for k in range(13)]
    items = [(v, None, None, k) for v in range(400) for k in draw.choices(range(14), [9, 8, 7, 6, 5, 4] + [1] * 8, k=draw.randint(1, 7))]
    baskets = [b for v in range(400) if (b := {f"item {k % 11}" for w, _, _, k in items if w == v and k < 13})]
    names, expected = sorted({n for b in baskets for n in b}), {}
    for size in range(3, 8):
        for group in combinations(names, size):
            if (n := sum(b.issuperset(group) for b in baskets)) >= 10:
                expected[group] = n
    def keep(df, name):
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    table = spark.createDataFrame(items, "visit_id long, customer_id string, visit_time timestamp_ntz, product_id long")
    menu = spark.createDataFrame(menu, "product_id long, product_name string, price int")
    found = visits.items_bought_in_groups(table, menu, keep).collect()
    assert {tuple(r["items"]): r.n_visits for r in found} == expected and len(found) == len(expected) > 20
    for r in found:
        chance = prod(sum(i in b for b in baskets) / len(baskets) for i in r["items"])
        assert r.lift == pytest.approx(r.share / chance) and r.share == r.n_visits / len(baskets)


def test_buyers_in_any_period(spark):
    draw = random.Random(3)
    rows = [(f" C{draw.randint(1, 900)} ".strip() if k % 3 else "C1", dt.date(2021, draw.choice([1, 2, 5]), draw.randint(1, 28)), 1) for k in range(3000)]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date date, product_id long")
    found = {tuple(r)[:2]: r.n_customers for r in loyalty.buyers_in_any_period(loyalty.buyer_summaries(purchases)).collect()}
    months = [dt.date(2021, m, 1) for m in (1, 2, 5)]
    assert sorted(found) == [(a, b) for a in months for b in months if a <= b]
    for (a, b), n in found.items():
        exact = len({c for c, day, _ in rows if a <= day.replace(day=1) <= b})
        assert abs(n - exact) <= 0.05 * exact


def test_summaries_count_lines_of_unnamed_products(spark):
    lines = spark.createDataFrame([(1, 5, 1, [], [], START), (1, 5, 99, [], [], START), (2, 6, 99, [], [], START)],
                                  "order_id long, customer_id long, pizza_id long, exclusions array<long>, extras array<long>, order_time timestamp_ntz")
    deliveries = spark.createDataFrame([(1, 1, START, 1.0, 5, None), (2, 1, START, 1.0, 5, None)], DELIVERIES)
    products = spark.createDataFrame([(1, "Meat Lovers")], "pizza_id long, pizza_name string")
    assert [tuple(r) for r in pricing.daily_delivery_report(lines, deliveries, products).collect()] == [(START.date(), 2, 3, 2, 0, 12)]
    assert sorted(tuple(r)[:5] for r in pricing.customer_order_summary(lines, deliveries, products).collect()) == [
        (5, 1, 2, 2, 12), (6, 1, 1, 1, 0)]
    assert pricing.revenue(lines, deliveries, products).first().amount == 12


def test_keys_of_several_columns(spark):
    child = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, None), (3, 1)], "a int, b int")
    parent = spark.createDataFrame([(1, 1), (3, 3)], "x int, y int")
    assert sorted(quality.key_violations(child, ["a", "b"]).collect()) == [(1, 2, 2), (2, None, 1)]
    assert sorted(quality.missing_parents(child, parent, {"a": "x", "b": "y"}).collect()) == [(1, 2), (1, 2), (3, 1)]


def test_id_lists_with_slots(spark):
    table = spark.createDataFrame([("4; 5;x;6",), ("7",), (None,)], "ids string")
    found = cleaning.parse_id_lists(table, ["ids"], sep=";", slots=2).collect()
    assert [tuple(r) for r in found] == [([4, 5, 6], 4, 5), ([7], 7, None), ([], None, None)]


def test_deliveries_of_usual_length_are_looked_up_once(spark):
    seconds = spark.createDataFrame([(60,), (1500,), (8192,), (8193,), (131072,), (131073,)], "s long")
    found = [r[0] for r in seconds.select(shifts._stretch(F.col("s"))).collect()]
    assert found == [8192, 8192, 8192, 131072, 131072, 2097152]
