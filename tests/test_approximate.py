"""Sketch-based estimates stay within their stated error of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import delivery, loyalty


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_buyers_within_five_percent(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    estimate = loyalty.approx_daily_buyers(spark, root)
    purchases = loyalty.raw_loyalty_tables(spark, root).purchases
    exact = purchases.groupBy("order_date").agg(F.count_distinct("customer_id").alias("exact"))
    joined = exact.join(estimate, "order_date", "full").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.n_customers - r.exact) <= 0.05 * r.exact, r


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_unique_customers_within_two_percent(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    estimate = delivery.approx_unique_customers(spark, root).first().n_customers
    exact = delivery.unique_customers(spark, root).first().n_customers
    assert abs(estimate - exact) <= 0.02 * exact


def test_duration_percentiles_near_exact_positions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.runner_id: (r.p50, r.p90) for r in delivery.delivery_duration_percentiles(spark, root).collect()}
    rows = (delivery.clean_deliveries(spark, root)
            .where("cancellation IS NULL AND runner_id IS NOT NULL AND duration IS NOT NULL")
            .select("runner_id", "duration").collect())
    by_runner = {}
    for r in rows:
        by_runner.setdefault(r.runner_id, []).append(r.duration)
    assert set(got) == set(by_runner)
    for runner, values in by_runner.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, value in zip((0.5, 0.9), got[runner]):
            target = -(-int(q * n * 1000) // 1000)  # ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= slack, (runner, q)
