"""Physical plans stay on the JVM, prune columns and avoid cross products."""

from __future__ import annotations

import pytest

from orderlens.operators import ingredients
from orderlens.plans import delivery, loyalty, reference_sql

# Batch jobs that return a plan without writing anything.
NAMES = [n for n in reference_sql.names()
         if n not in reference_sql.SAME_RESULT and n not in reference_sql.REPORTS
         and n not in {"load_loyalty_tables", "prepare_delivery_tables", "stream_volume_by_hour"}]
NAMES += ["approx_daily_buyers", "approx_unique_customers", "delivery_duration_percentiles"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for name in NAMES:
        yield name, getattr(delivery, name, None) or getattr(loyalty, name)


@pytest.mark.parametrize("name,fn", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_python_udf_or_cross_product(spark, small, name, fn):
    plan = _plan(fn(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scans_read_only_needed_columns(spark, small):
    # max - min ignores copies, so the optimizer drops the deduplication and
    # the scan needs only the measures.
    plan = _plan(delivery.duration_spread(spark, small))
    assert "ReadSchema: struct<pickup_time:string,distance:string,duration:string>" in plan
    scan = delivery.unique_orders(spark, small)
    assert "ReadSchema: struct<order_id:bigint>" in scan._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small):
    plan = _plan(delivery.orders_missing_delivery(spark, small))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


# The one window without a partition key numbers the k rows left after a
# top-k limit.
WHOLE_TABLE_WINDOWS = {"top_customer_products"}


@pytest.mark.parametrize("name,fn", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_windows_are_partitioned(spark, small, name, fn):
    plan = _plan(fn(spark, small))
    for line in plan.splitlines():
        if "Window [" in line and "], [], [" in line:
            assert name in WHOLE_TABLE_WINDOWS, (name, line.strip()[:120])
            assert "TakeOrderedAndProject" in plan or "limit" in plan.lower()


def test_labels_move_no_lines(spark):
    lines = spark.createDataFrame([(1, 7, 1, [2, 9, 2], [3], None), (2, 7, 5, [], [], None)],
                                  "order_id long, customer_id long, pizza_id long, exclusions array<long>, extras array<long>, order_time timestamp_ntz")
    products = spark.createDataFrame([(1, "Meat Lovers")], "pizza_id long, pizza_name string")
    names = spark.createDataFrame([(2, "Beef"), (3, "Ham"), (9, None)], "topping_id long, topping_name string")
    labels = ingredients.order_item_labels(lines, products.hint("broadcast"), names)
    assert "hashpartitioning" not in _plan(labels)
    assert sorted(map(tuple, labels.collect())) == [(1, "Meat Lovers - Exclude Beef, 9, Beef - Extra Ham"), (2, "5")]
