"""Laws the results must obey on any input, checked on the odd dataset."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning, ingredients, loyalty, orders
from orderlens.plans import delivery
from orderlens.plans import loyalty as loyalty_jobs
from orderlens.sources.tables import read_raw


@pytest.fixture(scope="module")
def tables(spark, odd):
    return delivery.DeliveryTables(spark, odd)


def _sorted(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_cleaning_lines_is_idempotent(spark, tables):
    lines = tables.lines
    as_raw = lines.select(
        "order_id", "customer_id", "pizza_id",
        F.array_join("exclusions", ", ").alias("exclusions"),
        F.array_join("extras", ", ").alias("extras"), "order_time")
    assert _sorted(cleaning.clean_order_lines(as_raw)) == _sorted(lines)


def test_every_raw_line_maps_to_one_clean_line(spark, tables):
    raw = tables.raw("customer_orders")
    per_row = cleaning.order_line_columns(raw)
    assert per_row.count() == raw.count()
    assert per_row.join(tables.lines, cleaning.LINE_COLUMNS, "left_anti").count() == 0


def test_changed_plus_unchanged_is_delivered(spark, tables):
    counts = orders.delivered_change_counts(tables.lines, tables.deliveries)
    totals = orders.delivered_lines(tables.lines, tables.deliveries).groupBy("customer_id").count()
    bad = counts.join(totals, "customer_id").where("n_changed + n_unchanged != count")
    assert bad.count() == 0


def test_one_label_per_line(spark, tables):
    labels = ingredients.order_item_labels(tables.lines, tables.products, tables.names)
    assert labels.count() == tables.lines.count()


def test_ledger_keeps_matched_purchases(spark, odd):
    t = loyalty_jobs.raw_loyalty_tables(spark, odd)
    ledger = loyalty.membership_ledger(t.purchases, t.menu, t.members)
    assert ledger.count() == loyalty.matched_purchases(t.purchases, t.menu).count()


def test_before_and_after_add_up(spark, odd):
    t = loyalty_jobs.raw_loyalty_tables(spark, odd)
    split = loyalty.member_before_after(t.purchases, t.menu, t.members)
    matched = loyalty.matched_purchases(t.purchases, t.menu).join(t.members, "customer_id") \
        .groupBy("customer_id").count()
    bad = split.join(matched, "customer_id", "left").where("n_before + n_after != coalesce(count, 0)")
    assert bad.count() == 0


def test_results_survive_repartitioning(spark, odd):
    raw = read_raw(spark, odd, "customer_orders")
    once = cleaning.clean_order_lines(raw)
    spread = cleaning.clean_order_lines(raw.repartition(13, "customer_id"))
    assert _sorted(once) == _sorted(spread)


def test_expand_counts_restores_repeats(spark):
    from orderlens.operators.common import expand_counts
    counted = spark.createDataFrame([("a", 3), ("b", 1), ("c", 25)], "k string, n long")
    expanded = expand_counts(counted, chunk=4)
    assert sorted(r.k for r in expanded.collect()) == ["a"] * 3 + ["b"] + ["c"] * 25


def test_empty_input_gives_empty_or_zero_results(spark, odd):
    t = delivery.DeliveryTables(spark, odd)
    lines = t.lines.where(F.lit(False))
    assert orders.items_ordered(lines).first().n_items == 0
    assert orders.largest_order(lines).first().n_items is None
    from orderlens.operators import pricing
    assert tuple(pricing.revenue(lines, t.deliveries, t.products).first()) == (0, "$0")
    assert ingredients.most_common_extra(lines, t.names).count() == 0


def test_scorecard_deals_purchases_to_enough_tasks(spark, monkeypatch):
    monkeypatch.setattr(loyalty, "ROWS_PER_TASK", 10)
    rows = spark.range(95).selectExpr("concat('C', id % 3) customer_id", "date_add(date'2021-01-01', cast(id % 7 as int)) order_date", "id % 2 product_id")
    menu = spark.createDataFrame([(1, "sushi", 10)], "product_id long, product_name string, price int")
    members = spark.createDataFrame([], "customer_id string, join_date date")
    found = loyalty.customer_scorecard(rows, menu, members)
    assert ", 10), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.n_purchases, r.n_days, r.total_spent, r.points) for r in found.collect()) == [
        (31, 7, 150, 3000), (32, 7, 160, 3200), (32, 7, 160, 3200)]
