"""Literal results for large ids, long decimals, exact ties and constant columns."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orderlens.functions.text import leading_integer, parse_id_list
from orderlens.operators import couriers, orders
from orderlens.plans import delivery


@pytest.mark.parametrize("text, ids", [
    ("1234567890123456789, 5", [1234567890123456789, 5]),
    ("0000000000000000000004", [4]),
    ("99999999999999999999, 7", [7]),
])
def test_ids_of_any_length_that_fit_are_kept(spark, text, ids):
    assert spark.createDataFrame([(text,)], "t string").select(parse_id_list("t")).first()[0] == ids


@pytest.mark.parametrize("text, minutes", [("1234567890 min", 1234567890), ("0000000025 min", 25), ("99999999999", None)])
def test_whole_numbers_of_any_length_that_fit_are_kept(spark, text, minutes):
    assert spark.createDataFrame([(text,)], "t string").select(leading_integer("t")).first()[0] == minutes


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "order_id long, runner_id long, distance double, duration int, cancellation string")


def test_speeds_round_from_the_exact_mean(spark):
    """Thirds, sixths and sevenths that meet at a tie round up."""
    cases = {1: [(1.0, 18000), (1.0, 9000)], 2: [(1.0, 7), (6.0, 7)], 3: [(0.005, 60)], 4: [(7.0, 9), (8.0, 7), (1.0, 13)]}
    rows = [(k, 1, d, m, None) for k, own in cases.items() for d, m in own]
    found = {r.order_id: r.kmh for r in couriers.delivery_speed(_deliveries(spark, rows)).collect()}
    for k, own in cases.items():
        mean = sum(Fraction(str(d)) * 60 / m for d, m in own) / len(own)
        assert found[k] == float(Fraction(int(mean * 100 + Fraction(1, 2)), 100))


def test_long_and_absurd_distances(spark):
    rows = [(1, 1, 1.00499999999999, 10, None), (2, 1, 1e30, 10, None)]
    lines = spark.createDataFrame([(1, 7), (2, 8)], "order_id long, customer_id long")
    found = dict(couriers.customer_distance(lines, _deliveries(spark, rows)).collect())
    assert found[7] == 1.0 and found.get(8) is None


def test_constant_columns_have_no_correlation_or_line(spark):
    n = spark.range(147, numPartitions=3)
    same_size = n.select(F.lit(1).alias("n_items"), (F.col("id") / 7).alias("prep_minutes"))
    same_time = n.select((F.col("id") % 5).alias("n_items"), F.lit(0.1).alias("prep_minutes"))
    assert couriers.prep_time_correlation(same_size).first()[0] is None
    assert couriers.prep_time_correlation(same_time).first()[0] is None
    assert tuple(couriers.prep_time_per_item(same_size).first())[1:] == (None, None)


def test_rows_without_keys_form_no_groups(spark):
    lines = spark.createDataFrame([(None, None, 1)] * 3 + [(1, None, 2)], "order_id long, order_time timestamp_ntz, pizza_id long")
    names = spark.createDataFrame([(1, None), (2, "Plain")], "pizza_id long, pizza_name string")
    registry = spark.createDataFrame([(1, None)], "runner_id long, registration_date date")
    assert orders.largest_order(lines).first()[0] == 1
    assert [r.pizza_name for r in orders.named_lines(lines, names).collect()] == ["Plain"]
    for empty in (orders.volume_by_hour(lines), orders.volume_by_weekday(lines),
                  couriers.signups_by_iso_week(registry), couriers.signups_by_period(registry)):
        assert empty.count() == 0


@pytest.mark.parametrize("job", [delivery.clean_order_lines, delivery.clean_deliveries, delivery.clean_recipes, delivery.clean_products])
def test_cleaning_jobs_write_and_replace_their_table(spark, small, job):
    first, again = job(spark, small), job(spark, small)
    assert first.inputFiles() and again.count() == spark.read.parquet(*{f.rsplit("/", 1)[0] for f in again.inputFiles()}).count()
