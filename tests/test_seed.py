"""Results on the small example tables, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.plans import delivery, loyalty

from .seed import write_seed

D = dt.date


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory) -> str:
    return write_seed(spark, str(tmp_path_factory.mktemp("seed")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


def test_customer_spend(spark, seed):
    assert rows(loyalty.customer_spend(spark, seed)) == [("A", 76), ("B", 74), ("C", 36)]


def test_visit_days(spark, seed):
    assert rows(loyalty.visit_days(spark, seed)) == [("A", 4), ("B", 6), ("C", 2)]


def test_first_purchases_keep_ties_and_repeats(spark, seed):
    got = rows(loyalty.first_purchases(spark, seed), "customer_id", "product_name")
    assert got == [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen"), ("C", "ramen")]


def test_top_products(spark, seed):
    assert rows(loyalty.top_products(spark, seed)) == [("ramen", 8)]


def test_top_customer_products_break_ties(spark, seed):
    got = rows(loyalty.top_customer_products(spark, seed))
    assert got == [(1, "A", "ramen", 3), (2, "C", "ramen", 3), (3, "A", "curry", 2)]


def test_favourite_products(spark, seed):
    assert rows(loyalty.favourite_products(spark, seed)) == [
        ("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3)]


def test_first_after_join_skips_join_day(spark, seed):
    assert rows(loyalty.first_after_join(spark, seed)) == [
        ("A", D(2021, 1, 10), "ramen"), ("B", D(2021, 1, 11), "sushi")]


def test_purchases_and_last_before_join(spark, seed):
    assert rows(loyalty.purchases_before_join(spark, seed), "customer_id", "order_date", "product_name") == [
        ("A", D(2021, 1, 1), "curry"), ("A", D(2021, 1, 1), "sushi"), ("B", D(2021, 1, 1), "curry"),
        ("B", D(2021, 1, 2), "curry"), ("B", D(2021, 1, 4), "sushi")]
    assert rows(loyalty.last_before_join(spark, seed), "customer_id", "order_date", "product_name") == [
        ("A", D(2021, 1, 1), "curry"), ("A", D(2021, 1, 1), "sushi"), ("B", D(2021, 1, 4), "sushi")]


def test_spend_before_join(spark, seed):
    assert rows(loyalty.spend_before_join(spark, seed)) == [("A", 2, 25), ("B", 3, 40)]


def test_points(spark, seed):
    assert rows(loyalty.loyalty_points(spark, seed)) == [("A", 860), ("B", 940), ("C", 360)]
    assert rows(loyalty.member_points(spark, seed)) == [("A", 1020), ("B", 440)]
    assert rows(loyalty.promo_points(spark, seed)) == [("A", 1370), ("B", 820)]


def test_ledgers(spark, seed):
    ledger = loyalty.membership_ledger(spark, seed).collect()
    assert len(ledger) == 15
    assert sorted(r.customer_id for r in ledger if r.membership == "Y") == ["A"] * 4 + ["B"] * 3
    ranked = loyalty.ranked_ledger(spark, seed).collect()
    by_customer = {}
    for r in sorted(ranked, key=lambda r: (r.customer_id, r.order_date, r.ranking or 0)):
        by_customer.setdefault(r.customer_id, []).append(r.ranking)
    assert by_customer == {"A": [None, None, 1, 2, 3, 3], "B": [None, None, None, 1, 2, 3],
                           "C": [None, None, None]}


def test_member_before_after(spark, seed):
    assert rows(loyalty.member_before_after(spark, seed)) == [
        ("A", D(2021, 1, 7), 2, 25, 4, 51), ("B", D(2021, 1, 9), 3, 40, 3, 34)]


def test_cleaning_collapses_the_repeated_line(spark, seed):
    lines = delivery.clean_order_lines(spark, seed)
    assert lines.count() == 13
    assert lines.where("size(exclusions) > 0").count() == 4
    assert lines.where("size(extras) > 0").count() == 4
    deliveries = delivery.clean_deliveries(spark, seed)
    got = deliveries.selectExpr("sum(distance) AS km", "sum(duration) AS minutes").first()
    assert round(got.km, 6) == 145.2 and got.minutes == 184
    assert sorted(r.order_id for r in deliveries.where("cancellation is not null").collect()) == [6, 9]


def test_order_volume(spark, seed):
    assert rows(delivery.items_ordered(spark, seed)) == [(13,)]
    assert rows(delivery.unique_customers(spark, seed)) == [(5,)]
    assert rows(delivery.unique_orders(spark, seed)) == [(10,)]
    assert rows(delivery.successful_deliveries(spark, seed)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(delivery.largest_order(spark, seed)) == [(2,)]
    assert rows(delivery.orders_with_changes(spark, seed)) == [(103, 2), (104, 2), (105, 1)]
    assert rows(delivery.orders_without_changes(spark, seed)) == [(101, 3), (102, 2), (104, 1)]
    assert rows(delivery.delivered_with_both_changes(spark, seed)) == [(1,)]


def test_distances_and_speeds(spark, seed):
    assert rows(delivery.customer_distance(spark, seed)) == [
        (101, 20.0), (102, 16.73), (103, 23.4), (104, 10.0), (105, 25.0)]
    assert dict(rows(delivery.customer_distance_by_order(spark, seed)))[102] == 18.4
    assert rows(delivery.customer_distance_whole(spark, seed)) == [
        (101, 20.0), (102, 17.0), (103, 23.0), (104, 10.0), (105, 25.0)]
    speeds = {r.order_id: r.kmh for r in delivery.delivery_speed(spark, seed).collect()}
    assert speeds == {1: 37.5, 2: 44.44, 3: 40.2, 4: 35.1, 5: 40.0, 6: None, 7: 60.0,
                      8: 93.6, 9: None, 10: 60.0}
    assert rows(delivery.duration_spread(spark, seed)) == [(30,)]
    assert rows(delivery.delivery_success_rate(spark, seed)) == [(1, 100.0), (2, 75.0), (3, 50.0)]
    assert rows(delivery.avg_pickup_minute(spark, seed)) == [(1, 21.75), (2, 32.67), (3, 10.0)]


def test_courier_signups(spark, seed):
    assert rows(delivery.signups_by_iso_week(spark, seed)) == [(1, 1), (2, 1), (53, 2)]
    assert rows(delivery.signups_by_period(spark, seed)) == [(1, 2), (2, 1), (3, 1)]


def test_prep_time_correlation(spark, seed):
    corr = delivery.prep_time_correlation(spark, seed).first().corr
    assert corr == pytest.approx(0.703, abs=1e-3)


def test_ingredients_and_labels(spark, seed):
    std = dict(rows(delivery.standard_ingredients(spark, seed)))
    assert std[1] == "Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami"
    assert std[2] == "Cheese, Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce"
    extras = {r.topping_name: r.n for r in delivery.extra_counts(spark, seed).collect()}
    assert extras == {"Bacon": 4, "Cheese": 1, "Chicken": 1}
    exclusions = {r.topping_name: r.n for r in delivery.exclusion_counts(spark, seed).collect()}
    assert exclusions == {"Cheese": 3, "BBQ Sauce": 1, "Mushrooms": 1}
    assert rows(delivery.most_common_extra(spark, seed)) == [(1, "Bacon", 4)]
    labels = rows(delivery.order_item_labels(spark, seed))
    assert len(labels) == 13
    assert (7, "Vegetarian - Extra Bacon") in labels
    assert (9, "Meat Lovers - Exclude Cheese - Extra Bacon, Chicken") in labels
    assert (10, "Meat Lovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese") in labels
    assert sum(1 for _, label in labels if " - " not in label) == 7


def test_revenue(spark, seed):
    assert rows(delivery.revenue(spark, seed)) == [(126, "$126")]
    assert rows(delivery.revenue_with_surcharge(spark, seed)) == [(127, "$127")]
    assert rows(delivery.revenue_with_extras(spark, seed)) == [(130, "$130")]
    assert rows(delivery.delivered_by_product(spark, seed)) == [("Meat Lovers", 8), ("Vegetarian", 3)]
