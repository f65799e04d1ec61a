"""Edge cases on small tables made up for the test.

Each test builds the few rows that expose one hazard: promotion and cutoff
boundaries, rank gaps, long and repeated modifier lists, partly missing
measures, all-cancelled couriers, constant order sizes, rounding ties and
broken keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions.text import strip_ws
from orderlens.operators import cleaning, couriers, ingredients, loyalty, pricing, quality
from orderlens.sources.schemas import RAW_SCHEMAS

D, T = dt.date, dt.datetime


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def menu(spark):
    return cleaning.load_menu(raw(spark, "menu", [(1, "sushi", 10), (2, "curry", 15)]))


def test_promotion_week_and_cutoff_boundaries(spark):
    # Joined 2021-01-25: the promotion covers 25-31 January, the cutoff is the 31st.
    members = cleaning.load_members(raw(spark, "members", [("M", D(2021, 1, 25))]))
    purchases = cleaning.load_purchases(raw(spark, "purchases", [
        ("M", D(2021, 1, 24), 2),   # before joining: curry, factor 1 -> 150
        ("M", D(2021, 1, 24), 1),   # before joining: sushi, factor 2 -> 200
        ("M", D(2021, 1, 31), 2),   # promotion day 7 and cutoff day -> 300
        ("M", D(2021, 2, 1), 1),    # after the cutoff: not counted
    ]))
    promo = loyalty.promo_points(purchases, menu(spark), members).collect()
    assert [(r.customer_id, r.points) for r in promo] == [("M", 650)]
    # member_points stops before the cutoff day and only counts from joining.
    assert loyalty.member_points(purchases, menu(spark), members).count() == 0
    week = loyalty.promo_points(purchases, menu(spark), members, days=6).first().points
    assert week == 150 + 200 + 150  # 31 January falls outside a 6-day week


def test_rank_leaves_gaps_after_ties(spark):
    members = cleaning.load_members(raw(spark, "members", [("M", D(2021, 1, 1))]))
    purchases = cleaning.load_purchases(raw(spark, "purchases", [
        ("M", D(2021, 1, 2), 1), ("M", D(2021, 1, 2), 2), ("M", D(2021, 1, 3), 1),
        ("M", D(2020, 12, 31), 1)]))
    ranked = loyalty.ranked_ledger(purchases, menu(spark), members).collect()
    assert sorted((r.order_date, r.ranking or 0) for r in ranked) == [
        (D(2020, 12, 31), 0), (D(2021, 1, 2), 1), (D(2021, 1, 2), 1), (D(2021, 1, 3), 3)]


def test_long_and_repeated_modifier_lists(spark):
    lines = cleaning.clean_order_lines(raw(spark, "customer_orders", [
        (1, 9, 1, "2, 3, 5", "null", T(2021, 1, 1, 12, 0)),
        (2, 9, 1, "", "4, 4", T(2021, 1, 1, 13, 0)),
        (3, 9, 2, "null", "1, 4, 41", T(2021, 1, 1, 14, 0)),
    ]))
    assert sorted(tuple(r.exclusions) for r in lines.collect()) == [(), (), (2, 3, 5)]
    deliveries = cleaning.clean_deliveries(raw(spark, "runner_orders", [
        (1, 1, "2021-01-01 12:10:00", "2km", "10", None),
        (2, 1, "2021-01-01 13:10:00", "2km", "10", None),
        (3, 1, "2021-01-01 14:10:00", "2km", "10", None)]))
    products = cleaning.clean_products(raw(spark, "pizza_names", [(1, "x"), (2, "Vegetarian")]))
    # Cheese (4) twice on one line is charged once; extras are charged per entry.
    assert pricing.revenue(lines, deliveries, products).first().amount == 34
    assert pricing.revenue_with_surcharge(lines, deliveries, products).first().amount == 36
    assert pricing.revenue_with_extras(lines, deliveries, products).first().amount == 39
    names = cleaning.topping_names(raw(spark, "pizza_toppings", [(1, "Bacon"), (4, "Cheese"), (2, "B"), (3, "C"), (5, "E")]))
    labels = {r.order_id: r.label for r in ingredients.order_item_labels(lines, products, names).collect()}
    assert labels == {1: "Meat Lovers - Exclude B, C, E", 2: "Meat Lovers - Extra Cheese, Cheese",
                      3: "Vegetarian - Extra Bacon, Cheese, 41"}


def test_partly_missing_measures(spark):
    rows = cleaning.clean_deliveries(raw(spark, "runner_orders", [
        (1, 1, "2021-01-01 12:00:00", "null", "15 mins", None),  # one 'null' clears all three
        (2, 1, None, "3km", "20", None),                         # a real NULL clears nothing
        (3, 2, "2021-01-01 12:00:00", "4km", "0", None),          # zero duration
        (4, 2, "2021-01-01 12:00:00", "??", "unknown", None),     # unparseable measures
    ])).collect()
    got = {r.order_id: (r.pickup_time, r.distance, r.duration) for r in rows}
    assert got[1] == (None, None, None)
    assert got[2] == (None, 3.0, 20)
    assert got[3][1:] == (4.0, 0)
    assert got[4][1:] == (None, None)
    speeds = couriers.delivery_speed(cleaning.clean_deliveries(raw(spark, "runner_orders", [
        (3, 2, "2021-01-01 12:00:00", "4km", "0", None)]))).first()
    assert speeds.kmh is None


def test_success_rates_and_all_cancelled_courier(spark):
    deliveries = cleaning.clean_deliveries(raw(spark, "runner_orders", [
        (1, 1, "null", "null", "null", "Customer Cancellation"),
        (2, 1, "null", "null", "null", "Restaurant Cancellation: kitchen closed"),
        (3, 2, "2021-01-01 12:00:00", "1", "5", ""),
        (4, 2, "2021-01-01 12:00:00", "1", "5", "null"),
        (5, 2, "null", "null", "null", "Customer Cancellation"),
    ]))
    assert dict(couriers.delivery_success_rate(deliveries).collect()) == {1: 0.0, 2: 67.0}
    registry = cleaning.courier_registry(raw(spark, "runners", [(1, D(2021, 1, 1)), (2, D(2021, 1, 1)), (3, D(2021, 1, 2))]))
    card = {r.runner_id: r for r in couriers.courier_scorecard(registry, deliveries).collect()}
    assert (card[1].n_assigned, card[1].n_delivered, card[1].total_km, card[1].pct) == (2, 0, None, 0.0)
    assert (card[3].n_assigned, card[3].pct, card[3].avg_kmh) == (0, None, None)
    assert card[2].avg_kmh == 12.0


def test_constant_order_size_has_no_correlation(spark):
    lines = cleaning.clean_order_lines(raw(spark, "customer_orders", [
        (1, 9, 1, "", "", T(2021, 1, 1, 12, 0)), (2, 9, 1, "", "", T(2021, 1, 1, 13, 0)),
        (3, 9, 1, "", "", T(2021, 1, 1, 14, 0)), (3, 9, 2, "", "", T(2021, 1, 1, 14, 0))]))
    deliveries = cleaning.clean_deliveries(raw(spark, "runner_orders", [
        (1, 1, "2021-01-01 12:10:00", "2", "10", None),
        (2, 1, "2021-01-01 13:30:00", "2", "10", None),
        (3, 1, "null", "null", "null", "Customer Cancellation")]))  # the large order is never picked up
    prep = couriers.order_prep_times(lines, deliveries)
    assert couriers.prep_time_correlation(prep).first().corr is None
    fit = couriers.prep_time_per_item(prep).first()
    assert (fit.n_orders, fit.slope, fit.intercept) == (2, None, None)


def test_rounding_ties_on_distances(spark):
    lines = cleaning.clean_order_lines(raw(spark, "customer_orders", [
        (1, 7, 1, "", "", T(2021, 1, 1, 12, 0)), (2, 7, 1, "", "", T(2021, 1, 1, 13, 0)),
        (3, 8, 1, "", "", T(2021, 1, 1, 12, 0)), (4, 8, 1, "", "", T(2021, 1, 1, 13, 0))]))
    deliveries = cleaning.clean_deliveries(raw(spark, "runner_orders", [
        (1, 1, "2021-01-01 12:10:00", "16.72", "10", None), (2, 1, "2021-01-01 13:10:00", "16.73", "10", None),
        (3, 1, "2021-01-01 12:10:00", "2", "10", None), (4, 1, "2021-01-01 13:10:00", "3", "10", None)]))
    assert dict(couriers.customer_distance(lines, deliveries).collect()) == {7: 16.73, 8: 2.5}
    # 2.5 km is an exact half: whole km rounds it to the even 2.
    assert dict(couriers.customer_distance_whole(lines, deliveries).collect()) == {7: 17.0, 8: 2.0}


def test_key_checks_find_null_duplicate_and_orphan_keys(spark):
    toppings = raw(spark, "pizza_toppings", [(1, "A"), (1, " A "), (2, "B"), (2, "C"), (None, "D"), (3, "E")])
    got = sorted((r.topping_id or 0, r.n_rows, r.n_names)
                 for r in quality.key_violations(toppings, "topping_id", n_names=F.count_distinct(strip_ws("topping_name"))).collect())
    assert got == [(0, 1, 1), (1, 2, 1), (2, 2, 2)]
    recipes = cleaning.clean_recipes(raw(spark, "pizza_recipes", [(1, "1, 9"), (2, " x ")]))
    orphans = quality.missing_parents(recipes, toppings, "topping_id").collect()
    assert [(r.pizza_id, r.topping_id) for r in orphans] == [(1, 9)]


def test_prices_are_parameters(spark):
    lines = cleaning.clean_order_lines(raw(spark, "customer_orders", [
        (1, 9, 1, "", "", T(2021, 1, 1, 12, 0)), (1, 9, 2, "", "", T(2021, 1, 1, 12, 0))]))
    deliveries = cleaning.clean_deliveries(raw(spark, "runner_orders", [
        (1, 1, "2021-01-01 12:10:00", "2", "10", None)]))
    products = cleaning.clean_products(raw(spark, "pizza_names", [(1, "x"), (2, "Vegetarian")]))
    got = pricing.revenue(lines, deliveries, products, prices={"Meat Lovers": 20}, default_price=5).first()
    assert tuple(got) == (25, "$25")
