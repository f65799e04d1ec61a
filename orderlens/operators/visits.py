"""Analytics over till receipts: what is bought together in one restaurant visit.

A visit is all rows with one ``visit_id``; rows without one belong to no visit
and are left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_size_by_month(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and money per visit, by the month in which the visit began.

    Columns: month, n_visits, n_items, items_per_visit, largest_visit,
    amount_per_visit. Items that aren't on the menu count, but add no money.
    """
    prices = menu.groupBy("product_id").agg(F.sum("price").alias("price"))
    visits = items.where("visit_id is not null").join(prices, "product_id", "left").groupBy("visit_id").agg(
        F.trunc(F.min("visit_time"), "month").alias("month"), F.count(F.lit(1)).alias("n"), F.sum("price").alias("amount"))
    n_visits, n_items = F.count(F.lit(1)), F.sum("n")
    return visits.where("month is not null").groupBy("month").agg(
        n_visits.alias("n_visits"), n_items.alias("n_items"), (n_items / n_visits).alias("items_per_visit"),
        F.max("n").alias("largest_visit"), (F.coalesce(F.sum("amount"), F.lit(0)) / n_visits).alias("amount_per_visit"))


def items_bought_together(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of product names found in one visit, with shares and lift.

    Columns: item_a, item_b (the greater name), n_visits, share_a, share_b, lift.
    Visits are first reduced to counts of equal baskets. A basket holds each name
    of the menu at most once, so pairs grow with the different baskets, not with
    the visits.
    """
    names = menu.select("product_id", "product_name")
    baskets = items.where("visit_id is not null").join(names, "product_id").groupBy("visit_id").agg(
        F.array_sort(F.collect_set("product_name")).alias("basket")).groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select(F.explode("basket").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    pairs = baskets.select("basket", "n", F.posexplode("basket").alias("at", "item_a")).select(
        "item_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("item_b"), "n")
    both = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("n_visits"))
    every = baskets.agg(F.sum("n").cast("double"))
    a, b = (single.select(F.col("item").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    return both.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "n_visits", (F.col("n_visits") / F.col("n_a")).alias("share_a"),
        (F.col("n_visits") / F.col("n_b")).alias("share_b"),
        (F.col("n_visits") * every.scalar() / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def items_bought_in_groups(items: DataFrame, menu: DataFrame, keep: Callable[[DataFrame, str], DataFrame],
                           least_visits: int = 10, one_in: int = 1000) -> DataFrame:
    """Sets of three or more product names that share many visits: items, n_items, n_visits, share, lift.

    A set counts if it is in at least ``least_visits`` visits and in one of
    ``one_in``. Sets grow by one name per round. As no set is in more visits than its
    parts, only sets that passed grow, and only by names that form a frequent pair
    with their last one. ``keep`` writes a table under a name and reads it back; each
    round starts from the tables of the one before.
    """
    names = menu.select("product_id", "product_name")
    baskets = items.where("visit_id is not null").join(names, "product_id").groupBy("visit_id").agg(
        F.array_sort(F.collect_set("product_name")).alias("basket")).groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    baskets = keep(baskets, "baskets")
    every = baskets.agg(F.sum("n")).scalar()

    def frequent(sets: DataFrame) -> DataFrame:
        return sets.groupBy("items").agg(F.sum("n").alias("n_visits")).where(
            (F.col("n_visits") >= least_visits) & (F.col("n_visits") * one_in >= every))

    single = baskets.select(F.explode("basket").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n_item"))
    after = lambda at: F.slice("basket", at, F.size("basket"))
    sets = baskets.select("basket", "n", F.posexplode("basket").alias("at", "item")).select(
        "basket", "n", F.explode(after(F.col("at") + 2)).alias("last"), F.array("item", "last").alias("items"))
    passed = keep(frequent(sets), "groups-of-2")
    pairs = passed.select(F.col("items")[0].alias("last"), F.col("items")[1].alias("next"))
    found, size = [], 2
    while not passed.isEmpty():
        grown = sets.join(passed.select("items"), "items").join(pairs, "last").where(F.array_contains("basket", F.col("next")))
        size += 1
        sets = keep(grown.select("basket", "n", F.col("next").alias("last"), F.array_append("items", F.col("next")).alias("items")),
                    f"baskets-with-{size}")
        passed = keep(frequent(sets), f"groups-of-{size}")
        found.append(passed)
    groups = found[0] if found else passed
    for more in found[1:]:
        groups = groups.union(more)
    # The product of shares, as a sum of logarithms would round.
    shares = groups.select("items", "n_visits", F.explode("items").alias("item")).join(single, "item").groupBy(
        "items", "n_visits").agg(F.sort_array(F.collect_list(F.col("n_item") / every)).alias("shares"))
    share = F.col("n_visits") / every
    chance = F.aggregate("shares", F.lit(1.0), lambda a, b: a * b)
    return shares.select("items", F.size("items").alias("n_items"), "n_visits", share.alias("share"), (share / chance).alias("lift"))
