"""Order-volume analytics over clean order lines and deliveries.

``lines`` is :func:`~orderlens.operators.cleaning.clean_order_lines` output and
``deliveries`` is :func:`~orderlens.operators.cleaning.clean_deliveries`
output. An order is *delivered* when it has a deliveries row whose
cancellation is NULL. Cancelled and unassigned orders count unless a query
says *delivered*.

Scale notes. Counts and distinct counts aggregate map-side first, so a hot
customer (one code placing a tenth of all lines) costs one partial row per
task. "Delivered" is a left-semi join on order id, which neither repeats
lines nor needs the delivered ids to be unique; the planner broadcasts the
small side when its measured size allows and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def delivered_order_ids(deliveries: DataFrame) -> DataFrame:
    """order_id of every delivery row without a cancellation (may repeat)."""
    return deliveries.where(F.col("cancellation").isNull()).select("order_id")


def delivered_lines(lines: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    """Lines of delivered orders. Without ``deliveries``, all ``lines`` are such already."""
    if deliveries is None:
        return lines
    return lines.join(delivered_order_ids(deliveries), "order_id", "left_semi")


def named_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with their product name; lines of unknown or unnamed products are left out."""
    return lines.join(products.where("pizza_name is not null"), "pizza_id")


def changed() -> Column:
    """True when a line has any exclusion or extra."""
    return (F.size("exclusions") > 0) | (F.size("extras") > 0)


def items_ordered(lines: DataFrame) -> DataFrame:
    """n_items: number of lines."""
    return lines.agg(F.count(F.lit(1)).alias("n_items"))


def unique_customers(orders: DataFrame) -> DataFrame:
    """n_customers: distinct customer ids."""
    return orders.agg(F.count_distinct("customer_id").alias("n_customers"))


def approx_unique_customers(orders: DataFrame, lg_k: int = 16) -> DataFrame:
    """n_customers: HyperLogLog sketch estimate of distinct customer ids.

    Each task builds a fixed-size sketch (2^lg_k buckets, about 0.4% relative
    error at 16) and only the sketches are merged, so no customer id is
    shuffled whatever the volume.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_k)
    return orders.agg(F.hll_sketch_estimate(sketch).alias("n_customers"))


def unique_orders(orders: DataFrame) -> DataFrame:
    """n_orders: distinct order ids."""
    return orders.agg(F.count_distinct("order_id").alias("n_orders"))


def customer_product_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """customer_id, pizza_name, n: lines per customer and product name."""
    return (named_lines(lines, products).groupBy("customer_id", "pizza_name")
            .agg(F.count(F.lit(1)).alias("n")))


def largest_order(lines: DataFrame) -> DataFrame:
    """n_items: most lines of one order."""
    sizes = lines.where("order_id is not null").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.max("n").alias("n_items"))


def largest_delivered_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """n_items: most lines of one delivered order; NULL when none was delivered."""
    return largest_order(delivered_lines(lines, deliveries))


def orders_with_changes(lines: DataFrame) -> DataFrame:
    """customer_id, n_orders: distinct orders having a changed line."""
    return (lines.where(changed()).groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("n_orders")))


def orders_without_changes(lines: DataFrame) -> DataFrame:
    """customer_id, n_orders: distinct orders having an unchanged line."""
    return (lines.where(~changed()).groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("n_orders")))


def delivered_change_counts(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """customer_id, n_changed, n_unchanged over lines of delivered orders."""
    return (delivered_lines(lines, deliveries).groupBy("customer_id")
            .agg(F.count_if(changed()).alias("n_changed"),
                 F.count_if(~changed()).alias("n_unchanged")))


def delivered_by_product(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """pizza_name, n: delivered lines per product name."""
    return (named_lines(delivered_lines(lines, deliveries), products)
            .groupBy("pizza_name").agg(F.count(F.lit(1)).alias("n")))


def delivered_with_both_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """n: delivered lines with at least one exclusion and one extra."""
    both = (F.size("exclusions") > 0) & (F.size("extras") > 0)
    return delivered_lines(lines, deliveries).agg(F.count_if(both).alias("n"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """hour, n_items: lines per hour of day (0-23), all dates together."""
    return (lines.where("order_time is not null").groupBy(F.hour("order_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_items")))


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """weekday, n_orders, n_items per English day name of order time."""
    return (lines.where("order_time is not null").groupBy(F.date_format("order_time", "EEEE").alias("weekday"))
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count(F.lit(1)).alias("n_items")))
