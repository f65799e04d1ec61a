"""Revenue of delivered items and per-day / per-customer delivery summaries.

A line's price is set by its product name: ``Vegetarian`` costs 10, every
other product 12 (both parameters). Lines whose product has no name bring no
revenue, but count in the summaries per day and customer. Amounts are integer sums, exact at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import exact_sum_double
from orderlens.functions.text import dollars
from orderlens.operators.orders import delivered_lines, delivered_order_ids

# Price by product name, and the price of every other product.
PRICES = {"Vegetarian": 10}
DEFAULT_PRICE = 12
# Ingredient id charged by the surcharge, and the charge per item or extra.
SURCHARGE_TOPPING = 4
EXTRA_FEE = 1
# What couriers are paid per kilometre.
PAY_PER_KM = 0.30


def price_of(name: Column, prices: dict[str, int] | None = None,
             default_price: int = DEFAULT_PRICE) -> Column:
    """Price of a product from its name."""
    prices = PRICES if prices is None else prices
    price = F.lit(default_price)
    for product, value in prices.items():
        price = F.when(name == product, F.lit(value)).otherwise(price)
    return price.cast("long")


def priced_lines(lines: DataFrame, products: DataFrame, prices: dict[str, int] | None = None,
                 default_price: int = DEFAULT_PRICE, keep_unnamed: bool = False) -> DataFrame:
    """Lines with pizza_name and price; lines of unnamed products are left out, or kept with price 0."""
    if keep_unnamed:
        named = products.withColumn("price", price_of(F.col("pizza_name"), prices, default_price))
        return lines.join(named, "pizza_id", "left").withColumn("price", F.coalesce("price", F.lit(0).cast("long")))
    return lines.join(products, "pizza_id").withColumn(
        "price", price_of(F.col("pizza_name"), prices, default_price))


def _amount_row(priced: DataFrame, extra: Column | None = None) -> DataFrame:
    value = F.col("price") if extra is None else F.col("price") + extra
    amount = F.coalesce(F.sum(value), F.lit(0).cast("long"))
    return priced.agg(amount.alias("amount")).select("amount", dollars("amount").alias("revenue"))


def revenue(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
            prices: dict[str, int] | None = None, default_price: int = DEFAULT_PRICE) -> DataFrame:
    """amount, revenue: prices of all delivered lines, and as '$<amount>'."""
    priced = priced_lines(delivered_lines(lines, deliveries), products, prices, default_price)
    return _amount_row(priced)


def revenue_with_surcharge(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
                           topping_id: int = SURCHARGE_TOPPING, fee: int = EXTRA_FEE,
                           prices: dict[str, int] | None = None,
                           default_price: int = DEFAULT_PRICE) -> DataFrame:
    """Revenue plus ``fee`` per delivered line whose extras hold ``topping_id``."""
    charge = F.when(F.array_contains("extras", F.lit(topping_id)), F.lit(fee)).otherwise(0)
    priced = priced_lines(delivered_lines(lines, deliveries), products, prices, default_price)
    return _amount_row(priced, charge)


def revenue_with_extras(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
                        fee: int = EXTRA_FEE, prices: dict[str, int] | None = None,
                        default_price: int = DEFAULT_PRICE) -> DataFrame:
    """Revenue plus ``fee`` for every extra on a delivered line, repeats included."""
    charge = F.size("extras") * fee
    priced = priced_lines(delivered_lines(lines, deliveries), products, prices, default_price)
    return _amount_row(priced, charge)


def product_revenue(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
                    prices: dict[str, int] | None = None,
                    default_price: int = DEFAULT_PRICE) -> DataFrame:
    """pizza_id, pizza_name, n_items, amount of delivered lines per product."""
    priced = priced_lines(delivered_lines(lines, deliveries), products, prices, default_price)
    return priced.groupBy("pizza_id", "pizza_name").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("amount"))


def _order_status(deliveries: DataFrame) -> DataFrame:
    """order_id, delivered, cancelled: whether the order has a delivered row, and
    whether it has a cancelled row but no delivered one."""
    status = deliveries.groupBy("order_id").agg(
        F.max(F.col("cancellation").isNull()).alias("delivered"),
        F.max(F.col("cancellation").isNotNull()).alias("has_cancel"))
    return status.select("order_id", "delivered",
                         (F.col("has_cancel") & ~F.col("delivered")).alias("cancelled"))


def daily_delivery_report(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Per order day: orders, items, delivered and cancelled orders, delivered amount.

    Lines are reduced to one row per order before meeting the delivery
    status, so the join is order-sized, and the day totals are a small
    final aggregate.
    """
    orders = priced_lines(lines, products, keep_unnamed=True).groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("amount"))
    joined = orders.join(_order_status(deliveries), "order_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    cancelled = F.coalesce(F.col("cancelled"), F.lit(False))
    return joined.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_items").alias("n_items"),
        F.count_if(delivered).alias("n_delivered"),
        F.count_if(cancelled).alias("n_cancelled"),
        F.coalesce(F.sum(F.when(delivered, F.col("amount"))), F.lit(0).cast("long")).alias("amount"))


def customer_order_summary(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer: orders, items, delivered items, amount, first and last order."""
    priced = priced_lines(lines, products, keep_unnamed=True)
    per_order = priced.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("amount"),
        F.min("order_time").alias("first"), F.max("order_time").alias("last"))
    done = delivered_order_ids(deliveries).distinct().withColumn("delivered", F.lit(True))
    joined = per_order.join(done, "order_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    zero = F.lit(0).cast("long")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_items").alias("n_items"),
        F.coalesce(F.sum(F.when(delivered, F.col("n_items"))), zero).alias("n_delivered_items"),
        F.coalesce(F.sum(F.when(delivered, F.col("amount"))), zero).alias("amount"),
        F.min("first").alias("first_order_time"),
        F.max("last").alias("last_order_time"))


def order_table(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order: customer, time, items, value, outcome, courier, waiting time and speed.

    ``status`` is 'delivered' if any courier row of the order isn't cancelled,
    'cancelled' if all are, and 'waiting' if there is none. The courier's figures
    come from one row, the delivered one that was picked up first. The value
    counts cancelled orders too, and lines of unnamed products as 0. Both sides are
    reduced to one row per order before they meet.
    """
    orders = priced_lines(lines, products, keep_unnamed=True).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("amount"))
    # The least struct; NULLs sort first, so a flag before each value puts them last.
    facts = ["pickup_time", "runner_id", "distance", "duration"]
    row = F.struct(F.isnotnull("cancellation").alias("cancelled"),
                   *[c for fact in facts for c in (F.isnull(fact).alias(f"no_{fact}"), F.col(fact))])
    chosen = deliveries.groupBy("order_id").agg(F.min(row).alias("row"))
    status = F.when(F.col("row").isNull(), "waiting").when(F.col("row.cancelled"), "cancelled").otherwise("delivered")
    found = orders.join(chosen, "order_id", "left").select(
        *orders.columns, status.alias("status"), "row.runner_id", "row.pickup_time", "row.distance", "row.duration")
    seconds = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time"))
    return found.withColumns({"wait_minutes": seconds.cast("double") / 60,
                              "speed_kmh": F.try_divide(F.col("distance") * 60, F.col("duration"))})


def profit_by_month(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
                    pay_per_km: float = PAY_PER_KM) -> DataFrame:
    """Per month of ordering: delivered revenue, kilometres driven for it, the couriers' pay and what is left.

    Unknown distances add nothing; an order that was delivered in several trips
    counts each. Courier rows without order lines belong to no month.
    """
    orders = priced_lines(lines, products, keep_unnamed=True).groupBy("order_id").agg(
        F.trunc(F.min("order_time"), "month").alias("month"), F.sum("price").alias("amount"))
    trips = deliveries.where(F.col("cancellation").isNull()).groupBy("order_id").agg(
        F.coalesce(exact_sum_double("distance"), F.lit(0.0)).alias("km"))
    months = orders.join(trips, "order_id").groupBy("month").agg(
        F.sum("amount").alias("amount"), exact_sum_double("km").alias("km"))
    pay = F.col("km") * pay_per_km
    return months.select("month", "amount", "km", pay.alias("courier_pay"), (F.col("amount") - pay).alias("profit"))
