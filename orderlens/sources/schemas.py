"""Declared schemas of the raw tables.

Every column is nullable: the raw exports promise nothing, and reading with a
declared schema (instead of trusting file footers) makes a type drift fail at
the scan instead of deep inside a query.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DateType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Loyalty programme tables.
PURCHASES = _schema(("customer_id", _S), ("order_date", _D), ("product_id", _L))
MENU = _schema(("product_id", _L), ("product_name", _S), ("price", _I))
VISIT_ITEMS = _schema(
    ("visit_id", _L), ("customer_id", _S), ("visit_time", T.TimestampNTZType()), ("product_id", _L))
MEMBERS = _schema(("customer_id", _S), ("join_date", _D))

# Delivery service tables.
CUSTOMER_ORDERS = _schema(
    ("order_id", _L), ("customer_id", _L), ("pizza_id", _L),
    ("exclusions", _S), ("extras", _S), ("order_time", T.TimestampNTZType()))
RUNNER_ORDERS = _schema(
    ("order_id", _L), ("runner_id", _L), ("pickup_time", _S),
    ("distance", _S), ("duration", _S), ("cancellation", _S))
RUNNERS = _schema(("runner_id", _L), ("registration_date", _D))
RUNNER_AREAS = _schema(("runner_id", _L), ("area", _S), ("registration_date", _D))
PIZZA_NAMES = _schema(("pizza_id", _L), ("pizza_name", _S))
PIZZA_RECIPES = _schema(("pizza_id", _L), ("toppings", _S))
PIZZA_TOPPINGS = _schema(("topping_id", _L), ("topping_name", _S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "menu": MENU,
    "members": MEMBERS,
    "visit_items": VISIT_ITEMS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "runner_areas": RUNNER_AREAS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}
