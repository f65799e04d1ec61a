"""Raw operational tables to typed, deduplicated tables.

Each cleaner is one projection; where copies must collapse, one
``dropDuplicates`` adds the single shuffle. Raw input is never modified.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import (
    NOTHING, leading_decimal, leading_integer, null_if_nothing, parse_id_list,
    parse_timestamp, strip_ws)

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
DELIVERY_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"]
MEASURE_COLUMNS = ["pickup_time", "distance", "duration"]

# Display names that replace the stored name of a product, by product id.
PRODUCT_RENAMES = {1: "Meat Lovers"}


# ------------------------------------------------------- generic steps

def normalize_nulls(df: DataFrame, cols: list[str], sentinels: tuple[str, ...] = NOTHING) -> DataFrame:
    """Trim ``cols`` and turn sentinel text into a real NULL, in one projection."""
    return df.withColumns({c: null_if_nothing(strip_ws(c), sentinels) for c in cols})


def null_together(df: DataFrame, cols: list[str], sentinel: str = "null") -> DataFrame:
    """If any of ``cols`` holds ``sentinel`` (after trimming), NULL all of them.

    A real NULL does not trigger it. Run it before :func:`normalize_nulls`,
    which would otherwise erase the sentinel it looks for.
    """
    hit = F.lit(False)
    for c in cols:
        hit = hit | F.coalesce(strip_ws(c) == sentinel, F.lit(False))
    return df.withColumns({c: F.when(~hit, F.col(c)) for c in cols})


def junk_tokens(c: str, sep: str = ",") -> Column:
    """The non-empty tokens of the list ``c`` that are not plain integers."""
    tokens = F.transform(F.split(F.col(c), re.escape(sep)), lambda t: strip_ws(t))
    return F.filter(tokens, lambda t: (t != "") & ~(t.rlike("^[0-9]+$") & t.try_cast("bigint").isNotNull()))


def _n_junk(c: str, sep: str) -> Column:
    """Number of junk tokens of ``c``; none where the whole text means NULL."""
    return F.when(strip_ws(c).isin(*NOTHING) | F.col(c).isNull(), 0).otherwise(F.size(junk_tokens(c, sep)))


def parse_id_lists(df: DataFrame, cols: list[str], sep: str = ",", slots: int | None = None,
                   strict: bool = False) -> DataFrame:
    """Id text in ``cols``, separated by ``sep``, as ``array<bigint>``, never NULL.

    Junk tokens are dropped; with ``strict=True`` a row holding one raises
    instead, for inputs that must be clean. With ``slots``, the first ids of each
    list are also given as columns of their own, ``<col>_1`` and so on, NULL where
    the list is shorter; the list itself keeps all ids.
    """
    parsed = {c: parse_id_list(c, sep) for c in cols}
    if strict:
        for c in cols:
            parsed[c] = F.when(_n_junk(c, sep) == 0, parsed[c]).otherwise(
                F.raise_error(F.concat(F.lit(f"unparseable id list in {c}: "), F.col(c))))
    found = df.withColumns(parsed)
    return found.withColumns({f"{c}_{k}": F.try_element_at(c, F.lit(k)) for c in cols for k in range(1, (slots or 0) + 1)})


# How each measure kind is read from text.
MEASURE_PARSERS = {"timestamp": parse_timestamp, "decimal": leading_decimal, "integer": leading_integer}


def parse_measures(df: DataFrame, kinds: dict[str, str], strict: bool = False) -> DataFrame:
    """Parse measure text in place: a timestamp, or the leading number of the text.

    ``kinds`` maps a column to 'timestamp', 'decimal' or 'integer'. Units and
    spaces after the number are ignored and nothing is converted. Text with
    no number becomes NULL, or raises with ``strict=True``.
    """
    parsed = {c: MEASURE_PARSERS[kind](c) for c, kind in kinds.items()}
    if strict:
        for c in kinds:
            parsed[c] = F.when(F.col(c).isNull() | parsed[c].isNotNull(), parsed[c]).otherwise(
                F.raise_error(F.concat(F.lit(f"unparseable {c}: "), F.col(c))))
    return df.withColumns(parsed)


def explode_id_list(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """(key, out): one row per distinct id of each row's comma-separated ``col``."""
    return (df.select(key, F.explode(parse_id_list(col)).alias(out)).dropDuplicates([key, out]))


def recode_values(df: DataFrame, key: str, col: str, mapping: dict) -> DataFrame:
    """Overwrite ``col`` with ``mapping[key]`` for the keys listed."""
    value = F.col(col)
    for k, v in mapping.items():
        value = F.when(F.col(key) == k, F.lit(v)).otherwise(value)
    return df.withColumn(col, value)


def dedupe_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Collapse rows equal in ``cols`` (all columns by default), NULL equal to NULL."""
    return df.dropDuplicates(cols or df.columns)


# ---------------------------------------------------------------- delivery

def order_line_columns(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed order lines, one per raw row (no collapsing).

    ``exclusions`` and ``extras`` become ``array<bigint>``: sentinels give an
    empty list, junk tokens are dropped, written order and repeats are kept.
    """
    return parse_id_lists(raw, ["exclusions", "extras"], strict=strict).select(*LINE_COLUMNS)


def clean_order_lines(raw: DataFrame, dedupe: bool = True, strict: bool = False) -> DataFrame:
    """Order lines as typed rows; lines identical after cleaning collapse.

    Collapsing hashes all six columns, so a hot customer or order spreads
    over partitions, and copies collapse map-side before the shuffle.
    ``dedupe=False`` keeps one row per raw row.
    """
    lines = order_line_columns(raw, strict)
    return dedupe_rows(lines, LINE_COLUMNS) if dedupe else lines


def read_measures(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Pickup time, distance and duration of courier rows, parsed in place."""
    rows = normalize_nulls(null_together(raw, MEASURE_COLUMNS), MEASURE_COLUMNS)
    return parse_measures(rows, {"pickup_time": "timestamp", "distance": "decimal", "duration": "integer"}, strict)


def delivery_columns(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed courier rows, one per raw row (no collapsing).

    A 'null' in any of pickup time, distance or duration nulls all three (a
    real NULL does not); then text is trimmed and '' and 'null' mean NULL.
    Distance keeps its leading decimal number (km), duration its leading
    whole number (minutes); no unit conversion.
    """
    return normalize_nulls(read_measures(raw, strict), ["cancellation"]).select(*DELIVERY_COLUMNS)


def clean_deliveries(raw: DataFrame, dedupe: bool = True, strict: bool = False) -> DataFrame:
    """Courier rows as typed deliveries; rows identical after cleaning collapse."""
    rows = delivery_columns(raw, strict)
    return dedupe_rows(rows, DELIVERY_COLUMNS) if dedupe else rows


def clean_recipes(raw: DataFrame) -> DataFrame:
    """One row per distinct (pizza_id, topping_id) of the recipe texts."""
    return explode_id_list(raw, "pizza_id", "toppings", "topping_id")


def clean_products(raw: DataFrame, renames: dict[int, str] | None = None) -> DataFrame:
    """One display name per product id: trimmed, least by code point, renamed."""
    renames = PRODUCT_RENAMES if renames is None else renames
    names = raw.groupBy("pizza_id").agg(F.min(strip_ws("pizza_name")).alias("pizza_name"))
    return recode_values(names, "pizza_id", "pizza_name", renames)


def topping_names(raw: DataFrame) -> DataFrame:
    """One name per ingredient id: trimmed, least by code point when several."""
    return (raw.groupBy("topping_id")
            .agg(F.min(strip_ws("topping_name")).alias("topping_name")))


def clean_toppings(raw: DataFrame) -> DataFrame:
    """Distinct ingredient rows with names trimmed."""
    return raw.select("topping_id", strip_ws("topping_name").alias("topping_name")).distinct()


def clean_couriers(raw: DataFrame) -> DataFrame:
    """Distinct courier rows."""
    return raw.distinct()


def courier_registry(runners: DataFrame) -> DataFrame:
    """One row per courier id at its earliest registration date."""
    return runners.groupBy("runner_id").agg(F.min("registration_date").alias("registration_date"))


# ----------------------------------------------------------------- loyalty

def load_purchases(raw: DataFrame) -> DataFrame:
    """Purchases with customer codes trimmed; repeated rows are real and kept."""
    return raw.select(strip_ws("customer_id").alias("customer_id"), "order_date", "product_id")


def load_members(raw: DataFrame) -> DataFrame:
    """One row per trimmed customer code with its earliest known join date.

    Customers whose rows all lack a join date (pending sign-ups) are left out.
    """
    return (raw.where(F.col("join_date").isNotNull())
            .groupBy(strip_ws("customer_id").alias("customer_id"))
            .agg(F.min("join_date").alias("join_date")))


def load_menu(raw: DataFrame) -> DataFrame:
    """The menu as stored."""
    return raw.select("product_id", "product_name", "price")
