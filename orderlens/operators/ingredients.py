"""Ingredient analytics: recipes, modifier counts, usage and line labels.

``names`` is :func:`~orderlens.operators.cleaning.topping_names` output (one
trimmed name per ingredient id). An id without a name is shown as its
decimal digits. Modifier lists are exploded once and aggregated map-side;
the ingredient list is joined after aggregation, where it meets at most
one row per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.common import top_rows
from orderlens.operators.orders import delivered_lines


def _name_or_id(name: str, key: str) -> Column:
    return F.coalesce(F.col(name), F.col(key).cast("string"))


def standard_ingredients(recipes: DataFrame, names: DataFrame) -> DataFrame:
    """pizza_id, ingredients: recipe names in ascending id order, joined by ', '.

    A recipe is a short list; it is gathered per product after the join.
    """
    named = recipes.join(names, "topping_id", "left").select(
        "pizza_id", F.struct("topping_id", _name_or_id("topping_name", "topping_id").alias("name"))
        .alias("item"))
    items = named.groupBy("pizza_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return items.select("pizza_id", F.array_join(F.col("items.name"), ", ").alias("ingredients"))


def _id_counts(lines: DataFrame, column: str, by_slot: bool) -> DataFrame:
    """[slot,] topping_id, n: occurrences of each id in a modifier list."""
    if by_slot:
        ids = lines.select(F.posexplode(column).alias("pos", "topping_id")).select(
            (F.col("pos") + 1).cast("int").alias("slot"), "topping_id")
        keys = ["slot", "topping_id"]
    else:
        ids = lines.select(F.explode(column).alias("topping_id"))
        keys = ["topping_id"]
    return ids.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _named(counts: DataFrame, names: DataFrame) -> DataFrame:
    keys = [c for c in counts.columns if c != "n"]
    return counts.join(names, "topping_id", "left").select(*keys, "topping_name", "n")


def extra_counts(lines: DataFrame, names: DataFrame, by_slot: bool = False) -> DataFrame:
    """[slot,] topping_id, topping_name, n: occurrences in extras lists."""
    return _named(_id_counts(lines, "extras", by_slot), names)


def exclusion_counts(lines: DataFrame, names: DataFrame, by_slot: bool = False) -> DataFrame:
    """[slot,] topping_id, topping_name, n: occurrences in exclusions lists."""
    return _named(_id_counts(lines, "exclusions", by_slot), names)


def most_common_extra(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The extra ingredients with the highest count, ties kept."""
    return _named(top_rows(_id_counts(lines, "extras", False), [], "n"), names)


def most_common_exclusion(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The excluded ingredients with the highest count, ties kept."""
    return _named(top_rows(_id_counts(lines, "exclusions", False), [], "n"), names)


def used_ingredients(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, *keys: str) -> DataFrame:
    """[keys,] topping_id, n: how often delivered lines use each ingredient.

    Each recipe ingredient counts once per line unless excluded; each extra
    occurrence counts once more. Delivered lines are first counted per
    (keys, product, exclusions, extras); each combination meets its product's
    recipe list (a short array per product) and explodes once into the ids
    it uses, so lines are read in a single pass.
    """
    done = delivered_lines(lines, deliveries)
    combos = done.groupBy(*keys, "pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("c"))
    recipe_lists = recipes.groupBy("pizza_id").agg(F.collect_list("topping_id").alias("recipe"))
    with_recipe = combos.join(recipe_lists, "pizza_id", "left")
    kept = F.filter(F.coalesce("recipe", F.array().cast("array<bigint>")),
                    lambda t: ~F.array_contains(F.col("exclusions"), t))
    used = with_recipe.select(*keys, F.explode(F.concat(kept, F.col("extras"))).alias("topping_id"), "c")
    return used.groupBy(*keys, "topping_id").agg(F.sum("c").alias("n"))


def ingredient_usage(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                     names: DataFrame) -> DataFrame:
    """topping_id, topping_name, n: ingredients used in delivered lines."""
    total = used_ingredients(lines, deliveries, recipes)
    return total.join(names, "topping_id", "left").select("topping_id", "topping_name", "n")


def order_item_labels(lines: DataFrame, products: DataFrame, names: DataFrame) -> DataFrame:
    """order_id, label: 'Product[ - Exclude a, b][ - Extra c, d]' for every line.

    Names keep list order and repeats. The ingredient list, a short one, is put
    into one map that every line looks its modifiers up in, so no line is moved.
    """
    listed = names.where("topping_id is not null and topping_name is not null")
    named = lines.join(products, "pizza_id", "left").withColumn("names", listed.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name")))).scalar())

    def part(column: str, title: str) -> Column:
        shown = F.transform(column, lambda t: F.coalesce(F.try_element_at("names", t), t.cast("string")))
        return F.when(F.size(column) > 0, F.concat(F.lit(title), F.array_join(shown, ", ")))

    label = F.concat_ws(" - ", _name_or_id("pizza_name", "pizza_id"), part("exclusions", "Exclude "), part("extras", "Extra "))
    return named.select("order_id", label.alias("label"))
