"""Data-quality checks: repeated rows, key violations, orphans and profiles.

Checks report problems as rows; they never stop a pipeline. Each is one
aggregate or one anti-join, so it runs as a normal distributed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import NOTHING, null_if_nothing, strip_ws
from orderlens.operators import cleaning


def duplicate_groups(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Groups of rows equal in ``cols`` (NULL equals NULL) held two or more times.

    Output: the group columns and ``n``, the number of rows in the group.
    The count is combined map-side, so a hot group costs one partial row
    per task before the shuffle.
    """
    cols = cols or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def key_violations(df: DataFrame, keys: str | list[str], **facts: Column) -> DataFrame:
    """Values of ``keys``, one column or several, that hold a NULL or belong to more than one row.

    Output: the key columns, ``n_rows`` and any ``facts``, aggregates by name that
    help to tell the rows apart.
    """
    keys = [keys] if isinstance(keys, str) else keys
    found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *[c.alias(name) for name, c in facts.items()])
    return found.where((F.col("n_rows") > 1) | F.greatest(*[F.isnull(k).cast("int") for k in [*keys, keys[0]]]).cast("boolean"))


def missing_parents(child: DataFrame, parent: DataFrame, on: str | dict[str, str]) -> DataFrame:
    """Rows of ``child`` whose key has no row in ``parent``.

    ``on`` names the key column, or maps each column of ``child`` to that of
    ``parent``. Rows with a NULL in the key refer to nothing and are left out.
    """
    on = {on: on} if isinstance(on, str) else on
    known = parent.select(*[F.col(p).alias(c) for c, p in on.items()])
    return child.dropna(subset=[*on]).join(known, [*on], "left_anti").select(*child.columns)


def changed_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Different rows that two versions of a table don't hold equally often.

    Output: the columns of ``before``, ``n_before`` and ``n_after``. NULL equals
    NULL. Copies are counted before the shuffle, so a row repeated many times
    costs one counted row per task.
    """
    flagged = lambda df, old, new: df.select(
        *before.columns, F.lit(old).cast("long").alias("n_before"), F.lit(new).cast("long").alias("n_after"))
    counts = flagged(before, 1, 0).union(flagged(after, 0, 1)).groupBy(*before.columns).agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    return counts.where(F.col("n_before") != F.col("n_after"))


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per value of ``key`` as column ``name``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def profile_columns(df: DataFrame, sentinels: tuple[str, ...] = NOTHING) -> DataFrame:
    """One row per column: type name, rows, real NULLs and sentinel values.

    A sentinel is a text value equal to one of ``sentinels`` after trimming;
    non-text columns have none. All counts come from a single aggregate.
    """
    aggs, rows = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"null_{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(strip_ws(c).isin(*sentinels)).alias(f"sent_{i}"))
            sentinel = F.col(f"sent_{i}")
        else:
            sentinel = F.lit(0).cast("bigint")
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("n_rows"),
            F.col(f"null_{i}").alias("n_null"),
            sentinel.alias("n_sentinel")))
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    return counts.select(F.inline(F.array(*rows)))


def differing_dates(rows: DataFrame, key: str, date: str) -> DataFrame:
    """Non-null keys whose rows hold two or more different dates: key, n_rows, n_dates, first_date, last_date."""
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(date).alias("n_dates"),
                 F.min(date).alias("first_date"), F.max(date).alias("last_date"))
            .where(F.col("n_dates") > 1))


def values_lost_in_cleaning(raw_lines: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Stored values that cleaning discards: order_id, column_name, value and n, how often.

    In id lists these are single entries, in courier measures whole texts, also
    those dropped because another measure of the row reads 'null'.
    """
    def lost(column: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(column).alias("column_name"), v.alias("value")))

    tokens = {c: F.filter(cleaning.junk_tokens(c), lambda t: ~t.isin(*NOTHING)) for c in ("exclusions", "extras")}
    from_lines = raw_lines.select("order_id", F.inline(F.concat(*[
        lost(c, F.coalesce(t, F.array().cast("array<string>"))) for c, t in tokens.items()])))
    measures = cleaning.MEASURE_COLUMNS
    stored = raw_deliveries.withColumns({f"stored_{c}": null_if_nothing(strip_ws(c)) for c in measures})
    read = cleaning.read_measures(stored)
    from_deliveries = read.select("order_id", F.inline(F.concat(*[
        lost(c, F.array_compact(F.array(F.when(F.col(c).isNull(), F.col(f"stored_{c}"))))) for c in measures])))
    return from_lines.union(from_deliveries).groupBy("order_id", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
