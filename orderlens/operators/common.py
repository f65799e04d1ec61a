"""Building blocks shared by the analytics operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of repeated rows one task emits for a single counted row.
EXPAND_CHUNK = 10_000


def expand_counts(df: DataFrame, n_col: str = "n", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row with count ``n`` back into ``n`` identical rows.

    Counts of at most ``chunk`` expand where they are. Larger ones are split into
    chunks of that many copies, which are hash-spread over partitions before
    they expand, so a row counting millions of copies (one customer buying all
    day) is emitted by many tasks and no task emits more than ``chunk`` copies
    of it. Only those large counts are shuffled. ``n_col`` is dropped.
    """
    keep = [c for c in df.columns if c != n_col]
    n = F.col(n_col)

    def expanded(rows: DataFrame, size: str) -> DataFrame:
        return rows.select(*keep, F.explode(F.array_repeat(F.lit(0), F.col(size).cast("int"))).alias("_copy")).drop("_copy")

    last_chunk = F.floor((n - 1) / chunk).cast("int")
    chunks = df.where(n > chunk).select(*keep, n, F.explode(F.sequence(F.lit(0), last_chunk)).alias("_chunk"))
    sized = chunks.select(
        *keep, "_chunk",
        F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).alias("_size"))
    spread = sized.repartition(*keep, "_chunk")
    return expanded(df.where(n <= chunk), n_col).unionByName(expanded(spread, "_size"))


def top_rows(df: DataFrame, group: list[str], value: str, lowest: bool = False) -> DataFrame:
    """Rows whose ``value`` is the highest (``lowest``: least) in their ``group``.

    Ties are all kept. Meant for pre-aggregated input, where a group holds
    at most one row per label or calendar day: the per-group extreme is a
    window over that bounded group, computed in the same pass. An empty
    ``group`` means the whole input; that extreme is a one-row aggregate met
    by an equi-join, so no single task has to hold all rows.
    """
    pick = F.min if lowest else F.max
    if not group:
        best = df.agg(pick(value).alias(value))
        return df.join(best, value).select(*df.columns)
    extreme = pick(value).over(Window.partitionBy(*group))
    return df.withColumn("_best", extreme).where(F.col(value) == F.col("_best")).drop("_best")


def lit_date(value: _dt.date | str) -> Column:
    """A date literal from a ``datetime.date`` or 'YYYY-MM-DD' text."""
    return F.lit(str(value)).cast("date")
