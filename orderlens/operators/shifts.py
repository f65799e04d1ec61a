"""Couriers' working time: shifts, and deliveries under way at the same time.

A delivery is under way from its pickup until its duration later. Only rows with a
known courier and pickup that weren't cancelled take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Seconds that hardly any delivery exceeds.
STRETCH = 8192


def _under_way(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` that were made, with the second at which each began and ended."""
    made = deliveries.where("cancellation is null and runner_id is not null and pickup_time is not null")
    start = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("pickup_time"))
    return made.withColumn("start", start).withColumn(
        "end", F.col("start") + 60 * F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0)).cast("long"))


def _stretch(seconds: Column) -> Column:
    """Length of the stretches of time for a delivery of so many seconds: ``STRETCH`` or 16, 256, ... times that."""
    steps = F.ceil(F.log2(seconds / STRETCH) / 4)
    return (STRETCH * F.pow(F.lit(16.0), F.greatest(steps, F.lit(0)))).cast("long")


def overlapping_deliveries(deliveries: DataFrame) -> DataFrame:
    """Orders that one courier was delivering at once: runner_id, order_a (the lesser id), order_b, overlap_minutes.

    Of several rows of an order, those with the longest overlap count. Deliveries
    overlap if one begins while the other is under way. Time is cut into stretches,
    for most deliveries of ``STRETCH`` seconds and for longer ones of 16 times that,
    and so on, so that a delivery touches at most two. It is looked up in the stretch
    in which another of its courier begins, at each length that occurs.
    """
    known = _under_way(deliveries).where("duration > 0 and order_id is not null").select(
        "runner_id", "order_id", "start", "end", _stretch(F.col("end") - F.col("start")).alias("size"))
    known = known.distinct().withColumn("sizes", known.agg(F.collect_set("size")).scalar())

    def place(seconds: Column, size: Column) -> Column:
        return F.floor(seconds / size).cast("long")

    def met(prefix: str, places: Column) -> DataFrame:
        return known.select("runner_id", F.inline(places), *[F.col(c).alias(f"{prefix}_{c}") for c in ("order_id", "start", "end")])

    touched = F.sequence(place(F.col("start"), F.col("size")), place(F.col("end"), F.col("size")))
    under_way = met("a", F.transform(touched, lambda at: F.struct(F.col("size").alias("size"), at.alias("at"))))
    begun = met("b", F.transform("sizes", lambda size: F.struct(size.alias("size"), place(F.col("start"), size).alias("at"))))
    pairs = under_way.join(begun, ["runner_id", "size", "at"]).where("a_order_id <> b_order_id and a_start <= b_start")
    overlap = F.least("a_end", "b_end") - F.col("b_start")
    return pairs.select("runner_id", F.least("a_order_id", "b_order_id").alias("order_a"),
                        F.greatest("a_order_id", "b_order_id").alias("order_b"), overlap.alias("overlap")).where(
        "overlap > 0").groupBy("runner_id", "order_a", "order_b").agg((F.max("overlap") / 60).alias("overlap_minutes"))


def courier_shifts(deliveries: DataFrame, pause: int = 120) -> DataFrame:
    """runner_id, shift_start, shift_end, n_deliveries, km and busy_minutes per shift.

    A shift ends when a courier picks nothing up for more than ``pause`` minutes after
    all earlier deliveries ended. Overlapping time is busy once. Deliveries are run
    through by courier and day; one row per day carries over what earlier days left,
    so a courier's whole history never meets in one group.
    """
    pickups = _under_way(deliveries).groupBy("runner_id", "start").agg(
        F.min("pickup_time").alias("pickup_time"), F.max("end").alias("end"), F.count(F.lit(1)).alias("n"),
        F.sum("distance").alias("km")).withColumn("day", F.floor(F.col("start") / 86_400))
    key = ["runner_id", "day"]
    earlier_days = Window.partitionBy("runner_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*key).orderBy("start")
    before = within.rowsBetween(Window.unboundedPreceding, -1)

    ends = pickups.groupBy(*key).agg(F.max("end").alias("last")).select(*key, F.max("last").over(earlier_days).alias("left"))
    # Of null and a value, greatest() takes the value.
    rows = pickups.join(ends, key).withColumn("known_end", F.greatest("left", F.max("end").over(before)))
    begins = F.col("known_end").isNull() | (F.col("start") > F.col("known_end") + 60 * pause)
    rows = rows.withColumn("begin", F.when(begins, F.col("start")))
    begun = rows.groupBy(*key).agg(F.max("begin").alias("last")).select(*key, F.max("last").over(earlier_days).alias("open"))
    rows = rows.join(begun, key).withColumn("shift", F.greatest("open", F.max("begin").over(within)))
    busy = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "known_end"))
    found = rows.groupBy("runner_id", "shift").agg(
        F.min("pickup_time").alias("shift_start"), F.max("end").alias("last"), F.sum("n").alias("n_deliveries"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"), (F.sum(busy) / 60).alias("busy_minutes"))
    length = F.make_dt_interval(secs=(F.col("last") - F.col("shift")).cast("decimal(18,6)"))
    return found.select("runner_id", "shift_start", (F.col("shift_start") + length).alias("shift_end"),
                        "n_deliveries", "km", "busy_minutes")
