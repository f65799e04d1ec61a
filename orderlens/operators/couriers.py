"""Courier and customer-experience analytics over clean lines and deliveries.

Means are reported rounded from their exact value: distances are summed as
exact decimal units and rounded with integer arithmetic
(:mod:`orderlens.functions.numeric`), so neither partitioning nor a binary
tie can change a reported figure.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import (
    UNIT_DECIMALS, fine_quotient, mean_of_quotients, ratio_round_half_even,
    ratio_round_half_up, rounded_units_half_up, safe_corr, to_units, varies)
from orderlens.functions.text import strip_ws
from orderlens.operators.common import lit_date

# Start of the first signup period.
PERIOD_ANCHOR = _dt.date(2021, 1, 1)
PERIOD_DAYS = 7


def _delivered(c: str = "cancellation") -> Column:
    return F.col(c).isNull()


def successful_deliveries(deliveries: DataFrame) -> DataFrame:
    """runner_id, n: distinct delivered orders per courier."""
    return (deliveries.where(_delivered() & F.col("runner_id").isNotNull())
            .groupBy("runner_id").agg(F.count_distinct("order_id").alias("n")))


def _distance_sums(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """customer_id, units, n over every (line, delivery row with a distance) pair.

    Lines are first counted per (order, customer), so the join meets at most
    a few rows per order however many lines it has, and each delivery row's
    distance is weighted by its order's line count.
    """
    rows = deliveries.where(F.col("distance").isNotNull()).select(
        "order_id", to_units("distance").alias("units"))
    per_order = lines.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("k"))
    pairs = per_order.join(rows, "order_id")
    return pairs.groupBy("customer_id").agg(
        F.sum(F.col("units") * F.col("k")).alias("units"), F.sum("k").alias("n"))


def _unit_den(n: Column, decimals: int = UNIT_DECIMALS) -> Column:
    return n.cast("decimal(38,0)") * F.lit(10 ** decimals).cast("decimal(38,0)")


def customer_distance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """customer_id, avg_km: mean distance over line-delivery pairs, 2 dp half up."""
    sums = _distance_sums(lines, deliveries)
    return sums.select("customer_id",
                       ratio_round_half_up("units", _unit_den(F.col("n")), 2).alias("avg_km"))


def customer_distance_whole(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """customer_id, avg_km: the same mean in whole km, exact halves to even."""
    sums = _distance_sums(lines, deliveries)
    return sums.select("customer_id",
                       ratio_round_half_even("units", _unit_den(F.col("n")), 0).alias("avg_km"))


def customer_distance_by_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """customer_id, avg_km: mean over a customer's orders of each order's mean distance."""
    per_order = (deliveries.where(F.col("distance").isNotNull()).groupBy("order_id")
                 .agg(F.sum(to_units("distance")).alias("units"), F.count(F.lit(1)).alias("k")))
    order_km = per_order.select("order_id", fine_quotient("units", "k").alias("fine"))
    orders = lines.select("customer_id", "order_id").distinct()
    sums = (orders.join(order_km, "order_id").groupBy("customer_id")
            .agg(F.sum("fine").alias("fine"), F.count(F.lit(1)).alias("n")))
    return sums.select("customer_id", mean_of_quotients("fine", "n").alias("avg_km"))


def duration_spread(deliveries: DataFrame) -> DataFrame:
    """minutes: longest minus shortest known duration; NULL when none is known."""
    return deliveries.agg((F.max("duration") - F.min("duration")).alias("minutes"))


def _fine_speed() -> Column:
    """km/h of a row as a fine quotient: distance x 60 / duration, NULL when unknown."""
    ok = F.col("distance").isNotNull() & F.col("duration").isNotNull() & (F.col("duration") > 0)
    return F.when(ok, fine_quotient(to_units("distance") * 60, "duration"))


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """order_id, runner_id, kmh: mean speed per order and courier, 2 dp half up."""
    speeds = deliveries.select("order_id", "runner_id", _fine_speed().alias("fine"))
    sums = speeds.groupBy("order_id", "runner_id").agg(
        F.sum("fine").alias("fine"), F.count("fine").alias("n"))
    return sums.select("order_id", "runner_id", mean_of_quotients("fine", "n").alias("kmh"))


def _success_pct(n_delivered_rows: Column, n_rows: Column) -> Column:
    """100 x (delivered / all rounded to 2 dp, halves up): a whole percent."""
    return rounded_units_half_up(n_delivered_rows, n_rows, 2).cast("double")


def delivery_success_rate(deliveries: DataFrame) -> DataFrame:
    """runner_id, pct: share of a courier's delivery rows without cancellation."""
    counts = (deliveries.where(F.col("runner_id").isNotNull()).groupBy("runner_id")
              .agg(F.count_if(_delivered()).alias("ok"), F.count(F.lit(1)).alias("n")))
    return counts.select("runner_id", _success_pct(F.col("ok"), F.col("n")).alias("pct"))


def courier_scorecard(registry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per registered courier: assigned, delivered, km, mean speed, pct.

    Two plain aggregations, (courier, order) then courier, instead of two
    distinct counts: no row expansion, and the first shuffle spreads a busy
    courier over its orders.
    """
    ok = _delivered()
    rows = deliveries.where(F.col("runner_id").isNotNull())
    pairs = rows.groupBy("runner_id", "order_id").agg(
        F.max(ok.cast("int")).alias("ok_any"),
        F.sum(F.when(ok, F.col("distance").try_cast("decimal(30,14)"))).alias("km"),
        F.sum(F.when(ok, _fine_speed())).alias("fine"),
        F.count(F.when(ok, _fine_speed())).alias("n_speed"),
        F.count_if(ok).alias("ok_rows"), F.count(F.lit(1)).alias("n_rows"))
    stats = pairs.groupBy("runner_id").agg(
        F.count("order_id").alias("n_assigned"),
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("ok_any"))).cast("long").alias("n_delivered"),
        F.sum("km").cast("string").cast("double").alias("total_km"),
        F.sum("fine").alias("fine"), F.sum("n_speed").alias("n_speed"),
        F.sum("ok_rows").alias("ok_rows"), F.sum("n_rows").alias("n_rows"))
    joined = registry.join(stats, "runner_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "runner_id", "registration_date",
        F.coalesce("n_assigned", zero).alias("n_assigned"),
        F.coalesce("n_delivered", zero).alias("n_delivered"),
        "total_km",
        mean_of_quotients("fine", "n_speed").alias("avg_kmh"),
        _success_pct(F.col("ok_rows"), F.col("n_rows")).alias("pct"))


def signups_by_iso_week(registry: DataFrame) -> DataFrame:
    """week_number, n: couriers per ISO week number, years merged."""
    known = registry.where("registration_date is not null")
    return (known.groupBy(F.weekofyear("registration_date").alias("week_number"))
            .agg(F.count(F.lit(1)).alias("n")))


def signups_by_period(registry: DataFrame, anchor: _dt.date | str = PERIOD_ANCHOR,
                      days: int = PERIOD_DAYS) -> DataFrame:
    """period, n: couriers per ``days``-day period counted from ``anchor`` (period 1)."""
    offset = F.datediff("registration_date", lit_date(anchor))
    period = (F.floor(offset / days) + 1).cast("int")
    known = registry.where("registration_date is not null")
    return known.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("n"))


def avg_pickup_minute(deliveries: DataFrame) -> DataFrame:
    """runner_id, avg_minute: mean clock minute of pickup, 2 dp half up."""
    rows = deliveries.where(F.col("runner_id").isNotNull() & F.col("pickup_time").isNotNull())
    sums = rows.groupBy("runner_id").agg(
        F.sum(F.minute("pickup_time")).alias("s"), F.count(F.lit(1)).alias("n"))
    return sums.select("runner_id", ratio_round_half_up("s", "n", 2).alias("avg_minute"))


def _order_times(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"),
                                         F.count(F.lit(1)).alias("n_items"))


def avg_pickup_wait(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """runner_id, avg_minutes: mean minutes from order to pickup, each order once."""
    pickups = (deliveries.where(F.col("runner_id").isNotNull() & F.col("pickup_time").isNotNull())
               .groupBy("runner_id", "order_id").agg(F.min("pickup_time").alias("pickup_time")))
    waits = pickups.join(_order_times(lines).select("order_id", "order_time"), "order_id")
    seconds = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time"))
    sums = waits.groupBy("runner_id").agg(F.sum(seconds).alias("s"), F.count(F.lit(1)).alias("n"))
    return sums.select("runner_id", ratio_round_half_up("s", F.col("n") * 60, 2).alias("avg_minutes"))


def order_prep_times(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """order_id, order_time, n_items, prep_minutes (NULL without a pickup time)."""
    pickups = (deliveries.where(F.col("pickup_time").isNotNull()).groupBy("order_id")
               .agg(F.min("pickup_time").alias("pickup_time")))
    orders = _order_times(lines).join(pickups, "order_id", "left")
    seconds = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time"))
    return orders.select("order_id", "order_time", "n_items",
                         (seconds.cast("double") / 60).alias("prep_minutes"))


def prep_time_correlation(prep: DataFrame, by: list[str] | None = None) -> DataFrame:
    """corr: Pearson r of n_items and prep_minutes over orders with a pickup.

    With ``by``, one coefficient per group instead of one over all orders
    (``by=["order_id"]`` gives one row per order, each NULL since a single
    point has no correlation).
    """
    r = safe_corr("n_items", "prep_minutes").alias("corr")
    return prep.groupBy(*by).agg(r) if by else prep.agg(r)


def prep_time_per_item(prep: DataFrame) -> DataFrame:
    """n_orders, slope, intercept of the least-squares line prep_minutes ~ n_items."""
    rows = prep.where(F.col("prep_minutes").isNotNull())
    x, y = F.col("n_items").cast("double"), F.col("prep_minutes")
    stats = rows.agg(F.count(F.lit(1)).alias("n_orders"), F.covar_pop(x, y).alias("cxy"),
                     F.var_pop(x).alias("vx"), varies(x).alias("varies"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    slope = F.when(F.col("varies"), F.col("cxy") / F.col("vx"))
    return stats.select("n_orders", slope.alias("slope"),
                        (F.col("my") - slope * F.col("mx")).alias("intercept"))


def delivery_duration_percentiles(deliveries: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """runner_id, p50, p90: approximate percentiles of delivered durations.

    ``percentile_approx`` merges bounded sketches map-side, so a courier
    with a third of all rows never gathers its durations in one task. The
    rank error is at most n / ``accuracy`` (0.1% at the default), well inside
    a 1% tolerance, and the sketch per courier and task stays small.
    """
    rows = deliveries.where(_delivered() & F.col("runner_id").isNotNull()
                            & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return rows.groupBy("runner_id").agg(q.alias("q")).select(
        "runner_id", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def pickup_before_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """runner_id, order_id, order_time, pickup_time, minutes_early: orders whose
    earliest pickup precedes their earliest order time, a clock or entry error.

    Deliveries with a NULL courier are kept with runner_id NULL.
    """
    pickups = (deliveries.where(F.col("pickup_time").isNotNull())
               .groupBy("runner_id", "order_id").agg(F.min("pickup_time").alias("pickup_time")))
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    early = pickups.join(orders, "order_id").where(F.col("pickup_time") < F.col("order_time"))
    seconds = F.timestamp_diff("SECOND", F.col("pickup_time"), F.col("order_time"))
    return early.select("runner_id", "order_id", "order_time", "pickup_time",
                        (seconds.cast("double") / 60).alias("minutes_early"))


def deliveries_before_registration(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Deliveries that couriers picked up before the day of their registration.

    Columns: runner_id, registration_date, n_deliveries (different orders),
    first_pickup, last_pickup. Couriers without such a delivery have no row.
    """
    early = deliveries.where(F.col("cancellation").isNull()).join(registry, "runner_id").where(
        F.col("pickup_time").cast("date") < F.col("registration_date"))
    return early.groupBy("runner_id", "registration_date").agg(
        F.count_distinct("order_id").alias("n_deliveries"),
        F.min("pickup_time").alias("first_pickup"), F.max("pickup_time").alias("last_pickup"))


def peak_deliveries_by_day(deliveries: DataFrame) -> DataFrame:
    """Most deliveries under way at once, per day with a pickup: day, n_pickups, peak, peak_time.

    Pickups and arrivals are summed per second first. A day then has at most
    86,400 rows to run through, and what earlier days left under way comes from
    one total per day.
    """
    known = deliveries.where("cancellation is null and pickup_time is not null and duration > 0")
    arrival = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))
    moves = known.select(F.inline(F.array(
        F.struct(F.col("pickup_time").alias("time"), F.lit(1).alias("change"), F.lit(1).alias("pickup")),
        F.struct(arrival.alias("time"), F.lit(-1).alias("change"), F.lit(0).alias("pickup")))))
    seconds = moves.groupBy("time").agg(F.sum("change").alias("change"), F.sum("pickup").alias("pickups"))
    seconds = seconds.withColumn("day", F.col("time").cast("date"))
    # One row per calendar day, so this window needs no partition.
    days = seconds.groupBy("day").agg(F.sum("change").alias("total"))
    before = days.select("day", (F.sum("total").over(Window.orderBy("day")) - F.col("total")).alias("before"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("time"))
    busy = seconds.withColumn("running", running).where("pickups > 0").join(before, "day")
    # The least of (minus number, time) is the earliest of the busiest moments.
    first = F.min(F.struct((-F.col("before") - F.col("running")).alias("n"), "time"))
    return busy.groupBy("day").agg(F.sum("pickups").alias("n_pickups"), first.alias("first")).select(
        "day", "n_pickups", (-F.col("first.n")).alias("peak"), F.col("first.time").alias("peak_time"))


def area_delivery_report(deliveries: DataFrame, orders: DataFrame, entries: DataFrame) -> DataFrame:
    """area, n_assigned, n_delivered, pct, avg_kmh: deliveries by the courier's home area at the time.

    The area is that of the courier's latest entry up to the day of the order, or
    of the earliest entry if none is that old or the day is unknown. Deliveries of
    couriers without an entry have a NULL area. Entries need a date and an area.
    Deliveries are summed per courier and day before they meet the entries, so
    that a busy courier brings one row per day.
    """
    days = orders.where("order_id is not null").groupBy("order_id").agg(F.min("order_time").cast("date").alias("day"))
    ok = _delivered()
    kmh = F.when(ok & (F.col("duration") > 0), F.col("distance") * 60 / F.col("duration"))
    daily = deliveries.join(days, "order_id", "left").groupBy("runner_id", "day").agg(
        F.count(F.lit(1)).alias("n_assigned"), F.count_if(ok).alias("n_delivered"),
        F.sum(kmh).alias("kmh"), F.count(kmh).alias("n_kmh"))

    # A courier has at most one entry per date here, so the lists are short.
    dated = entries.select("runner_id", strip_ws("area").alias("area"), F.col("registration_date").alias("since")).where(
        "since is not null and area <> ''").groupBy("runner_id", "since").agg(F.min("area").alias("area"))
    moves = dated.groupBy("runner_id").agg(F.array_sort(F.collect_list(F.struct("since", "area"))).alias("moves"))
    until = F.filter("moves", lambda m: m["since"] <= F.col("day"))
    area = F.coalesce(F.try_element_at(until, F.lit(-1)), F.try_element_at("moves", F.lit(1)))["area"]
    placed = daily.join(moves, "runner_id", "left").withColumn("area", area)
    return placed.groupBy("area").agg(
        F.sum("n_assigned").alias("n_assigned"), F.sum("n_delivered").alias("n_delivered"),
        (100 * F.sum("n_delivered") / F.sum("n_assigned")).alias("pct"),
        F.try_divide(F.sum("kmh"), F.sum("n_kmh")).alias("avg_kmh"))
