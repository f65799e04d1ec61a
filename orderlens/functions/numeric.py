"""Exact rounding and statistics as built-in column expressions.

Averages are reported rounded to a fixed number of decimals. Rounding a
floating-point mean can go the wrong way at a tie (16.725 is stored as
16.72499...), so means are carried as an exact numerator in integer units
and a row count, and rounded with integer arithmetic on decimal(38,0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept when a double measure is turned into integer units: all
# that the shortest text of a double from 0.1 up has.
UNIT_DECIMALS = 16
# Decimal places of quotients that are summed, and of their mean before it is
# rounded for good. The gap absorbs what rounding the quotients added up to.
FINE_DECIMALS = 15
SETTLED_DECIMALS = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_units(c: Column | str, decimals: int = UNIT_DECIMALS) -> Column:
    """A double measure as an exact integer number of 10^-decimals units.

    The double goes through its shortest decimal text (23.4 stays 23.4), so
    the units are the value as written, not its binary approximation. A value
    with more whole digits than a decimal holds gives NULL, as an unknown one.
    """
    scaled = _col(c).try_cast(f"decimal(38,{decimals})")
    factor = F.lit(10 ** decimals).cast(f"decimal({decimals + 1},0)")
    return F.try_multiply(scaled, factor).try_cast("decimal(38,0)")


def int_div(a: Column, b: Column) -> Column:
    """Exact quotient of non-negative integral columns, as decimal(38,0).

    ``a - a % b`` is a multiple of ``b``, so the decimal division is exact.
    """
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - a % b) / b).cast("decimal(38,0)")


def rounded_units_half_up(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """round(num / den * 10^scale), halves away from zero, as an exact integer.

    ``num`` and ``den`` are integral (counts, seconds, units). NULL when
    either is NULL or ``den`` is not positive.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    k = 10 ** scale
    # floor((2k|n| + d) / 2d) is k|n|/d rounded half up.
    q = int_div(F.abs(n) * (2 * k) + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def fine_quotient(units: Column | str, den: Column | str) -> Column:
    """units / den, rounded to the nearest 10^-FINE_DECIMALS, as an integer."""
    den = _col(den).cast("decimal(38,0)") * F.lit(10 ** (UNIT_DECIMALS - FINE_DECIMALS))
    return rounded_units_half_up(units, den, 0)


def mean_of_quotients(total: Column | str, n: Column | str, scale: int = 2) -> Column:
    """The mean of ``n`` fine quotients that add up to ``total``, halves away from zero.

    Thirds and sevenths have no finite decimals, so their sum is off by a little.
    Rounding the mean to a coarser place first restores exact ties.
    """
    den = _col(n).cast("decimal(38,0)") * F.lit(10 ** FINE_DECIMALS).cast("decimal(38,0)")
    settled = rounded_units_half_up(total, den, SETTLED_DECIMALS)
    return ratio_round_half_up(settled, F.lit(10 ** SETTLED_DECIMALS), scale)


def varies(c: Column | str) -> Column:
    """Aggregate: whether a column has two different values."""
    return F.max(_col(c)) > F.min(_col(c))


def units_to_double(units: Column, scale: int) -> Column:
    """An exact integer count of 10^-scale units as the nearest double.

    Below 2^53 both the count and 10^scale are exact doubles, and IEEE
    division rounds their quotient correctly, so this is the double nearest
    to the decimal value.
    """
    return units.cast("double") / (10 ** scale)


def ratio_round_half_up(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """round(num / den, scale) with halves away from zero, exactly, as double."""
    return units_to_double(rounded_units_half_up(num, den, scale), scale)


def exact_sum_double(c: Column | str) -> Column:
    """Sum of a double measure computed exactly in decimal, as double.

    The value does not depend on partitioning or row order, unlike a
    floating-point sum.
    """
    return F.sum(_col(c).try_cast("decimal(30,14)")).cast("string").cast("double")


def ratio_round_half_even(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """round(num / den, scale) with exact halves to the even neighbour."""
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    k = 10 ** scale
    a = (F.abs(n) * k).cast("decimal(38,0)")
    q = int_div(a, d)
    r2 = (a - q * d) * 2
    up = (r2 > d) | ((r2 == d) & (q % 2 == 1))
    mag = q + F.when(up, 1).otherwise(0)
    return F.when(d > 0, units_to_double(F.when(n < 0, -mag).otherwise(mag), scale))


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation; NULL for fewer than two pairs or a constant side.

    Pairs with a NULL on either side are dropped first, and the result is
    clipped to [-1, 1] against rounding noise.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    # Partial deviations of equal values can merge to a little over zero.
    r = F.when(varies(xs) & varies(ys) & ~F.isnan(r), r)
    # greatest/least skip NULLs, so clip only a known value.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
