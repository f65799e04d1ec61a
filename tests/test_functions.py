"""Column functions on small rows built here, odd spellings included.

All values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderlens.functions.numeric import (
    ratio_round_half_even, ratio_round_half_up, rounded_units_half_up, safe_corr, to_units)
from orderlens.functions.text import (
    leading_decimal, leading_integer, null_if_nothing, parse_id_list, parse_timestamp, strip_ws)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_id_list(spark):
    cases = {
        None: [], "": [], "null": [], "  null ": [], " ": [],
        "4": [4], "1, 5": [1, 5], "1,5": [1, 5], "2 , 6": [2, 6], "3,  3": [3, 3],
        "x": [], "n/a, 9": [9], "9x, 9": [9], "0x": [], "?, 7, 8": [7, 8], "1,,2": [1, 2],
        "5, 1": [5, 1], "\t12\n": [12], "1 2": [], "-3, 4": [4], "007": [7],
        "12345678901234567890, 2": [2],
    }
    df = one_column(spark, list(cases)).select("v", parse_id_list("v").alias("ids"))
    got = {r.v: r.ids for r in df.collect()}
    assert got == cases


def test_measures(spark):
    df = one_column(spark, ["20km", "23.4", "23.4 km", "5.5km ", "7 KM", ".5km", "5.", "km", None, ""])
    got = [r.d for r in df.select(leading_decimal(strip_ws("v")).alias("d")).collect()]
    assert got == [20.0, 23.4, 23.4, 5.5, 7.0, 0.5, 5.0, None, None, None]
    df = one_column(spark, ["32 minutes", "20 mins", "40", "25mins", "15 minute", "11min",
                            "0", "unknown", "10.5 min", "99999999999", None])
    got = [r.m for r in df.select(leading_integer("v").alias("m")).collect()]
    assert got == [32, 20, 40, 25, 15, 11, 0, None, 10, None, None]


def test_timestamps_and_sentinels(spark):
    df = one_column(spark, ["2020-01-03 00:12:37", "null", "2021-02-30 10:00:00", "2020-01-03", None])
    got = [r.t for r in df.select(parse_timestamp("v").alias("t")).collect()]
    assert got == [dt.datetime(2020, 1, 3, 0, 12, 37), None, None, None, None]
    df = one_column(spark, ["", "null", "Null", " x ", None])
    got = [r.c for r in df.select(null_if_nothing(strip_ws("v")).alias("c")).collect()]
    assert got == [None, None, "Null", "x", None]


def _decimal_round(num: int, den: int, scale: int, mode) -> float:
    return float((Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-scale), rounding=mode))


def test_exact_rounding_matches_decimal(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(300)]
    pairs += [(1, 8), (3, 8), (5, 8), (-5, 8), (1005, 1000), (16725, 1000), (5, 2), (7, 2), (-5, 2)]
    df = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d",
        ratio_round_half_up("n", "d", 2).alias("up"),
        ratio_round_half_even("n", "d", 0).alias("even"),
        rounded_units_half_up("n", "d", 2).alias("units"))
    for r in df.collect():
        assert r.up == _decimal_round(r.n, r.d, 2, ROUND_HALF_UP), (r.n, r.d)
        assert r.even == _decimal_round(r.n, r.d, 0, ROUND_HALF_EVEN), (r.n, r.d)
        assert Decimal(r.units) == (Decimal(r.n) * 100 / Decimal(r.d)).quantize(1, rounding=ROUND_HALF_UP)


def test_rounding_of_a_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "n long, d long")
    assert df.select(ratio_round_half_up("n", "d").alias("r")).first().r is None


def test_units_keep_written_decimals(spark):
    df = one_column(spark, [23.4, 0.1, 16.725, 1e-10], "double")
    got = [int(r.u) for r in df.select(to_units("v").alias("u")).collect()]
    assert got == [234 * 10**15, 10**15, 16725 * 10**13, 10**6]


def test_safe_corr(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, None), (4, 9.0)], "x int, y double")
    assert df.agg(safe_corr("x", "y").alias("r")).first().r > 0.98
    constant = spark.createDataFrame([(1, 2.0), (1, 3.0)], "x int, y double")
    assert constant.agg(safe_corr("x", "y").alias("r")).first().r is None
    single = spark.createDataFrame([(1, 2.0)], "x int, y double")
    assert single.agg(safe_corr("x", "y").alias("r")).first().r is None
    assert single.where(F.lit(False)).agg(safe_corr("x", "y").alias("r")).first().r is None


def test_strict_parsing_raises_on_junk(spark):
    import pytest
    from orderlens.operators.cleaning import parse_id_lists, parse_measures
    clean = spark.createDataFrame([("1, 2",), ("null",), ("",), (None,)], "v string")
    assert [r.v for r in parse_id_lists(clean, ["v"], strict=True).collect()] == [[1, 2], [], [], []]
    junk = spark.createDataFrame([("1, x",)], "v string")
    with pytest.raises(Exception, match="unparseable id list"):
        parse_id_lists(junk, ["v"], strict=True).collect()
    assert parse_id_lists(junk, ["v"]).first().v == [1]
    measures = spark.createDataFrame([("12 mins",), (None,)], "v string")
    assert [r.v for r in parse_measures(measures, {"v": "integer"}, strict=True).collect()] == [12, None]
    unknown = spark.createDataFrame([("unknown",)], "v string")
    with pytest.raises(Exception, match="unparseable v"):
        parse_measures(unknown, {"v": "integer"}, strict=True).collect()


def test_null_together_then_normalize(spark):
    from orderlens.operators.cleaning import normalize_nulls, null_together
    df = spark.createDataFrame([(" null", "5km", "10"), (None, "5km", ""), ("x", "y", "z ")],
                               "a string, b string, c string")
    out = normalize_nulls(null_together(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()
    assert [tuple(r) for r in out] == [(None, None, None), (None, "5km", None), ("x", "y", "z")]
