"""Golden cases of the time-series and scalar operators on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelwise.functions import scalar as sc
from panelwise.functions import time_series as ts
from panelwise.functions.factors import adv, rsi, vwap

X = [2.0, 4.0, 4.0, 1.0, 5.0]


def series(spark, values, col="x", ticker="AAA"):
    rows = [(ticker, dt.date(2024, 1, 1) + dt.timedelta(days=i), i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"ticker string, date date, session_idx int, {col} double")


def column(df, expr):
    return [r[0] for r in df.select(expr.alias("v"), "date").orderBy("date").select("v").collect()]


def approx(values):
    return [None if v is None else pytest.approx(v, rel=1e-6) for v in values]


@pytest.mark.parametrize("fn, expected", [
    (lambda: ts.delay("x", 2), [None, None, 2, 4, 4]),
    (lambda: ts.delta("x", 2), [None, None, 2, -3, 1]),
    (lambda: ts.ts_min("x", 3), [None, None, 2, 1, 1]),
    (lambda: ts.ts_max("x", 3), [None, None, 4, 4, 5]),
    (lambda: ts.ts_argmin("x", 3), [None, None, 1, 3, 2]),
    (lambda: ts.ts_argmax("x", 3), [None, None, 2, 1, 3]),
    (lambda: ts.decay_linear("x", 3), [None, None, 11 / 3, 2.5, 3.5]),
    (lambda: ts.ts_rank("x", 3), [None, None, 2.5 / 3, 1 / 3, 1.0]),
    (lambda: ts.ts_sum("x", 3), [None, None, 10, 9, 10]),
    (lambda: ts.ts_product("x", 3), [None, None, 32, 16, 20]),
    (lambda: ts.stddev("x", 3), [None, None, (8 / 9) ** 0.5, 2 ** 0.5, (26 / 9) ** 0.5]),
])
def test_golden_windows(spark, fn, expected):
    assert column(series(spark, X), fn()) == approx(expected)


def test_rsi_golden(spark):
    df = rsi(series(spark, X, "close"), "rsi", window=3)
    assert column(df, F.col("rsi")) == approx([None, None, 100.0, 0.0, 400 / 7])


def test_window_needs_all_values(spark):
    df = series(spark, [1.0, None, 3.0, 4.0, 5.0])
    assert column(df, ts.ts_sum("x", 3)) == [None, None, None, None, 12.0]


def test_product_keeps_sign(spark):
    df = series(spark, [-2.0, 3.0, -1.0])
    assert column(df, ts.ts_product("x", 3)) == [None, None, 6.0]


def test_covariance_with_missing_pair(spark):
    rows = [("A", dt.date(2024, 1, i + 1), i, x, y)
            for i, (x, y) in enumerate([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 4.0)])]
    df = spark.createDataFrame(rows, "ticker string, date date, session_idx int, x double, y double")
    out = df.select("date", ts.covariance("x", "y", 4).alias("c"), ts.correlation("x", "y", 4).alias("r"))
    last = out.orderBy(F.col("date").desc()).first()
    assert last["c"] == pytest.approx(1.333333, rel=1e-6)
    assert last["r"] == pytest.approx(1.154701, rel=1e-6)
    # a second missing pair makes both null
    rows2 = rows[:2] + [("A", dt.date(2024, 1, 3), 2, None, 6.0), rows[3]]
    df2 = spark.createDataFrame(rows2, "ticker string, date date, session_idx int, x double, y double")
    last2 = df2.select("date", ts.covariance("x", "y", 4).alias("c"),
                       ts.correlation("x", "y", 4).alias("r")).orderBy(F.col("date").desc()).first()
    assert last2["c"] is None and last2["r"] is None


def test_adv_and_vwap(spark):
    rows = [("A", dt.date(2024, 1, i + 1), i, c, v)
            for i, (c, v) in enumerate([(10.0, 1.0), (20.0, None), (30.0, 3.0)])]
    df = spark.createDataFrame(rows, "ticker string, date date, session_idx int, close double, volume double")
    a = adv(df, "adv", d=2)
    assert column(a, F.col("adv")) == approx([None, 5.0, 45.0])
    v = vwap(df, "vwap", d=2)
    assert column(v, F.col("vwap")) == [None, None, None]
    v1 = vwap(df, "vwap", d=1)
    assert column(v1, F.col("vwap")) == approx([10.0, None, 30.0])


def test_scalar_null_and_guards(spark):
    df = spark.createDataFrame([(4.0, 1.0, None), (-4.0, 0.0, 2.0), (None, 1.0, 1.0)], "a double, b double, c double")
    rows = df.select(sc.signedpower("a", 0.5).alias("p"), sc.div("a", "b").alias("d"),
                     sc.max_("a", "c").alias("m"), sc.where(sc.gt("a", 0), 1.0, -1.0).alias("w")).collect()
    assert [r["p"] for r in rows] == [2.0, -2.0, None]
    assert [r["d"] for r in rows] == [4.0, None, None]
    assert [r["m"] for r in rows] == [None, 2.0, None]
    assert [r["w"] for r in rows] == [1.0, -1.0, None]
