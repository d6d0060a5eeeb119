"""Golden cases of the cleaning rules, on small built rows and calendars."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelwise.operators.calendar import Calendar
from panelwise.operators.cleaning import (abnormal_returns, adjust_prices, calendar_audit, coverage_filter,
                                          extract_splits, keep_best, relocate_closed_day, rescale_prices,
                                          trim_delisting_tail)

SESSIONS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]


@pytest.fixture()
def cal(spark):
    return Calendar.from_dates(spark.createDataFrame([(d,) for d in SESSIONS], "date date"))


def rows_on(spark, idx, key="A"):
    return spark.createDataFrame([(key, SESSIONS[i], float(i)) for i in idx], "permno string, date date, v double")


def dates(df):
    return sorted(SESSIONS.index(r["date"]) for r in df.collect())


def test_coverage_ratio(spark, cal):
    kept = coverage_filter(rows_on(spark, [0, 2, 4, 6, 9]), "permno", "date", cal, 0.5)
    assert dates(kept) == [0, 2, 4, 6, 9]
    dropped = coverage_filter(rows_on(spark, [0, 3, 6, 9]), "permno", "date", cal, 0.5)
    assert dates(dropped) == []


def test_delisting_tail(spark, cal):
    out = trim_delisting_tail(rows_on(spark, [1, 2, 3, 4, 7]), "permno", "date", cal)
    assert dates(out) == [1, 2, 3]
    # two runs of gaps: untouched
    out2 = trim_delisting_tail(rows_on(spark, [1, 3, 4, 7]), "permno", "date", cal)
    assert dates(out2) == [1, 3, 4, 7]


def test_calendar_audit(spark, cal):
    rows = rows_on(spark, [1, 3, 4, 5]).unionByName(
        spark.createDataFrame([("A", dt.date(2023, 12, 25), 0.0)], "permno string, date date, v double"))
    out = calendar_audit(rows, "permno", "date", cal).collect()
    missing = sorted(r["date"] for r in out if r["kind"] == "missing")
    off = [r["date"] for r in out if r["kind"] == "off_calendar"]
    assert missing == [SESSIONS[0], SESSIONS[2]]
    assert off == [dt.date(2023, 12, 25)]


def test_abnormal_returns_one_sided(spark):
    df = spark.createDataFrame([("A", SESSIONS[i], c) for i, c in enumerate([1.0, 4.0, 17.0, 1.0])],
                               "ticker string, date date, close double")
    out = abnormal_returns(df, "ticker", "date", "close", 3.0).collect()
    assert len(out) == 1 and out[0]["ret"] == pytest.approx(3.25) and out[0]["date"] == SESSIONS[2]


def test_rescale(spark):
    df = spark.createDataFrame([("A", 3.0, 3.0, 8.0), ("B", 10.0, 10.0, 8.0), ("C", 0.0, 5.0, 8.0)],
                               "symbol string, low double, close double, volume double")
    out = {r["symbol"]: r for r in rescale_prices(df, "symbol", "low", ["low", "close"], "volume", 10.0).collect()}
    assert out["A"]["close"] == 12.0 and out["A"]["volume"] == 2.0
    assert out["B"]["close"] == 10.0 and out["B"]["volume"] == 8.0
    assert out["C"]["close"] == 5.0 and out["C"]["volume"] == 8.0


def test_split_factors(spark):
    df = spark.createDataFrame([("A", SESSIONS[i], f) for i, f in enumerate([0.0, 1.0, -0.5, -1.0, None])],
                               "permno string, date date, facpr double")
    out = sorted((SESSIONS.index(r["effective_date"]), r["ratio"]) for r in
                 extract_splits(df, "permno", "date", "facpr").collect())
    assert out == [(1, 0.5), (2, 2.0)]


def test_adjust_for_split(spark):
    bars = spark.createDataFrame([("A", SESSIONS[0], 100.0, 10.0), ("A", SESSIONS[1], 50.0, 20.0)],
                                 "permno string, date date, close double, volume double")
    splits = spark.createDataFrame([("A", SESSIONS[1], 0.5)], "permno string, effective_date date, ratio double")
    divs = spark.createDataFrame([], "permno string, ex_date date, amount double")
    out = adjust_prices(bars, splits, divs, "permno").orderBy("date").collect()
    assert [r["adj_close"] for r in out] == [50.0, 50.0]
    assert [r["adj_volume"] for r in out] == [20.0, 20.0]


def test_adjust_for_dividend(spark):
    bars = spark.createDataFrame([("A", SESSIONS[0], 100.0, 1.0), ("A", SESSIONS[1], 99.0, 1.0)],
                                 "permno string, date date, close double, volume double")
    splits = spark.createDataFrame([], "permno string, effective_date date, ratio double")
    divs = spark.createDataFrame([("A", SESSIONS[1], 2.0)], "permno string, ex_date date, amount double")
    out = adjust_prices(bars, splits, divs, "permno").orderBy("date").collect()
    assert out[0]["adj_close"] == pytest.approx(98.0) and out[1]["adj_close"] == 99.0


def test_closed_day_move(spark):
    d29, d30, d31 = dt.date(2012, 10, 29), dt.date(2012, 10, 30), dt.date(2012, 10, 31)
    df = spark.createDataFrame([("A", d29, 0.5, 1.0), ("A", d31, None, 3.0), ("B", d29, 0.7, 1.0)],
                               "permno string, date date, divamt double, prc double")
    out = relocate_closed_day(df, "permno", "date", {d29: d31}, ["divamt"]).collect()
    assert [(r["permno"], r["date"], r["divamt"], r["prc"]) for r in out] == [("A", d31, 0.5, 3.0)]
    del d30


def test_keep_best_latest_revision(spark):
    df = spark.createDataFrame([("A", SESSIONS[0], 1.0, dt.date(2020, 1, 1)), ("A", SESSIONS[0], 2.0, None),
                                ("A", SESSIONS[0], 0.5, dt.date(2020, 2, 1)), ("A", SESSIONS[0], 0.5,
                                                                                dt.date(2020, 2, 1))],
                               "ticker string, date date, close double, lastupdated date")
    out = keep_best(df, ["ticker", "date"], ["lastupdated", "close"]).collect()
    assert len(out) == 1 and out[0]["close"] == 0.5


def test_equity_returns_fill(spark, tmp_path):
    from panelwise.plans.common import TableSet
    from panelwise.plans.market import equity_returns_frame

    days = SESSIONS[:5]
    spark.createDataFrame([(d, 1.0, 1.0, 1.0, 1.0, 1.0) for d in days],
                          "date date, close double, volume double, open double, high double, low double") \
        .write.parquet(str(tmp_path / "index_quotes.parquet"))
    sep = [("A", days[1], 10.0), ("A", days[2], None), ("A", days[3], 11.0), ("B", days[0], 5.0),
           ("B", days[4], 5.0)]
    spark.createDataFrame([(t, d, c, c, c, c, 1.0, 0.0, None, dt.date(2020, 1, 1)) for t, d, c in sep],
                          "ticker string, date date, open double, high double, low double, close double, "
                          "volume double, dividends double, closeunadj double, lastupdated date") \
        .write.parquet(str(tmp_path / "sep_prices.parquet"))
    out = equity_returns_frame(TableSet(spark, str(tmp_path))).where(F.col("ticker") == "A").orderBy("date").collect()
    assert [r["session_idx"] for r in out] == [1, 2, 3, 4]
    assert [r["ret"] for r in out] == [0.0, 0.0, pytest.approx(0.1), 0.0]
    assert os.path.exists(tmp_path / "sep_prices.parquet")


def test_row_off_the_calendar_keeps_one_missing_run(spark):
    weekdays = [dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5, 8, 9, 10, 11, 12)]
    cal = Calendar.from_dates(spark.createDataFrame([(d,) for d in weekdays], "date date"))
    days = [*weekdays[:4], dt.date(2024, 1, 6), weekdays[8]]  # a Saturday inside the gap before the last row
    rows = spark.createDataFrame([("A", d) for d in days], "permno string, date date")
    left = trim_delisting_tail(rows, "permno", "date", cal)
    assert sorted(r["date"] for r in left.collect()) == days[:-2]


def test_scalar_functions(spark):
    from panelwise.functions import scalar as sc

    df = spark.createDataFrame([(-2.0, 3.0, True, None), (4.0, 0.0, False, None)], "a double, b double, p boolean, q boolean")
    got = df.select(sc.and_("p", "q"), sc.or_("p", "q"), sc.and_("p", "b"), sc.or_("p", "b"), sc.add("a", "b"), sc.mul("a", "b"),
                    sc.as_number(sc.lt("a", "b")), sc.abs_("a"), sc.sign("a")).collect()
    assert [tuple(r) for r in got] == [(None, None, True, True, 1.0, -6.0, 1.0, 2.0, -1.0),
                                       (None, None, False, False, 4.0, 0.0, 0.0, 4.0, 1.0)]
