"""The panel read from a warm-up start equals the full panel on those sessions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelwise.operators.calendar import Calendar
from panelwise.plans.common import TableSet
from panelwise.sources.sep import sep_panel, sep_panel_since
from tests.oracle import mismatch

D = dt.date
COLS = ["ticker", "date", "session_idx", "open", "high", "low", "close", "volume"]


def test_seed_carries_each_field_across_the_cut(spark):
    days = [D(2024, 1, d) for d in (1, 2, 3, 4, 5, 8, 9)]
    cal = Calendar.from_dates(spark.createDataFrame([(d,) for d in days], "date date"))
    schema = ("ticker string, date date, open double, high double, low double, close double, volume double, "
              "dividends double, closeunadj double, lastupdated date")

    def bar(t, d, close, volume, updated=D(2024, 2, 1)):
        return (t, d, close, close, close, close, volume, 0.0, None, updated)

    prices = spark.createDataFrame([
        bar("A", days[0], 1.0, 10.0), bar("A", days[1], None, 11.0), bar("A", days[5], 3.0, None),
        bar("A", days[1], 2.0, 12.0, D(2024, 1, 1)),      # an older revision: loses
        bar("B", days[0], 5.0, 50.0),                        # ends before the cut
        bar("C", days[4], None, None), bar("C", days[6], 7.0, 70.0),   # starts after the cut
        bar("E", days[2], 4.0, None), bar("E", days[3], None, None),   # values only before the cut
        bar("E", days[6], None, 1.0),
    ], schema)
    since = 3
    full = sep_panel(prices, cal).where(F.col("session_idx") >= since).toPandas()
    part = sep_panel_since(prices, cal, since, days[since]).toPandas()
    assert mismatch(part[COLS], full[COLS]) is None
    assert set(part["ticker"]) == {"A", "C", "E"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("start, history", [("2014-01-02", 251), ("2011-06-01", 40), ("2016-12-01", 1)])
def test_panel_with_history_matches_full_panel(spark, data_dir, tables, start, history):
    t = TableSet(spark, f"{data_dir}/{tables}")
    part = t.panel_with_history(start, history)
    lo = part.agg(F.min("session_idx")).first()[0]
    first = t.calendar.between(start).agg(F.min("session_idx")).first()[0]
    assert lo == max(first - history, 0)
    full = t.panel().where(F.col("session_idx") >= lo)
    assert mismatch(part.select(*COLS).toPandas(), full.select(*COLS).toPandas()) is None


@pytest.mark.parametrize("lag", [0, 1])
def test_factor_table_equals_full_history_version(spark, data_dir, lag):
    from panelwise.functions.factors import adv, lag_signals, momentum, rsi
    from panelwise.plans.signals import factor_table, sf1_filings
    from panelwise.sources.fundamentals import point_in_time

    folder = f"{data_dir}/sf0.01"
    t = TableSet(spark, folder)
    p = adv(momentum(rsi(t.panel(), "rsi"), "momentum"), "adv")
    p = point_in_time(p, sf1_filings(t, ("sps",)), ["sps_arq"]).withColumnRenamed("sps_arq", "revenue")
    cols = ["close", "rsi", "momentum", "adv", "revenue"]
    if lag:
        p = lag_signals(p, cols, lag)
    full = p.where(F.col("date").between(D(2014, 1, 2), D(2016, 12, 30))).select("ticker", "date", *cols)
    got = factor_table(spark, folder, lag=lag)
    assert mismatch(got.toPandas(), full.toPandas()) is None
