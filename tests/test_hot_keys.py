"""Revision and copy reduction with one hot asset.

One ticker holds most of the rows (many copies of one day and many
revisions of another). The reduction must give the same rows as a
brute-force pick, and its plan must aggregate partially before the first
shuffle, so that such a group never reaches one task whole.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelwise.plans import risk
from panelwise.sources.crsp import CRSP_SCHEMA, crsp_rows
from panelwise.sources.crypto import coin_rows
from panelwise.sources.sep import REVISION_ORDER, SEP_SCHEMA, latest_prices


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _partial_before_first_shuffle(plan: str) -> bool:
    """True when the lowest exchange over the scan has a partial aggregate under it."""
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    if not exchanges:
        return False
    below = "\n".join(lines[exchanges[-1] + 1:])
    return "Aggregate" in below and "partial_" in below


@pytest.fixture()
def no_adaptive(spark):
    """The static plan, so the exchange order can be read from it."""
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", old)


def _sep_rows():
    d1, d2, d3 = dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 1, 6)
    up = [dt.date(2020, 2, k) for k in range(1, 29)]
    rows = []
    # the hot ticker: 300 copies of one day, 28 revisions of another
    rows += [("HOT", d1, 1.0, 2.0, 0.5, 1.5, 100.0, 0.0, 1.5, up[0])] * 300
    rows += [("HOT", d2, 1.0, 2.0, 0.5, 1.0 + k, 100.0, 0.0, 1.0, up[k]) for k in range(28)]
    # the same lastupdated twice: the greater close wins, a null close is lowest
    rows += [("HOT", d3, 1.0, 2.0, 0.5, None, 50.0, 0.0, None, up[3]),
             ("HOT", d3, 1.0, 2.0, 0.5, 7.0, 60.0, 0.0, 7.0, up[3])]
    rows += [("COLD", d1, None, None, None, None, None, 0.0, None, up[0]),
             ("COLD", d2, 3.0, 3.0, 3.0, 3.0, 10.0, 0.0, 3.0, up[1])]
    return rows


def test_latest_prices_hot_ticker(spark, no_adaptive):
    df = spark.createDataFrame(_sep_rows(), SEP_SCHEMA)
    out = latest_prices(df)
    got = {(r.ticker, r.date): r.asDict() for r in out.collect()}
    want = {}
    for r in df.collect():
        k = (r.ticker, r.date)
        rank = tuple((v is not None, v) for v in (getattr(r, c) for c in REVISION_ORDER))
        if k not in want or rank > want[k][0]:
            want[k] = (rank, r.asDict())
    assert set(got) == set(want)
    for k, (_, row) in want.items():
        assert got[k] == row, k
    assert got[("HOT", dt.date(2020, 1, 3))]["close"] == 28.0
    assert got[("HOT", dt.date(2020, 1, 6))]["close"] == 7.0
    assert _partial_before_first_shuffle(_physical(out))


def test_crsp_rows_hot_copies(spark, no_adaptive):
    base = {f.name: None for f in CRSP_SCHEMA.fields}
    day = dt.date(2019, 5, 1)
    hot = dict(base, date=day, permno=1, permco=9, cusip="X1", tsymbol="AAA", primexch="N", prc=10.0,
               openprc=9.0, askhi=11.0, bidlo=8.0, shrcd=10)
    other = dict(hot, date=day + dt.timedelta(days=1), prc=None)
    rows = [tuple(hot[f.name] for f in CRSP_SCHEMA.fields)] * 500
    rows.append(tuple(other[f.name] for f in CRSP_SCHEMA.fields))
    df = spark.createDataFrame(rows, CRSP_SCHEMA)
    out = crsp_rows(df)
    got = sorted((r.permno, r.date, r.prc) for r in out.collect())
    assert got == [(1, day, 10.0), (1, day + dt.timedelta(days=1), None)]
    assert _partial_before_first_shuffle(_physical(out))


def test_coin_rows_hot_symbol(spark, no_adaptive):
    schema = "file_name string, ts timestamp, open double, high double, low double, close double, volume double"
    t0 = dt.datetime(2021, 3, 1, 0, 0)
    rows = [("BTC.csv", t0 + dt.timedelta(minutes=k), 1.0, 2.0, 0.5, float(k % 7), 5.0) for k in range(400)]
    rows += [("BTC.csv", t0, 1.0, 2.0, 0.5, None, 5.0)]
    rows += [("ETH.csv", t0, 1.0, 1.0, 1.0, 1.0, 1.0)] * 3
    df = spark.createDataFrame(rows, schema)
    out = coin_rows(df).select("symbol", "date", "close")
    got = sorted((r.symbol, r.date, r.close) for r in out.collect())
    assert got == [("BTC", dt.date(2021, 3, 1), 6.0), ("ETH", dt.date(2021, 3, 1), 1.0)]
    assert _partial_before_first_shuffle(_physical(coin_rows(df)))



def test_two_panel_branches_share_one_price_shuffle(spark, no_adaptive):
    """A job that builds the panel in two branches (one narrowed by a join on
    ticker, one aggregated by date) reduces the price rows once: the plan
    reuses the shuffle of the raw rows."""
    from pyspark.sql import functions as F

    from panelwise.operators.calendar import Calendar
    from panelwise.sources.sep import sep_panel

    df = spark.createDataFrame(_sep_rows(), SEP_SCHEMA)
    cal = Calendar.from_dates(df.select("date"))
    held = spark.createDataFrame([("HOT",)], "ticker string")
    rows = sep_panel(df, cal).select("ticker", "date", "close").join(held, "ticker", "left_semi")
    per_date = sep_panel(df, cal).groupBy("date").agg(F.sum("volume").alias("vol"))
    out = rows.join(per_date, "date", "left")
    plan = _physical(out)
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert any("hashpartitioning(ticker" in line and "date" in line for line in reused), plan
    got = {(r.date, r.close, r.vol) for r in out.collect()}
    assert (dt.date(2020, 1, 3), 28.0, 110.0) in got


def test_asset_partitions_are_not_merged(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    rows = [(f"T{i}", day, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 1.0, day) for i in range(40) for day in days]
    latest = latest_prices(spark.createDataFrame(rows, SEP_SCHEMA))
    # Merged by their packed size, all of them would be one here.
    assert latest.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_outliers_are_sought_in_the_panel_partitions(spark, tmp_path):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    rows = [(f"T{i}", day, 1.0, 1.0, 1.0, 1.0 + day.day, 1.0, 0.0, 1.0, day) for i in range(40) for day in days]
    spark.createDataFrame(rows, SEP_SCHEMA).write.parquet(f"{tmp_path}/sep_prices.parquet")
    spark.createDataFrame([(day,) for day in days], "date date").write.parquet(f"{tmp_path}/index_quotes.parquet")
    kept = risk.sigma_filter(spark, str(tmp_path))
    assert kept.count() == 40 * 4
    assert kept.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
