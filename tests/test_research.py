"""Research jobs against plain pandas and NumPy calculations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelwise.plans import research, risk
from panelwise.plans.common import TableSet


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_formulas_equal_pandas(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    got = research.formula_signals(spark, folder).toPandas().set_index(["ticker", "date"]).sort_index()
    t = TableSet(spark, folder)
    panel = t.panel().toPandas()
    codes = research.listing_static_codes(t.table("ticker_listing"), t.table("sep_prices")).toPandas().set_index("ticker")["sector"]
    close, volume = (panel.pivot(index="date", columns="ticker", values=c).astype(float) for c in ("close", "volume"))
    alive = panel.assign(here=True).pivot(index="date", columns="ticker", values="here").notna()
    ret = close / close.shift(1).where(lambda x: x != 0) - 1

    drift = ret.rolling(10).apply(lambda x: x @ np.arange(1, 11) / 55, raw=True) / ret.rolling(10).std(ddof=0).where(lambda x: x > 1e-12)
    change = -(close - close.shift(5)) / close.shift(5).where(lambda x: x != 0)
    sector = codes.reindex(close.columns).fillna(-1)
    neutral = change - change.T.groupby(sector).transform("mean").T
    size = neutral.abs().sum(axis=1)
    dollars = (close * volume).fillna(0).where(alive).rolling(20).mean()
    d7 = close - close.shift(7)
    turn = -d7.abs().rolling(60).rank(pct=True) * np.sign(d7)
    now = close * volume
    trend = turn.where(dollars < now, -1.0).where(dollars.notna() & now.notna())
    for name, want in {"f_drift": drift.rank(axis=1, pct=True), "f_revert": neutral.div(size.where(size != 0), axis=0), "f_trend": trend}.items():
        want = want.where(alive).T.stack(future_stack=True).reindex(got.index)
        # Constant turnover equals its own mean up to rounding; either branch is right there.
        clear = ~np.isclose(dollars, now, rtol=1e-9) if name == "f_trend" else alive
        clear = pd.DataFrame(clear, close.index, close.columns).T.stack(future_stack=True).reindex(got.index)
        np.testing.assert_allclose(got.loc[clear, name].astype(float), want[clear], rtol=1e-6, atol=1e-9, err_msg=name)


def test_comovement_skips_gaps_and_sees_all_assets():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12, 5))
    x[:3, 1], x[:4, 2], x[:, 3] = np.nan, np.nan, 0.5
    got, market = research.comovement(x), pd.DataFrame(x).mean(axis=1)
    want = [pd.Series(x[:, i]).corr(market) for i in range(5)]
    np.testing.assert_allclose(got[[0, 1, 4]], np.array(want)[[0, 1, 4]])
    assert np.isnan(got[[2, 3]]).all()


def test_universe_comovement_equals_pandas(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = research.universe_comovement(spark, folder).toPandas()
    t = TableSet(spark, folder)
    ret = research.returns(t.panel(), "ret").toPandas().pivot(index="date", columns="ticker", values="ret").astype(float)
    assert not got.duplicated(["ticker", "date"]).any()
    for day in (sorted(got["date"].unique())[k] for k in (0, 45, 300, -1)):
        rows = got[got["date"] == day].set_index("ticker")["comove"].sort_index()
        window = ret.loc[:day, rows.index].tail(60)
        market = window.mean(axis=1)
        want = [window[c].corr(market) if window[c].notna().sum() >= 45 else np.nan for c in rows.index]
        np.testing.assert_allclose(rows.astype(float), want, atol=1e-9)


def test_signal_report_ignores_scale_and_matches_means(spark, data_dir):
    folder = f"{data_dir}/odd"
    panel = research.returns(TableSet(spark, folder).panel(), "ret")
    signals = panel.select("ticker", "date", "ret", F.col("volume").alias("a"), F.log1p("volume").alias("b"), F.lit(None).cast("double").alias("none"))
    styles = spark.createDataFrame([(dt.date(2000, 1, 3), *[0.0] * 5)], "date date, smb double, hml double, momentum double, vol double, streversal double")
    report = research.signal_risk(signals, ["a", "b", "none"], styles, n=2).toPandas().set_index("signal")
    assert report.loc["none", "n_days"] == 0 and np.isnan(report.loc["none", "mean_ret"])
    assert report.loc["a", "mean_ret"] == pytest.approx(report.loc["b", "mean_ret"])
    daily = []
    for _, day in signals.toPandas().dropna(subset=["a"]).groupby("date"):
        if len(day) >= 4:
            down, up = day.sort_values(["a", "ticker"], ascending=[False, True]), day.sort_values(["a", "ticker"])
            daily.append(down["ret"].head(2).mean() - up["ret"].head(2).mean())
    daily = pd.Series(daily, dtype=float).dropna()
    assert report.loc["a", "n_days"] == len(daily) > 100
    assert report.loc["a", "mean_ret"] == pytest.approx(daily.mean())
    assert report.loc["a", "sd_ret"] == pytest.approx(daily.std())


def test_style_legs_formed_the_session_before(spark, data_dir):
    """With a formation lag of one row, today's returns go to the legs chosen a row earlier."""
    folder = f"{data_dir}/odd"
    got = risk.style_returns(spark, folder, formation_lag=1, n=2).toPandas().set_index("date").sort_index()
    t = TableSet(spark, folder)
    flags = risk.leg_flags(risk.style_inputs(t), 2).select("ticker", "date", *risk.LEG_NAMES).toPandas()
    rows = research.returns(t.panel(), "ret").select("ticker", "date", "ret").toPandas().sort_values(["ticker", "date"])
    rows = rows.merge(flags, on=["ticker", "date"], how="left")
    rows[risk.LEG_NAMES] = rows.groupby("ticker")[risk.LEG_NAMES].shift(1).eq(True)
    rows = rows[rows[list(risk.SCREEN)].any(axis=1)]
    legs = {c: rows[rows[c]].groupby("date")["ret"].mean() for c in risk.LEG_NAMES}
    want = pd.DataFrame({s: legs[a] - legs[b] for s, (a, b) in risk.LEGS.items()}).dropna().sort_index()
    assert len(want) == len(got) > 100
    np.testing.assert_allclose(got[list(want)].astype(float), want.astype(float), atol=1e-9)


def test_neutral_signal_equals_a_fit_by_date(spark, data_dir):
    folder = f"{data_dir}/sf0.1"  # smaller tables have no session with enough assets
    got = research.style_neutral_signal(spark, folder).toPandas().set_index(["date", "ticker"])["own"].sort_index()
    names = ["f_drift", "cap", "btp", "momentum", "inv_vol", "rsi"]
    t = TableSet(spark, folder)
    rows = research.formula_frame(t).select("ticker", "date", "f_drift").join(risk.style_inputs(t), ["ticker", "date"])
    rows = rows.select("ticker", "date", *names).toPandas().dropna()
    want = {}
    for date, day in rows.groupby("date"):
        if len(day) > 6:
            r = day[names].astype(float).rank(pct=True).to_numpy()
            x = np.column_stack([np.ones(len(r)), r[:, 1:]])
            want |= dict(zip(((date, k) for k in day["ticker"]), r[:, 0] - x @ (np.linalg.pinv(x) @ r[:, 0]), strict=True))
    want = pd.Series(want, dtype=float).sort_index()
    assert len(got) and list(got.index) == list(want.index)
    np.testing.assert_allclose(got, want, atol=2e-9)


def test_neutral_signal_of_few_assets_and_coinciding_styles(spark):
    day, rng = dt.date(2020, 1, 1), np.random.default_rng(4)
    rows = [(f"T{i}", day, float(rng.random()), float(i), float(i)) for i in range(9)]
    rows += [("A", dt.date(2020, 1, 2), 1.0, 2.0, 3.0), ("B", day, None, 1.0, 1.0)]
    got = research.neutral_signal(spark.createDataFrame(rows, "ticker string, date date, s double, a double, b double"), "s", ["a", "b"]).toPandas()
    ranks = pd.Series([r[2] for r in rows[:9]]).rank(pct=True)
    slope, constant = np.polyfit(np.arange(9), ranks, 1)
    want = dict(zip((r[0] for r in rows[:9]), ranks - constant - slope * np.arange(9), strict=True))
    assert got.set_index("ticker")["own"].to_dict() == pytest.approx(want, abs=1e-8)


def test_forecast_ranks_in_the_set_number_of_partitions(spark):
    rows = spark.createDataFrame([("A", dt.date(2020, 1, 1), 1.0, 2.0)], "ticker string, date date, close double, s double")
    plan = research.forecast_power(rows, ["s"], [1])._jdf.queryExecution().executedPlan().toString()
    # Each row becomes one per signal and horizon after this shuffle, which its packed size doesn't show.
    by_date = [line for line in plan.splitlines() if "Exchange hashpartitioning(date" in line]
    assert any("REPARTITION_BY_NUM" in line for line in by_date)
