"""Rolling loadings, portfolio exposures and attribution against plain NumPy loops."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelwise.plans import forecast, market, risk
from panelwise.plans.common import TableSet

STYLES = list(risk.STYLES)


def inliers(x: np.ndarray) -> np.ndarray:
    return np.abs(x - x.mean()) <= 3 * x.std(ddof=1)


def window_loadings(window: pd.DataFrame) -> np.ndarray:
    """Style loadings from one asset's returns (y), fund returns (r) and style returns."""
    window = window.dropna(subset=["y", "r"])
    keep = inliers(window["y"].to_numpy())
    slope, start = np.polyfit(window["r"][keep], window["y"][keep], 1)
    window = window.assign(resid=window["y"] - start - slope * window["r"])
    window = window[inliers(window["resid"].to_numpy())].dropna(subset=STYLES)
    x = np.column_stack([np.ones(len(window)), window[STYLES]])
    return np.linalg.lstsq(x, window["resid"], rcond=None)[0][1:]


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = TableSet(spark, folder)
    sessions = sorted(t.calendar.sessions.toPandas()["date"])
    styles = risk.style_returns_frame(t, n=None).toPandas().set_index("date").astype(float)
    rets = market.equity_returns(spark, folder).toPandas().pivot(index="date", columns="ticker", values="ret").astype(float)
    pos = t.table("backtest_positions").toPandas()
    pos = pos[(pos["symbol"] != "cash") & pos["value"].notna()].drop_duplicates()
    return folder, t, sessions, styles, rets, pos


def test_rolling_loadings_equal_window_regressions(spark, inputs):
    folder, t, sessions, styles, rets, pos = inputs
    got = risk.rolling_loadings_wide(t, styles=spark.createDataFrame(styles.reset_index())).toPandas().dropna()
    funds = market.sector_proxy_returns(spark, folder).toPandas().set_index(["ticker", "date"])["etf_ret"].astype(float)
    assert len(got) > 100
    for _, row in got.iloc[:: len(got) // 12].iterrows():
        at = sessions.index(row["date"])
        days = sessions[max(0, at - 503):at]
        window = pd.DataFrame({"y": rets[row["ticker"]].reindex(days), "r": funds[row["ticker"]].reindex(days)}).join(styles)
        np.testing.assert_allclose(row[STYLES].astype(float), window_loadings(window), rtol=1e-6, atol=1e-8)


def test_attribution_adds_up_to_the_holdings_return(spark, inputs):
    folder, t, sessions, styles, rets, pos = inputs
    got = risk.performance_attribution(spark, folder).toPandas().set_index(["run_id", "date"]).astype(float)
    loadings = risk.rolling_loadings_wide(t, styles=spark.createDataFrame(styles.reset_index())).toPandas()
    loadings = loadings.set_index(["ticker", "date"])[STYLES].astype(float).fillna(0).T.to_dict("list")
    later = dict(zip(sessions, sessions[1:]))
    want = {}
    for (run, day), held in pos.groupby(["run_id", "date"]):
        gross = held["value"].abs().sum()
        if day not in later or gross == 0:
            continue
        earned, exposure = 0.0, np.zeros(5)
        for symbol, value in zip(held["symbol"], held["value"]):
            ret = rets[symbol].get(later[day], 0.0) if symbol in rets else 0.0
            earned += value * (0.0 if np.isnan(ret) else ret) / gross
            exposure += value * np.array(loadings.get((symbol, day), [0.0] * 5)) / gross
        parts = exposure * styles.loc[later[day], STYLES] if later[day] in styles.index else np.full(5, np.nan)
        want[run, later[day]] = [earned, *parts, sum(parts), earned - sum(parts)]
    assert set(want) == set(got.index) and len(got) > 20
    assert got["common"].abs().max() > 0
    np.testing.assert_allclose(got, np.array([want[key] for key in got.index]), rtol=1e-6, atol=1e-10)


def regression(y: pd.Series, styles: pd.DataFrame) -> np.ndarray:
    rows = pd.DataFrame({"y": y}).join(styles).dropna()
    rows = rows[inliers(rows["y"].to_numpy())]
    return np.linalg.lstsq(np.column_stack([np.ones(len(rows)), rows[STYLES]]), rows["y"], rcond=None)[0]


def test_signal_exposures_equal_a_regression_of_its_returns(spark, inputs):
    folder, _, _, styles, *_ = inputs
    rets = risk.signal_returns(spark, folder, n=2).toPandas().set_index("date")["ret"].astype(float)
    given = spark.createDataFrame(styles.reset_index())
    got = risk.signal_style_exposures(spark, folder, styles=given, n=2).toPandas()[["const", *STYLES]].astype(float)
    np.testing.assert_allclose(got.iloc[0], regression(rets, styles[STYLES]), rtol=1e-6, atol=1e-9)


def test_asset_exposures_equal_regressions_of_sector_neutral_returns(spark, inputs):
    folder, _, _, styles, rets, _ = inputs
    funds = market.sector_proxy_returns(spark, folder).toPandas().set_index(["ticker", "date"])["etf_ret"].astype(float)
    given = spark.createDataFrame(styles.reset_index())
    got = risk.asset_style_exposures(spark, folder, styles=given).toPandas().set_index("ticker")[STYLES].astype(float).dropna()
    assert len(got) > 3
    for ticker, row in got.iterrows():
        window = pd.DataFrame({"y": rets[ticker], "r": funds[ticker]}).join(styles)
        np.testing.assert_allclose(row, window_loadings(window), rtol=1e-5, atol=1e-8)


def test_loadings_cube_holds_every_loading(spark, inputs):
    folder = inputs[0]
    loadings = risk.rolling_factor_loadings(spark, folder).toPandas()
    shape = risk.write_loadings_cube(spark, folder).first()
    assert tuple(shape) == (loadings["date"].nunique(), loadings["ticker"].nunique(), len(STYLES), 0)


def test_risk_forecast_equals_covariances_of_past_returns(spark, inputs):
    folder, t, sessions, styles, rets, pos = inputs
    got = forecast.run_risk_forecast(spark, folder).toPandas().set_index(["run_id", "date"]).astype(float)
    loadings = risk.rolling_loadings_wide(t, styles=spark.createDataFrame(styles.reset_index())).toPandas()
    loadings = loadings.set_index(["ticker", "date"])[STYLES].astype(float).fillna(0).T.to_dict("list")
    groups = {key: held for key, held in pos.groupby(["run_id", "date"]) if key[1] in set(sessions) and held["value"].abs().sum() > 0}
    assert set(groups) == set(got.index) and got["smb"].notna().any()
    for run, day in list(groups)[:: max(1, len(groups) // 60)]:
        at = sessions.index(day)
        past = styles[STYLES].reindex(sessions[max(0, at - 503):at]).dropna()
        if len(past) < 2:
            assert got.loc[(run, day)].isna().all()
            continue
        held = groups[run, day]
        weights = held.groupby("symbol")["value"].sum() / held["value"].abs().sum()
        exposure, rest = np.zeros(5), 0.0
        for symbol, weight in weights.items():
            loading = np.array(loadings.get((symbol, day), [0.0] * 5))
            exposure += weight * loading
            if symbol in rets:
                rest += weight ** 2 * (rets[symbol].reindex(past.index) - past @ loading).var()
        parts = exposure * (past.cov().to_numpy() @ exposure)
        total = parts.sum() + rest
        want = [*np.sqrt(252 * np.array([total, parts.sum(), rest])), *(parts / total if total > 0 else np.full(5, np.nan))]
        np.testing.assert_allclose(got.loc[(run, day)], want, rtol=1e-6, atol=1e-9)
