"""Returns on every session of the calendar."""

from __future__ import annotations

import datetime as dt

from panelwise.plans import market, risk
from panelwise.plans.common import TableSet


def _prices(spark, folder):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    rows = [("A", days[2], 2.0), ("A", days[3], 3.0), ("B", days[5], 4.0), ("C", days[0], 5.0), ("Z", days[1], 0.0), ("Z", days[2], 1.0)]
    prices = [(t, d, c, c, c, c, 1.0, 0.0, c, d) for t, d, c in rows]
    spark.createDataFrame(prices, "ticker string, date date, open double, high double, low double, close double, volume double,"
                          " dividends double, closeunadj double, lastupdated date").write.parquet(f"{folder}/sep_prices.parquet")
    spark.createDataFrame([(d,) for d in days], "date date").write.parquet(f"{folder}/index_quotes.parquet")
    return days


def test_returns_cover_every_session_from_one_pass_over_the_panel(spark, tmp_path):
    days = _prices(spark, tmp_path)
    frame = market.equity_returns_frame(TableSet(spark, str(tmp_path)))
    got = {(r.ticker, r.session_idx): r.ret for r in frame.collect()}
    assert len(got) == frame.count() == 4 * (len(days) - 1)
    assert {key: ret for key, ret in got.items() if ret != 0.0} == {("A", 3): 0.5, ("Z", 1): None, ("Z", 2): None}
    filtered = risk.sigma_filter(spark, str(tmp_path))
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan  # one branch, so one set of sorts in a task's memory
