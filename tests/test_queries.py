"""Each job equals its reference SQL, run by DuckDB over the same tables.

The SQL constants live beside the jobs they describe; this test runs both
over the sf0.01 tables and over the odd tables (nulls, repeated rows and
repeated keys) and compares the results as multisets.
"""

from __future__ import annotations

import pytest

from panelwise.plans import backtests, ingest, market, research, risk, signals
from tests.oracle import duck, mismatch

JOBS = [
    (ingest.abnormal_returns, ingest.ABNORMAL_RETURNS_SQL),
    (ingest.adjusted_prices, ingest.ADJUSTED_PRICES_SQL),
    (signals.adv_signal, signals.ADV_SQL),
    (backtests.backtest_integrity_report, backtests.BACKTEST_INTEGRITY_REPORT_SQL),
    (backtests.backtest_run_report, backtests.BACKTEST_RUN_REPORT_SQL),
    (market.benchmark_returns, market.BENCHMARK_RETURNS_SQL),
    (signals.book_to_price, signals.BOOK_TO_PRICE_SQL),
    (ingest.bundle_roundtrip, ingest.BUNDLE_ROUNDTRIP_SQL),
    (ingest.calendar_audit, ingest.CALENDAR_AUDIT_SQL),
    (ingest.coin_dominance_index, ingest.COIN_DOMINANCE_INDEX_SQL),
    (ingest.crsp_asset_master, ingest.CRSP_ASSET_MASTER_SQL),
    (ingest.crsp_dividends, ingest.CRSP_DIVIDENDS_SQL),
    (ingest.crsp_splits, ingest.CRSP_SPLITS_SQL),
    (signals.cs_rank, signals.CS_RANK_SQL),
    (signals.cs_scale, signals.CS_SCALE_SQL),
    (signals.daily_returns, signals.DAILY_RETURNS_SQL),
    (ingest.dense_metric_lookup, ingest.DENSE_METRIC_LOOKUP_SQL),
    (ingest.densify_metrics, ingest.DENSIFY_METRICS_SQL),
    (market.equity_returns, market.EQUITY_RETURNS_SQL),
    (ingest.every_day_calendar, ingest.EVERY_DAY_CALENDAR_SQL),
    (market.exchange_calendar, market.EXCHANGE_CALENDAR_SQL),
    (signals.exit_list, signals.EXIT_LIST_SQL),
    (ingest.extreme_splits, ingest.EXTREME_SPLITS_SQL),
    (signals.factor_table, signals.FACTOR_TABLE_SQL),
    (risk.grouped_ols, risk.GROUPED_OLS_SQL),
    (risk.held_assets, risk.HELD_ASSETS_SQL),
    (ingest.ingest_coin_metrics, ingest.INGEST_COIN_METRICS_SQL),
    (ingest.ingest_crsp_bundle, ingest.INGEST_CRSP_BUNDLE_SQL),
    (ingest.ingest_crypto_bundle, ingest.INGEST_CRYPTO_BUNDLE_SQL),
    (ingest.ingest_sep_bundle, ingest.INGEST_SEP_BUNDLE_SQL),
    (ingest.ingest_sf1_filings, ingest.INGEST_SF1_FILINGS_SQL),
    (signals.inverse_volatility_factor, signals.INVERSE_VOLATILITY_SQL),
    (ingest.latest_filings_stream_job, ingest.LATEST_FILINGS_STREAM_SQL),
    (risk.leg_returns, risk.LEG_RETURNS_SQL),
    (signals.liquid_universe_flags, signals.LIQUID_UNIVERSE_SQL),
    (ingest.listing_static_codes, ingest.LISTING_STATIC_CODES_SQL),
    (signals.market_cap, signals.MARKET_CAP_SQL),
    (market.market_series_alignment, market.MARKET_SERIES_ALIGNMENT_SQL),
    (signals.momentum_factor, signals.MOMENTUM_SQL),
    (ingest.nasdaq_sector_codes, ingest.NASDAQ_SECTOR_CODES_SQL),
    (signals.point_in_time_fundamentals, signals.POINT_IN_TIME_FUNDAMENTALS_SQL),
    (research.quality_uptrend_screen, research.QUALITY_UPTREND_SCREEN_SQL),
    (backtests.revision_trade_impact, backtests.REVISION_TRADE_IMPACT_SQL),
    (signals.rsi_factor, signals.RSI_SQL),
    (signals.rsi_rebalance_with_revenue, signals.RSI_REBALANCE_WITH_REVENUE_SQL),
    (signals.scalar_formula_signal, signals.SCALAR_FORMULA_SQL),
    (market.sector_etf_returns, market.SECTOR_ETF_RETURNS_SQL),
    (market.sector_etf_returns_wide, market.SECTOR_ETF_RETURNS_WIDE_SQL),
    (market.sector_proxy_returns, market.SECTOR_PROXY_RETURNS_SQL),
    (risk.sector_residuals, risk.SECTOR_RESIDUALS_SQL),
    (ingest.select_quarterly_filings, ingest.SELECT_QUARTERLY_FILINGS_SQL),
    (ingest.sep_asset_master, ingest.SEP_ASSET_MASTER_SQL),
    (research.sep_delivery_report, research.SEP_DELIVERY_REPORT_SQL),
    (ingest.sep_prices_stream_merge, ingest.SEP_PRICES_STREAM_MERGE_SQL),
    (ingest.sep_revision_upsert, ingest.SEP_REVISION_UPSERT_SQL),
    (market.session_offset, market.SESSION_OFFSET_SQL),
    (market.sessions_between, market.SESSIONS_BETWEEN_SQL),
    (risk.sigma_filter, risk.SIGMA_FILTER_SQL),
    (research.signal_forecast_power, research.SIGNAL_FORECAST_POWER_SQL),
    (risk.signal_returns, risk.SIGNAL_RETURNS_SQL),
    (risk.style_covariance, risk.STYLE_COVARIANCE_SQL),
    (risk.style_legs, risk.STYLE_LEGS_SQL),
    (risk.style_returns, risk.STYLE_RETURNS_SQL),
    (signals.target_weights, signals.TARGET_WEIGHTS_SQL),
    (signals.top_bottom_flags, signals.TOP_BOTTOM_FLAGS_SQL),
    (signals.ts_cov_corr, signals.TS_COV_CORR_SQL),
    (signals.ts_decay_linear, signals.TS_DECAY_LINEAR_SQL),
    (signals.ts_delay_delta, signals.TS_DELAY_DELTA_SQL),
    (signals.ts_extremes, signals.TS_EXTREMES_SQL),
    (signals.ts_rank_signal, signals.TS_RANK_SQL),
    (signals.ts_stddev, signals.TS_STDDEV_SQL),
    (signals.ts_sum_product, signals.TS_SUM_PRODUCT_SQL),
    (signals.universe_size, signals.UNIVERSE_SIZE_SQL),
    (signals.vwap_signal, signals.VWAP_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_equals_reference_sql(spark, data_dir, tables, job, sql):
    folder = f"{data_dir}/{tables}"
    problem = mismatch(job(spark, folder).toPandas(), duck(sql, folder))
    assert problem is None, problem
