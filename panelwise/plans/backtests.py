"""Reports on backtest runs: whether their holdings can be trusted, what they
earned and risked, and how revised prices would have changed their trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.operators.cleaning import keep_best
from panelwise.operators.joins import small_side
from panelwise.plans.common import TableSet
from panelwise.plans.market import EQUITY_RETURNS_CTE, MARKET_SERIES_ALIGNMENT_SQL, market_series_alignment
from panelwise.plans.risk import held_positions, next_session_returns, over_gross
from panelwise.plans.signals import TARGET_WEIGHTS_SQL, market_returns, target_weights_frame
from panelwise.session import materialize, new_work_dir
from panelwise.sources.sep import REVISION_ORDER, SEP_PANEL_SQL, sep_on_calendar

SESSIONS_PER_YEAR = 252


# ---------------------------------------------------------------- integrity
def check_positions(positions: DataFrame, t: TableSet) -> DataFrame:
    """Distinct positions with their number of rows, whether their date is a session (``on``),
    and the ``reason`` why a holding was impossible: a symbol that is ``unknown`` to the
    price panel, or a date ``outside`` the symbol's life there. Cash has no reason."""
    lives = sep_on_calendar(t.table("sep_prices"), t.calendar).groupBy("ticker").agg(
        F.min("date").alias("_born"), F.max("date").alias("_died"))
    # Copies collapse before the rows of a symbol or run meet.
    rows = positions.groupBy("run_id", "date", "symbol", "value").agg(F.count(F.lit(1)).alias("n"))
    rows = t.calendar.attach_idx(rows, "date", how="left").join(small_side(lives), F.col("symbol") == F.col("ticker"), "left")
    reason = (F.when(F.col("symbol") == "cash", None).when(F.col("ticker").isNull(), "unknown")
              .when(~F.col("date").between(F.col("_born"), F.col("_died")), "outside"))
    return rows.select("run_id", "date", "symbol", "value", "n", F.col("session_idx").isNotNull().alias("on"), reason.alias("reason"))


def backtest_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each backtest run's faults, and the share of its exposure that it could not have held.

    The impossible holdings are stored under a fresh work folder with their reason.
    """
    t = TableSet(spark, tables_dir)
    rows = materialize(check_positions(t.table("backtest_positions"), t), "checked-positions")
    rows.where("reason IS NOT NULL").select("run_id", "date", "symbol", "value", "reason").write.parquet(
        new_work_dir(spark, "impossible-positions"))
    cash, size = F.col("symbol") == "cash", F.abs("value")
    by_symbol = rows.groupBy("run_id", "date", "symbol").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"), F.count_if(~F.col("on")).alias("n_off"),
        F.count_if(F.coalesce("value", F.lit(0.0)) == 0).alias("n_empty"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in ("unknown", "outside")],
        F.sum(F.when(F.col("reason").isNotNull(), size)).alias("wrong"), F.sum(F.when(~cash, size)).alias("gross"))
    by_date = by_symbol.groupBy("run_id", "date").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_distinct", "n_off", "n_empty", "n_unknown", "n_outside", "wrong", "gross")],
        F.count_if(~cash & (F.col("n_distinct") > 1)).alias("n_double"), F.max(cash).alias("has_cash"))
    share = F.when(F.sum("gross") != 0, F.coalesce(F.sum("wrong"), F.lit(0.0)) / F.sum("gross"))
    return by_date.groupBy("run_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.col("n_rows") - F.col("n_distinct")).alias("n_copies"),
        F.sum("n_off").alias("n_off"), F.sum("n_empty").alias("n_empty"), F.count_if(~F.col("has_cash")).alias("n_no_cash"),
        *[F.sum(c).alias(c) for c in ("n_double", "n_unknown", "n_outside")], share.alias("impossible"))


# ---------------------------------------------------------------- performance
def run_returns(t: TableSet) -> DataFrame:
    """Each run's return per session (run_id, date, ret): its holdings of the session before, over gross exposure."""
    positions = held_positions(t).join(next_session_returns(t), ["symbol", "date"], "left")
    held = t.calendar.attach_idx(over_gross(positions, ["total"]).where("total IS NOT NULL"))
    held = held.select("run_id", F.col("total").alias("ret"), (F.col("session_idx") + 1).alias("_next"))
    return t.calendar.attach_date(held, "_next").select("run_id", "date", "ret")


def performance(returns: DataFrame) -> DataFrame:
    """Growth, deepest drawdown, yearly volatility, Sharpe ratio and market beta of each run.

    ``returns`` has run_id, date, ret, bench (the market's return) and rf (the
    riskless one). A measure that needs more dates, or would divide by 0, is null.
    """
    so_far = Window.partitionBy("run_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    r = returns.withColumn("_v", F.product(F.greatest(F.lit(0.0), 1 + F.col("ret"))).over(so_far))
    r = r.withColumn("_fall", 1 - F.col("_v") / F.greatest(F.lit(1.0), F.max("_v").over(so_far)))
    r = r.withColumn("_over", F.col("ret") - F.col("rf")).withColumn("_market", F.when(F.col("ret").isNotNull(), F.col("bench")))
    year = F.sqrt(F.lit(float(SESSIONS_PER_YEAR)))

    def varies(c: str):
        return F.max(c) > F.min(c)

    return r.groupBy("run_id").agg(
        F.count("ret").alias("n_days"), (F.max_by("_v", "date") - 1).alias("growth"), F.max("_fall").alias("max_drawdown"),
        (F.stddev_samp("ret") * year).alias("volatility"),
        F.when(varies("_over"), F.avg("_over") / F.stddev_samp("_over") * year).alias("sharpe"),
        F.when(varies("_market"), F.covar_samp("ret", "_market") / F.var_samp("_market")).alias("beta"))


def backtest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each backtest run earned and risked, against the benchmark and the three-month treasury yield."""
    t = TableSet(spark, tables_dir)
    yields = market_series_alignment(spark, tables_dir, "0001-01-01", "9999-12-31")
    riskless = yields.select("date", (F.col("m3") / SESSIONS_PER_YEAR).alias("rf"))
    market = market_returns(t).select("date", F.col("ret").alias("bench")).join(riskless, "date", "full")
    return performance(run_returns(t).join(small_side(market), "date", "left"))


# ---------------------------------------------------------------- revisions
def first_deliveries(prices: DataFrame) -> DataFrame:
    """Per ticker and date the row delivered first; rows delivered together are chosen among as revisions are."""
    early = prices.withColumn("_early", -F.unix_date("lastupdated"))
    return keep_best(early, ["ticker", "date"], ["_early", *REVISION_ORDER]).select(prices.columns)


def revision_trade_impact(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Target weights that differ between the prices as first delivered and as revised since."""
    latest, first = TableSet(spark, tables_dir), TableSet(spark, tables_dir)
    first.delivered["sep_prices"] = first_deliveries(latest.table("sep_prices"))
    sides = [target_weights_frame(t, n).select("ticker", "date", F.col("weight").alias(name))
             for t, name in ((first, "weight_first"), (latest, "weight_latest"))]
    both = sides[0].join(sides[1], ["ticker", "date"], "full").na.fill(0.0, ["weight_first", "weight_latest"])
    return both.where("weight_first <> weight_latest")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over views named after the tables.
BACKTEST_INTEGRITY_REPORT_SQL = "WITH " + SEP_PANEL_SQL + """,
lives AS (SELECT ticker, min(date) AS born, max(date) AS died FROM panel GROUP BY ticker),
d AS (SELECT DISTINCT * FROM backtest_positions),
f AS (SELECT d.*, d.date NOT IN (SELECT date FROM sessions) AS off, symbol <> 'cash' AND ticker IS NULL AS unknown,
        symbol <> 'cash' AND ticker IS NOT NULL AND (d.date < born OR d.date > died) AS outside
      FROM d LEFT JOIN lives ON symbol = ticker),
raw AS (SELECT run_id, count(*) AS n FROM backtest_positions GROUP BY run_id),
pairs AS (SELECT run_id, count(*) AS n_double FROM (
            SELECT run_id FROM d WHERE symbol <> 'cash' GROUP BY run_id, date, symbol HAVING count(*) > 1) GROUP BY run_id),
bare AS (SELECT run_id, count(*) AS n_no_cash FROM (
           SELECT run_id FROM d GROUP BY run_id, date HAVING NOT bool_or(symbol = 'cash')) GROUP BY run_id)
SELECT run_id, any_value(raw.n) AS n_rows, any_value(raw.n) - count(*) AS n_copies, count(*) FILTER (WHERE off) AS n_off,
  count(*) FILTER (WHERE value IS NULL OR value = 0) AS n_empty, coalesce(any_value(n_no_cash), 0) AS n_no_cash,
  coalesce(any_value(n_double), 0) AS n_double, count(*) FILTER (WHERE unknown) AS n_unknown,
  count(*) FILTER (WHERE outside) AS n_outside,
  coalesce(sum(abs(value)) FILTER (WHERE unknown OR outside), 0)
    / nullif(sum(abs(value)) FILTER (WHERE symbol <> 'cash'), 0) AS impossible
FROM f JOIN raw USING (run_id) LEFT JOIN pairs USING (run_id) LEFT JOIN bare USING (run_id) GROUP BY run_id"""

_ALL_YIELDS = MARKET_SERIES_ALIGNMENT_SQL.replace("2012-01-04", "0001-01-01").replace("2016-12-30", "9999-12-31")
BACKTEST_RUN_REPORT_SQL = "WITH " + EQUITY_RETURNS_CTE + """,
h AS (SELECT DISTINCT * FROM backtest_positions WHERE symbol <> 'cash' AND value IS NOT NULL),
x AS (SELECT run_id, s.session_idx + 1 AS i, sum(value * coalesce(e.ret, 0)) / nullif(sum(abs(value)), 0) AS ret
      FROM h JOIN sessions s USING (date) LEFT JOIN eqret e ON e.ticker = h.symbol AND e.session_idx = s.session_idx + 1
      GROUP BY ALL),
yields AS (SELECT date, m3 / 252 AS rf FROM (""" + _ALL_YIELDS + """)),
bench AS (SELECT date, close / lag(close) OVER (ORDER BY date) - 1 AS bench FROM index_quotes),
r AS (SELECT run_id, date, ret, bench, ret - rf AS over_rf,
        product(greatest(0, 1 + ret)) OVER (PARTITION BY run_id ORDER BY date) AS v
      FROM x JOIN sessions s ON s.session_idx = x.i LEFT JOIN yields USING (date) LEFT JOIN bench USING (date) WHERE ret IS NOT NULL),
f AS (SELECT *, 1 - v / greatest(1, max(v) OVER (PARTITION BY run_id ORDER BY date)) AS fall FROM r)
SELECT run_id, count(*) AS n_days, arg_max(v, date) - 1 AS growth, max(fall) AS max_drawdown, stddev_samp(ret) * sqrt(252) AS volatility,
  CASE WHEN max(over_rf) > min(over_rf) THEN avg(over_rf) / stddev_samp(over_rf) * sqrt(252) END AS sharpe,
  CASE WHEN max(bench) > min(bench) THEN covar_samp(ret, bench) / var_samp(bench) FILTER (WHERE ret IS NOT NULL) END AS beta
FROM f GROUP BY run_id"""

REVISION_TRADE_IMPACT_SQL = f"""
WITH a AS ({TARGET_WEIGHTS_SQL.replace("lastupdated DESC", "lastupdated ASC")}), b AS ({TARGET_WEIGHTS_SQL})
SELECT ticker, date, coalesce(a.weight, 0) AS weight_first, coalesce(b.weight, 0) AS weight_latest
FROM a FULL JOIN b USING (ticker, date) WHERE coalesce(a.weight, 0) <> coalesce(b.weight, 0)"""
