"""Named factors on the daily panel.

Each function adds one column to a panel frame (one row per asset and
session, ordered by ``axis``). Factors that need an intermediate series
(changes, log returns) add it as a hidden column first, so no window
expression is nested inside another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.time_series import PANEL, Axis


def returns(df: DataFrame, out: str = "ret", close: str = "close", d: int = 2, axis: Axis = PANEL) -> DataFrame:
    """Close-to-close return over ``d - 1`` rows: ``close / delay(close, d-1) - 1``;
    null when the earlier row is missing, either close is null or the earlier is 0."""
    prev = F.lag(close, d - 1).over(axis.spec())
    return df.withColumn(out, F.when(prev != 0, F.try_divide(F.col(close), prev) - 1))


def rsi(df: DataFrame, out: str = "rsi", close: str = "close", window: int = 15, axis: Axis = PANEL) -> DataFrame:
    """Relative strength index from simple means of the last ``window - 1``
    changes: ``100 * gain / (gain + loss)``; null unless all changes exist,
    and null when both are 0."""
    n = window - 1
    ch = F.col(close) - F.lag(close, 1).over(axis.spec())
    tmp = df.withColumn("_chg", ch)
    w = axis.trailing(n)
    full = F.count("_chg").over(w) == n
    gain = F.sum(F.greatest(F.col("_chg"), F.lit(0.0))).over(w) / n
    loss = F.sum(F.greatest(-F.col("_chg"), F.lit(0.0))).over(w) / n
    tmp = tmp.withColumn("_gain", F.when(full, gain)).withColumn("_loss", F.when(full, loss))
    val = F.when((F.col("_gain") + F.col("_loss")) != 0,
                 F.lit(100.0) * F.col("_gain") / (F.col("_gain") + F.col("_loss")))
    return tmp.withColumn(out, val).drop("_chg", "_gain", "_loss")


def momentum(df: DataFrame, out: str = "momentum", close: str = "close", window: int = 252, skip: int = 19,
             axis: Axis = PANEL) -> DataFrame:
    """``delay(close, skip) / delay(close, window - 1)``: a ratio, not a return."""
    num = F.lag(close, skip).over(axis.spec())
    den = F.lag(close, window - 1).over(axis.spec())
    return df.withColumn(out, F.when(den != 0, F.try_divide(num, den)))


def inverse_volatility(df: DataFrame, out: str = "inv_vol", close: str = "close", window: int = 252,
                       axis: Axis = PANEL) -> DataFrame:
    """One over the sample deviation of the ``window - 1`` daily log returns
    ending at the row (nulls skipped); null with fewer than 2 returns, a zero
    deviation, or fewer than ``window - 1`` rows before the row."""
    prev = F.lag(close, 1).over(axis.spec())
    r = F.when((F.col(close) > 0) & (prev > 0), F.ln(F.col(close) / prev))
    tmp = df.withColumn("_lr", r).withColumn("_rn", F.row_number().over(axis.spec()))
    w = axis.trailing(window - 1)
    sd = F.stddev_samp("_lr").over(w)
    ok = (F.col("_rn") >= window) & (F.count("_lr").over(w) >= 2)
    tmp = tmp.withColumn("_sd", F.when(ok, sd))
    return tmp.withColumn(out, F.when(F.col("_sd") != 0, F.lit(1.0) / F.col("_sd"))).drop("_lr", "_rn", "_sd")


def adv(df: DataFrame, out: str = "adv", close: str = "close", volume: str = "volume", d: int = 20,
        axis: Axis = PANEL) -> DataFrame:
    """Average daily dollar volume: ``sum(close * volume) / d`` over the row and
    the ``d - 1`` before it, a null product adding 0; null with fewer than d rows."""
    dollar = F.coalesce(F.col(close) * F.col(volume), F.lit(0.0))
    val = F.sum(dollar).over(axis.trailing(d)) / F.lit(float(d))
    enough = F.count(F.lit(1)).over(axis.trailing(d)) == d
    return df.withColumn(out, F.when(enough, val))


def vwap(df: DataFrame, out: str = "vwap", close: str = "close", volume: str = "volume", d: int = 10,
         axis: Axis = PANEL) -> DataFrame:
    """Volume-weighted average close over the row and the ``d - 1`` before it;
    null unless all d rows have close and volume, or when the volume sums to 0."""
    w = axis.trailing(d)
    both = F.col(close).isNotNull() & F.col(volume).isNotNull()
    full = F.count(F.when(both, F.lit(1))).over(w) == d
    num = F.sum(F.col(close) * F.col(volume)).over(w)
    den = F.sum(F.col(volume)).over(w)
    return df.withColumn(out, F.when(full & (den != 0), F.try_divide(num, den)))


def lag_signals(df: DataFrame, cols: list[str], n: int = 1, axis: Axis = PANEL) -> DataFrame:
    """Replace each column by its value ``n`` rows earlier (start-of-day view)."""
    spec = axis.spec()
    return df.select(*[F.lag(c, n).over(spec).alias(c) if c in cols else F.col(c) for c in df.columns])


def liquid_universe(df: DataFrame, out: str = "liquid", adv_col: str = "adv", n: int = 1000,
                    by: str = "date", tie: str = "ticker") -> DataFrame:
    """True for the ``n`` largest non-null average dollar volumes per date."""
    w = Window.partitionBy(by).orderBy(F.col(adv_col).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn(out, F.coalesce(F.col(adv_col).isNotNull() & (F.row_number().over(w) <= n),
                                         F.lit(False)))
