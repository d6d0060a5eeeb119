"""User-function factor jobs on the SEP panel.

``custom_factor`` evaluates a user function of trailing ``window x assets``
close matrices: a 10-session z-score of the close against its own window
(today's close less the window mean, over the sample deviation), limited to
assets with a positive close. ``custom_multi_factor`` returns two named
outputs from one function: the window's lowest and highest close.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.udf import custom_factor as _custom_factor
from panelwise.functions.udf import custom_multi_factor as _custom_multi_factor
from panelwise.plans.common import TableSet


def close_zscore(close: np.ndarray) -> np.ndarray:
    """(last close - window mean) / window sample deviation, per column."""
    with np.errstate(invalid="ignore", divide="ignore"):
        return (close[-1] - close.mean(axis=0)) / close.std(axis=0, ddof=1)


def close_range(close: np.ndarray) -> dict:
    """The lowest and highest close of each column's window."""
    return {"low": close.min(axis=0), "high": close.max(axis=0)}


def custom_factor(spark: SparkSession, tables_dir: str, window: int = 10) -> DataFrame:
    """A user z-score factor over trailing close windows, masked to positive closes."""
    p = TableSet(spark, tables_dir).panel()
    out = _custom_factor(p, close_zscore, ["close"], window, "zscore", mask=F.col("close") > 0)
    return out.select("ticker", "date", "zscore")


def custom_multi_factor(spark: SparkSession, tables_dir: str, window: int = 10) -> DataFrame:
    """A user function with two named outputs over trailing close windows."""
    p = TableSet(spark, tables_dir).panel()
    out = _custom_multi_factor(p, close_range, ["close"], window, ["low", "high"])
    return out.select("ticker", "date", "low", "high")
