"""Cleaning rules for vendor price and action files.

Each rule is a DataFrame -> DataFrame function. Rules that look at an
asset's history use windows partitioned by the asset, so a chain of them
shares one shuffle. Where a vendor loader would print a warning, rules here
return the offending rows as a table instead, and rows ``under_review`` are
tagged with the rule that rejects them instead of dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from panelwise.operators.calendar import Calendar


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (nulls
    lowest), remaining columns breaking any further tie.

    Implemented as ``max(struct(...))`` per key, which aggregates partially
    before the shuffle, so a key with many copies never lands whole in one
    task. Exact repeated rows therefore count once.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


#: Column of rows under review: the rule that rejected a row, null while it is kept.
REJECTED = "rejected"


def under_review(df: DataFrame) -> DataFrame:
    """Rows that the rules below tag with their name instead of dropping them.

    Each rule judges only what earlier ones left, so the rows kept are the same
    as without a review, and every other row names the rule that rejected it.
    """
    return df.withColumn(REJECTED, F.lit(None).cast("string"))


def kept_rows(df: DataFrame) -> DataFrame:
    """The rows that passed a review."""
    return df.where(F.col(REJECTED).isNull()).drop(REJECTED)


def rejected_rows(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """The rows that failed a review: ``asset``, ``date`` and ``reason``."""
    return df.where(F.col(REJECTED).isNotNull()).select(
        F.col(key).cast("string").alias("asset"), F.col(date_col).alias("date"), F.col(REJECTED).alias("reason"))


def _asset(df: DataFrame, key: str) -> WindowSpec:
    """The rows of an asset that no rule has rejected yet."""
    return Window.partitionBy(key, F.col(REJECTED).isNull()) if REJECTED in df.columns else Window.partitionBy(key)


def _keep(df: DataFrame, rule: str, keep: Column) -> DataFrame:
    if REJECTED not in df.columns:
        return df.where(keep)
    failed = F.when(~F.coalesce(keep, F.lit(False)), F.lit(rule))
    return df.withColumn(REJECTED, F.coalesce(REJECTED, failed))


def between_days(df: DataFrame, date_col: str, start=None, end=None) -> DataFrame:
    """The rows dated from ``start`` to ``end``, both inclusive and optional."""
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(date_col) <= F.lit(end).cast("date"))
    return df


def abnormal_returns(df: DataFrame, key: str, date_col: str, price: str, thresh: float = 3.0) -> DataFrame:
    """Close-to-close returns strictly above ``thresh`` (one-sided), on rows
    as they are, before any gap filling. Removes nothing.

    Output: key, date, prev_close, close, ret.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    prev = F.lag(price).over(w)
    r = df.select(key, date_col, prev.alias("prev_close"), F.col(price).alias("close"))
    r = r.withColumn("ret", F.when(F.col("prev_close") != 0,
                                   F.try_divide(F.col("close"), F.col("prev_close")) - 1))
    return r.where(F.col("ret") > F.lit(thresh))


def trim_unnamed_head(df: DataFrame, key: str, date_col: str, name_col: str) -> DataFrame:
    """Drop rows before the asset's first non-null name, and assets that
    never have one. Later null names stay."""
    upto = _asset(df, key).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    return _keep(df.withColumn("_named", F.count(name_col).over(upto)), "unnamed", F.col("_named") > 0).drop("_named")


def exclude_exchanges(df: DataFrame, key: str, date_col: str, exch_col: str,
                      excluded: Sequence[str]) -> DataFrame:
    """Drop a whole asset when its earliest row's exchange is in ``excluded``."""
    first_exch = F.min_by(F.col(exch_col), F.col(date_col)).over(_asset(df, key))
    wanted = F.col("_first_exch").isNull() | ~F.col("_first_exch").isin(list(excluded))
    return _keep(df.withColumn("_first_exch", first_exch), "exchange", wanted).drop("_first_exch")


def relocate_closed_day(df: DataFrame, key: str, date_col: str, moves: Mapping,
                        cols: Sequence[str]) -> DataFrame:
    """For each ``from -> to`` date pair, copy ``cols`` from the asset's row on
    ``from`` over its row on ``to`` (if any) and drop the ``from`` row."""
    out = df
    for frm, to in moves.items():
        frm_c, to_c = F.lit(frm).cast("date"), F.lit(to).cast("date")
        src = F.max(F.when(F.col(date_col) == frm_c, F.struct(*[F.col(c) for c in cols]))) \
            .over(_asset(out, key))
        out = out.withColumn("_moved", src)
        hit = (F.col(date_col) == to_c) & F.col("_moved").isNotNull()
        out = out.select(*[F.when(hit, F.col(f"_moved.{c}")).otherwise(F.col(c)).alias(c) if c in cols
                           else F.col(c) for c in df.columns])
        out = _keep(out, "closed_day", F.col(date_col) != frm_c)
    return out


def with_session_bounds(df: DataFrame, date_col: str, calendar: Calendar) -> DataFrame:
    """Attach ``_fl`` (index of the latest session <= date) and ``_lt`` (of
    the latest session < date), -1 before the calendar."""
    out = calendar.floor_idx(df, date_col, "_fl")
    out = out.withColumn("_day_before", F.date_sub(F.col(date_col), 1))
    out = calendar.floor_idx(out, "_day_before", "_lt").drop("_day_before")
    return out.withColumn("_fl", F.coalesce("_fl", F.lit(-1))).withColumn("_lt", F.coalesce("_lt", F.lit(-1)))


def coverage_filter(df: DataFrame, key: str, date_col: str, calendar: Calendar,
                    min_ratio: float = 0.5) -> DataFrame:
    """Drop assets whose row count is below ``min_ratio`` times the number of
    sessions between their first and last date (inclusive)."""
    asset = _asset(df, key)
    b = with_session_bounds(df, date_col, calendar)
    n_rows = F.count(F.lit(1)).over(asset)
    # sessions in [first, last] = fl(last) - lt(first)
    n_sess = F.max("_fl").over(asset) - F.min("_lt").over(asset)
    b = b.withColumn("_n_rows", n_rows).withColumn("_n_sess", n_sess)
    covered = F.col("_n_rows") >= F.lit(min_ratio) * F.col("_n_sess")
    return _keep(b, "coverage", covered).drop("_fl", "_lt", "_n_rows", "_n_sess")


def day_gap_filter(df: DataFrame, key: str, date_col: str, max_missing: int = 20) -> DataFrame:
    """Drop assets whose calendar days from first to last date, inclusive,
    exceed their row count by more than ``max_missing`` (every-day calendars)."""
    asset = _asset(df, key)
    days = F.datediff(F.max(date_col).over(asset), F.min(date_col).over(asset)) + 1
    out = df.withColumn("_missing", days - F.count(F.lit(1)).over(asset))
    return _keep(out, "coverage", F.col("_missing") <= max_missing).drop("_missing")


def trim_delisting_tail(df: DataFrame, key: str, date_col: str, calendar: Calendar) -> DataFrame:
    """If the asset's missing sessions form exactly one run that ends just
    before its last row, drop its last two rows."""
    b = with_session_bounds(df, date_col, calendar)
    asset = _asset(df, key)
    w = asset.orderBy(date_col)
    # Sessions strictly between this row and the last one that is itself a session; a row
    # dated off the calendar doesn't cut a run of missing sessions in two.
    on_session = F.col("_fl") > F.col("_lt")
    before = F.last(F.when(on_session, F.col("_fl")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_gap", F.coalesce(F.col("_lt") - before, F.lit(0))).withColumn("_on", on_session)
    b = b.withColumn("_runs", F.sum(F.when((F.col("_gap") > 0) & F.col("_on"), 1).otherwise(0)).over(asset))
    b = b.withColumn("_rn_desc", F.row_number().over(asset.orderBy(F.col(date_col).desc())))
    last_gap = F.max(F.when(F.col("_rn_desc") == 1, F.col("_gap"))).over(asset)
    b = b.withColumn("_last_gap", last_gap)
    tail = (F.col("_runs") == 1) & (F.col("_last_gap") > 0)
    return (_keep(b, "delisting_tail", ~(tail & (F.col("_rn_desc") <= 2)))
            .drop("_fl", "_lt", "_gap", "_runs", "_rn_desc", "_last_gap", "_on"))


def calendar_audit(df: DataFrame, key: str, date_col: str, calendar: Calendar) -> DataFrame:
    """Per asset: one row (key, date, 'missing') for every session between
    its first and last row that has no row, and one (key, date,
    'off_calendar') for every row not dated on a session. Only the missing
    sessions are generated (from the gaps between consecutive rows), never
    the full asset x session grid."""
    rows = df.select(key, date_col).distinct()
    b = with_session_bounds(rows, date_col, calendar)
    b = calendar.attach_idx(b, date_col, how="left")  # exact session_idx or null
    w = Window.partitionBy(key).orderBy(date_col)
    b = b.withColumn("_prev_fl", F.lag("_fl").over(w))
    missing = (b.where(F.col("_prev_fl").isNotNull() & (F.col("_lt") > F.col("_prev_fl")))
               .select(key, F.explode(F.sequence(F.col("_prev_fl") + 1, F.col("_lt"))).alias("_midx")))
    missing = calendar.attach_date(missing, "_midx", out=date_col).select(
        key, date_col, F.lit("missing").alias("kind"))
    off = b.where(F.col("session_idx").isNull()).select(key, date_col, F.lit("off_calendar").alias("kind"))
    return missing.unionByName(off)


def rescale_prices(df: DataFrame, key: str, low: str, price_cols: Sequence[str], volume_col: str,
                   floor: float = 10.0) -> DataFrame:
    """Multiply prices and divide volume by ``2**k``, the smallest ``k >= 0``
    that lifts the asset's minimum non-null low to ``floor``. Price x volume
    is preserved. Assets whose minimum low is <= 0 or null are unchanged."""
    m = F.min(low).over(Window.partitionBy(key))
    out = df.withColumn("_m", m)
    raw = F.greatest(F.lit(0), F.ceil(F.log2(F.lit(floor) / F.col("_m"))).cast("int"))
    out = out.withColumn("_k", F.when(F.col("_m") > 0, raw))
    # guard the float log2 at exact powers of two
    out = out.withColumn("_k", F.when((F.col("_k") > 0) & (F.col("_m") * F.pow(F.lit(2.0), F.col("_k") - 1) >= floor),
                                      F.col("_k") - 1).otherwise(F.col("_k")))
    out = out.withColumn("_k", F.when(F.col("_m") * F.pow(F.lit(2.0), F.col("_k")) < floor,
                                      F.col("_k") + 1).otherwise(F.col("_k")))
    f = F.coalesce(F.pow(F.lit(2.0), F.col("_k")), F.lit(1.0))
    cols = []
    for c in df.columns:
        if c in price_cols:
            cols.append((F.col(c) * f).alias(c))
        elif c == volume_col:
            cols.append((F.col(c) / f).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def extract_splits(df: DataFrame, key: str, date_col: str, factor: str = "facpr") -> DataFrame:
    """Split events: factor not null, 0 or -1 -> ``ratio = 1 / (1 + factor)``
    effective on the row date."""
    f = F.col(factor)
    return (df.where(f.isNotNull() & (f != 0) & (f != -1))
            .select(key, F.col(date_col).alias("effective_date"), (F.lit(1.0) / (F.lit(1.0) + f)).alias("ratio")))


def extreme_splits(splits: DataFrame, hi: float = 100.0, lo: float = 0.01) -> DataFrame:
    """Split ratios above ``hi`` or below ``lo`` (strict), for review."""
    return splits.where((F.col("ratio") > hi) | (F.col("ratio") < lo))


def adjust_prices(bars: DataFrame, splits: DataFrame, dividends: DataFrame, key: str,
                  as_of=None, date_col: str = "date", close: str = "close",
                  volume: str = "volume") -> DataFrame:
    """Back-adjust bars for actions effective in ``(date, as_of]``.

    A split's factor is its ratio; a dividend's is ``1 - amount / close`` of
    the asset's latest bar dated before the ex-date (ignored when that close
    or the amount is null or zero). ``adj_close = close * prod(factors)`` and
    ``adj_volume = volume / prod(split ratios)``. Bars and events are
    unioned per asset: one ascending pass finds each dividend's base close
    and one descending running product applies the factors, so the cost is
    linear in the rows.
    """
    if as_of is None:
        # one scalar: the latest bar date
        as_of = bars.agg(F.max(date_col)).first()[0]
    as_of_c = F.lit(as_of).cast("date")
    b = bars.select(key, date_col, close, volume).where(F.col(date_col) <= as_of_c).withColumn("_asof", as_of_c)
    bar_rows = b.select(key, F.col(date_col).alias("_d"), F.lit(1).alias("_kind"),
                        F.col(close).alias("_close"), F.col(volume).alias("_vol"),
                        F.lit(None).cast("double").alias("_split"), F.lit(None).cast("double").alias("_amount"),
                        "_asof")
    s_rows = splits.select(key, F.col("effective_date").alias("_d"), F.lit(0).alias("_kind"),
                           F.lit(None).cast("double").alias("_close"), F.lit(None).cast("double").alias("_vol"),
                           F.col("ratio").cast("double").alias("_split"), F.lit(None).cast("double").alias("_amount"),
                           F.lit(None).cast("date").alias("_asof"))
    d_rows = dividends.select(key, F.col("ex_date").alias("_d"), F.lit(0).alias("_kind"),
                              F.lit(None).cast("double").alias("_close"), F.lit(None).cast("double").alias("_vol"),
                              F.lit(None).cast("double").alias("_split"), F.col("amount").cast("double").alias("_amount"),
                              F.lit(None).cast("date").alias("_asof"))
    u = bar_rows.unionByName(s_rows).unionByName(d_rows)
    asset = Window.partitionBy(key)
    # events first on equal dates: a dividend's base bar is strictly earlier,
    # and an event on a bar's own date does not adjust that bar.
    asc = Window.partitionBy(key).orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    base = F.last(F.when(F.col("_kind") == 1, F.struct(F.col("_close").alias("c"))), ignorenulls=True).over(asc)
    u = u.withColumn("_base", base.getField("c"))
    u = u.withColumn("_asof_all", F.max("_asof").over(asset))
    div_f = F.when(F.col("_amount").isNotNull() & (F.col("_amount") != 0) & F.col("_base").isNotNull()
                   & (F.col("_base") != 0), F.lit(1.0) - F.col("_amount") / F.col("_base"))
    u = u.withColumn("_f_all", F.when(F.col("_kind") == 0, F.coalesce(F.col("_split"), div_f)))
    u = u.withColumn("_f_split", F.when(F.col("_kind") == 0, F.col("_split")))
    u = u.where((F.col("_kind") == 1) | (F.col("_d") <= F.col("_asof_all")))
    desc = Window.partitionBy(key).orderBy(F.col("_d").desc(), F.col("_kind").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("_p_all", F.coalesce(F.product("_f_all").over(desc), F.lit(1.0)))
    u = u.withColumn("_p_split", F.coalesce(F.product("_f_split").over(desc), F.lit(1.0)))
    return (u.where(F.col("_kind") == 1)
            .select(key, F.col("_d").alias(date_col), F.col("_close").alias(close), F.col("_vol").alias(volume),
                    (F.col("_close") * F.col("_p_all")).alias("adj_close"),
                    (F.col("_vol") / F.col("_p_split")).alias("adj_volume")))


def drop_incomplete(df: DataFrame, drop_cols: Sequence[str], start, date_col: str = "date") -> DataFrame:
    """Drop unused columns, then rows before ``start``, then rows with any
    null. The order matters: a null in a dropped column keeps the row."""
    out = df.drop(*drop_cols)
    out = out.where(F.col(date_col) >= F.lit(start).cast("date"))
    return out.dropna()


def trim_true_start(df: DataFrame, key: str, date_col: str, starts: Mapping,
                    spark: SparkSession | None = None) -> DataFrame:
    """Drop a symbol's rows before its true start date; other symbols are untouched."""
    if not starts:
        return df
    spark = spark or df.sparkSession
    st = spark.createDataFrame([(k, v) for k, v in starts.items()], f"{key} string, _start date")
    j = df.join(F.broadcast(st), key, "left")  # a parameter map: bounded by what the caller passes
    return _keep(j, "before_start", F.col("_start").isNull() | (F.col(date_col) >= F.col("_start"))).drop("_start")


def filter_listings(df: DataFrame, min_rows: int, table: str = "SEP",
                    excluded_exchanges: Sequence[str] = ("INDEX",),
                    table_col: str = "vendor_table", exch_col: str = "exchange") -> DataFrame:
    """Fail when the listing has ``min_rows`` rows or fewer (a truncated
    download), then keep one vendor table with a real exchange."""
    n = df.count()
    if n <= min_rows:
        raise ValueError(f"listing has {n} rows; more than {min_rows} expected")
    return df.where((F.col(table_col) == table) & F.col(exch_col).isNotNull()
                    & ~F.col(exch_col).isin(list(excluded_exchanges)))


def select_filings(df: DataFrame, dimension: str = "ARQ", start=None, end=None) -> DataFrame:
    """One reporting dimension within an inclusive fiscal-period range; rows
    are dated by the day the filing became known (``datekey``)."""
    out = df.where(F.col("dimension") == dimension)
    if start is not None:
        out = out.where(F.col("calendardate") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("calendardate") <= F.lit(end).cast("date"))
    return out
