"""Static asset attributes from vendor listings, coded as integers.

Code tables are small literal maps evaluated inside the JVM (``create_map``);
an unknown label, a null or a missing listing gives -1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.operators.cleaning import filter_listings

# Vendor ticker-listing sector labels, in code order 0..10.
LISTING_SECTORS = (
    "Technology", "Industrials", "Energy", "Utilities", "Consumer Cyclical", "Healthcare",
    "Financial Services", "Basic Materials", "Consumer Defensive", "Real Estate",
    "Communication Services",
)
# Vendor ticker-listing exchanges, in code order 0..5.
LISTING_EXCHANGES = ("NYSE", "NASDAQ", "NYSEMKT", "OTC", "NYSEARCA", "BATS")
# Vendor ticker-listing categories, in code order 0..13; codes below 9 are
# domestic and Canadian share classes, so one "<" selects them.
LISTING_CATEGORIES = (
    "Domestic", "Canadian", "Domestic Primary", "Domestic Secondary", "Canadian Primary",
    "Domestic Preferred", "Domestic Warrant", "Canadian Warrant", "Canadian Preferred", "ADR",
    "ADR Primary", "ADR Warrant", "ADR Preferred", "ADR Secondary",
)
# Exchange-listing (three exchanges concatenated) sector labels, in code order 0..11.
NASDAQ_SECTORS = (
    "Basic Industries", "Capital Goods", "Consumer Durables", "Consumer Non-Durables",
    "Consumer Services", "Energy", "Finance", "Health Care", "Miscellaneous", "Public Utilities",
    "Technology", "Transportation",
)


def code_of(col: str | Column, labels: Sequence[str]) -> Column:
    """Integer code of a label (its position in ``labels``), -1 otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    return F.coalesce(F.try_element_at(m, c) if hasattr(F, "try_element_at") else m[c], F.lit(-1)).cast("int")


def listing_static_codes(listing: DataFrame, tickers: DataFrame, min_rows: int = 0,
                         table: str = "SEP") -> DataFrame:
    """Sector, exchange and category codes per ticker of ``tickers``.

    Fails when the listing has ``min_rows`` rows or fewer. Keeps the rows
    of one vendor table whose exchange is neither null nor ``INDEX``.
    Output: ticker, sector, exchange, category (int, -1 when unknown).
    """
    kept = filter_listings(listing, min_rows, table=table)
    coded = kept.select("ticker",
                        code_of("sector", LISTING_SECTORS).alias("sector"),
                        code_of("exchange", LISTING_EXCHANGES).alias("exchange"),
                        code_of("category", LISTING_CATEGORIES).alias("category"))
    # one listing row per (ticker, table); max() keeps the result well defined anyway
    coded = coded.groupBy("ticker").agg(F.max("sector").alias("sector"), F.max("exchange").alias("exchange"),
                                        F.max("category").alias("category"))
    t = tickers.select("ticker").distinct()
    j = t.join(coded, "ticker", "left")
    return j.select("ticker", *[F.coalesce(F.col(c), F.lit(-1)).cast("int").alias(c)
                                for c in ("sector", "exchange", "category")])


def nasdaq_sector_codes(listing: DataFrame, tickers: DataFrame) -> DataFrame:
    """Sector code per ticker from the exchange listings: a symbol with
    several rows takes its smallest non-negative code; n/a, other labels
    and unlisted tickers give -1. Output: ticker, sector."""
    coded = listing.select(F.col("symbol").alias("ticker"), code_of("sector", NASDAQ_SECTORS).alias("_code"))
    best = coded.groupBy("ticker").agg(F.min(F.when(F.col("_code") >= 0, F.col("_code"))).alias("_best"))
    t = tickers.select("ticker").distinct()
    return t.join(best, "ticker", "left").select("ticker", F.coalesce("_best", F.lit(-1)).cast("int").alias("sector"))
