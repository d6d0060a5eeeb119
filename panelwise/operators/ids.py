"""Dense 0-based ids in key order, without a single ordered partition.

A global ``row_number().over(Window.orderBy(key))`` sends every key through
one task. Instead, keys are split into order-preserving buckets (a prefix of
a string, the high bits of an integer, the month of a date); the per-bucket
counts form a small table whose running sums are each bucket's first id; and
ids are numbered inside each bucket in parallel. The result equals the
global numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DateType, IntegerType, LongType, ShortType, StringType,
                               TimestampType)


# Characters of a string key (or low bits dropped from an integer key) that
# decide its bucket.
STRING_PREFIX = 2
INTEGER_SHIFT = 12


def order_bucket(col: Column, dtype: DataType) -> Column:
    """A coarser value whose order agrees with the order of ``col``."""
    if isinstance(dtype, StringType):
        # Spark compares strings by UTF-8 bytes, which agrees with the order
        # of their leading characters.
        return F.substring(col, 1, STRING_PREFIX)
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        return F.shiftright(col.cast("long"), INTEGER_SHIFT)
    if isinstance(dtype, (DateType, TimestampType)):
        return F.trunc(col.cast("date"), "month")
    raise TypeError(f"no order-preserving bucket for {dtype.simpleString()}")


def dense_ids(df: DataFrame, key: str, out: str = "sid") -> DataFrame:
    """``key`` and ``out``: the 0-based position of each distinct non-null
    key in ascending order."""
    d = df.select(key).where(F.col(key).isNotNull()).distinct()
    d = d.withColumn("_bucket", order_bucket(F.col(key), df.schema[key].dataType))
    sizes = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # one row per bucket: small, so one ordered partition is cheap here
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = d.join(offsets, "_bucket")
    inside = Window.partitionBy("_bucket").orderBy(key)
    return numbered.select(key, (F.col("_offset") + F.row_number().over(inside) - 1).cast("long").alias(out))
