"""Element-wise signal functions.

Nulls propagate through every function and an undefined result (division
by zero, a power of a negative base) is null, never NaN or infinity.
Comparisons used in arithmetic count as 1 or 0; in logic a non-zero number
is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def clean(x) -> Column:
    """NaN and +-infinity become null."""
    x = _c(x)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def abs_(x) -> Column:
    return F.abs(_c(x))


def sign(x) -> Column:
    return F.signum(_c(x))


def add(x, y) -> Column:
    return _c(x) + _c(y)


def sub(x, y) -> Column:
    return _c(x) - _c(y)


def mul(x, y) -> Column:
    return _c(x) * _c(y)


def div(x, y) -> Column:
    """Division; null when the divisor is zero."""
    return F.try_divide(_c(x), _c(y))


def as_number(b) -> Column:
    """A boolean as 1.0 / 0.0 (null stays null)."""
    return _c(b).cast("double")


def gt(x, y) -> Column:
    return _c(x) > _c(y)


def lt(x, y) -> Column:
    return _c(x) < _c(y)


def truthy(x) -> Column:
    """A boolean, or a number where non-zero is true."""
    return _c(x).cast("boolean")


def _both_known(a, b, result: Column) -> Column:
    return F.when(_c(a).isNotNull() & _c(b).isNotNull(), result)


def or_(a, b) -> Column:
    """Or; numbers count as true when non-zero, and a null operand gives null."""
    return _both_known(a, b, truthy(a) | truthy(b))


def and_(a, b) -> Column:
    """And; numbers count as true when non-zero, and a null operand gives null."""
    return _both_known(a, b, truthy(a) & truthy(b))


def max_(x, y) -> Column:
    """Element-wise maximum; null when either side is null."""
    x, y = _c(x), _c(y)
    return F.when(x.isNotNull() & y.isNotNull(), F.greatest(x, y))


def min_(x, y) -> Column:
    """Element-wise minimum; null when either side is null."""
    x, y = _c(x), _c(y)
    return F.when(x.isNotNull() & y.isNotNull(), F.least(x, y))


def signedpower(x, a) -> Column:
    """``sign(x) * abs(x) ** a``; ``a`` may be a constant or a signal."""
    x, a = _c(x), _c(a)
    return clean(F.signum(x) * F.pow(F.abs(x), a))


def where(cond, y, z) -> Column:
    """``cond ? y : z``; a null condition gives null."""
    cond = truthy(cond)
    return F.when(cond, _c(y)).when(~cond, _c(z))
