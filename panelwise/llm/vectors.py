"""Rules for vector columns that several operators share."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether an array column is set, not empty and has only finite components."""
    whole = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & whole, F.lit(False))


def matrix(column: Iterable[np.ndarray]) -> np.ndarray:
    """Equally long vectors as the rows of a double-precision matrix."""
    return np.stack(list(column)).astype("f8")
