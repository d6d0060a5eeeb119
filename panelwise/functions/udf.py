"""User-defined factors that see all assets of a session at once.

A user function receives, for each input, a ``window x assets`` matrix
(oldest session first, NaN for missing values) and returns one value per
asset. It is called once per session with every asset that the mask lets
through and that has a row in each session of the window, in ascending order
of the asset's key, however the rows were partitioned. Sessions are handled in
blocks: a row travels to its own block and to those whose windows reach back
to it, and NumPy slices the windows, so a long window costs no copies per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.session import ship_package


def block_length(window: int) -> int:
    """Sessions that one group handles by default."""
    return max(21, -(-window // 4))


def custom_factor(df: DataFrame, fn: Callable[..., np.ndarray], inputs: Sequence[str], window: int,
                  out: str, mask: Column | str | None = None, key: str = "ticker", session: str = "session_idx") -> DataFrame:
    """Add ``out = fn(*window_matrices)``; null before the asset has ``window``
    sessions, outside ``mask``, or where fn returns NaN or infinity."""
    return custom_multi_factor(df, lambda *m: {out: fn(*m)}, inputs, window, [out], mask, key, session)


def custom_multi_factor(df: DataFrame, fn: Callable[..., dict], inputs: Sequence[str], window: int,
                        outputs: Sequence[str], mask: Column | str | None = None, key: str = "ticker",
                        session: str = "session_idx", block: int | None = None, gaps: bool = False) -> DataFrame:
    """Like ``custom_factor`` with several named results: ``fn`` returns a
    mapping from each name in ``outputs`` to one value per asset.

    ``df`` has one row per ``key`` and ``session`` (consecutive integers).
    ``block`` is the number of sessions handled together (one group of rows);
    by default a quarter of the window, so that long windows still give many
    groups, while a row travels to five or six of them. With ``gaps``, assets
    lacking rows in the window take part too, with NaN in their place.
    """
    ship_package(df.sparkSession)
    outputs, n_inputs, block = list(outputs), len(inputs), block or block_length(window)
    seen = F.lit(True) if mask is None else F.coalesce(F.col(mask) if isinstance(mask, str) else mask, F.lit(False))
    cells = df.select(F.col(key).alias("key"), F.col(session).cast("long").alias("session"), seen.alias("seen"),
                      *[F.col(c).cast("double").alias(f"in_{i}") for i, c in enumerate(inputs)])
    reach = F.sequence(F.floor(F.col("session") / block), F.floor((F.col("session") + window - 1) / block))
    key_type = df.schema[key].dataType.simpleString()

    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first = group[0] * block - window + 1
        assets, names = pd.factorize(rows["key"], sort=True)
        at, shape = rows["session"].to_numpy() - first, (block + window - 1, len(names))
        present, wanted = np.zeros(shape, bool), np.zeros(shape, bool)
        present[at, assets], wanted[at, assets] = True, rows["seen"]
        values = [np.full(shape, np.nan) for _ in range(n_inputs)]
        for i, matrix in enumerate(values):
            matrix[at, assets] = rows[f"in_{i}"]
        results = []
        for t in range(block):
            chosen = wanted[t + window - 1] & (gaps | present[t:t + window].all(axis=0))
            if chosen.any():
                found = fn(*[m[t:t + window, chosen] for m in values])
                results.append(pd.DataFrame({"_key": names[chosen], "_session": first + t + window - 1} | {
                    f"_out_{i}": np.asarray(found[o], dtype=float) for i, o in enumerate(outputs)}))
        return pd.concat(results) if results else pd.DataFrame(columns=["_key", "_session", *[f"_out_{i}" for i in range(len(outputs))]])

    schema = f"_key {key_type}, _session long, " + ", ".join(f"_out_{i} double" for i in range(len(outputs)))
    rows = wanted_rows(cells.withColumn("block", F.explode(reach)), block)
    found = rows.groupBy("block").applyInPandas(run, schema)
    joined = df.join(found, (F.col(key) == F.col("_key")) & (F.col(session) == F.col("_session")), "left")
    finite = [F.when(F.abs(f"_out_{i}") < float("inf"), F.col(f"_out_{i}")).alias(o) for i, o in enumerate(outputs)]
    return joined.select(*[df[c] for c in df.columns if c not in outputs], *finite)


def wanted_rows(rows: DataFrame, block: int) -> DataFrame:
    """The rows of assets that are ``seen`` in a session of their block itself, not only in the window before it."""
    own = F.col("seen") & (F.floor(F.col("session") / block) == F.col("block"))
    return rows.withColumn("wanted", F.max(own).over(Window.partitionBy("block", "key"))).where("wanted").drop("wanted")
