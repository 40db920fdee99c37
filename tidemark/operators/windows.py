"""Per-ticker row-offset windows: volume ratio, returns, forward maxima, labels.

All offsets count rows of the ticker in date order, never calendar days.
A frame value is only defined when the whole frame exists: Spark aggregates
partial frames at the edges, so each frame is guarded by a count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import safe_div


def _by_ticker(order: str = "date"):
    return Window.partitionBy("ticker").orderBy(order)


def _complete_mean(c: str, lo: int, hi: int) -> Column:
    """Mean of ``c`` over rows ``lo..hi`` around the current row, NULL unless all are present."""
    w = _by_ticker().rowsBetween(lo, hi)
    n = hi - lo + 1
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def volume_ratio(df: DataFrame, short: int = 14, long: int = 28,
                 direction: str = "forward", out: str = "vrat") -> DataFrame:
    """Short over long mean volume.

    ``forward`` uses this row and the next ``short - 1`` / ``long - 1`` rows,
    which looks into the future, as the original feature does; ``trailing``
    uses this row and the rows before it. NULL unless both frames are full of
    non-NULL volume, and NULL when the long mean is 0.
    """
    if direction == "forward":
        s, l_ = _complete_mean("volume", 0, short - 1), _complete_mean("volume", 0, long - 1)
    elif direction == "trailing":
        s, l_ = _complete_mean("volume", -(short - 1), 0), _complete_mean("volume", -(long - 1), 0)
    else:
        raise ValueError(f"direction must be 'forward' or 'trailing', not {direction!r}")
    return df.withColumn(out, safe_div(s, l_))


def return_lags(window: int):
    """Lags of the three momentum returns for a horizon: W//2, W//5, W//10."""
    if window < 10:
        raise ValueError("window must be at least 10 so that every lag is positive")
    return {"adj2": window // 2, "adj5": window // 5, "adj10": window // 10}


def trailing_returns(df: DataFrame, window: int = 250, col: str = "adj_close") -> DataFrame:
    """``adj2``, ``adj5``, ``adj10``: ``adj / adj k rows earlier - 1``.

    NULL when the earlier row does not exist, either value is NULL, or the
    earlier value is 0.
    """
    w = _by_ticker()
    return df.withColumns({
        name: safe_div(F.col(col), F.lag(col, k).over(w)) - F.lit(1.0)
        for name, k in return_lags(window).items()
    })


def with_forward_max(df: DataFrame, col: str, window: int, out: str) -> DataFrame:
    """Adds ``out``, the maximum of ``col`` over this row and the next ``window - 1`` rows.

    NULL unless all ``window`` rows exist with a non-NULL value. Spark goes through a whole frame for
    each row, so the maximum is put together from short frames, about as many as each has rows.
    """
    w = _by_ticker()
    step = math.isqrt(window)
    df = df.withColumns({
        "_near": F.max(col).over(w.rowsBetween(0, step - 1)),
        "_seen": F.count(col).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    })
    starts = sorted({min(i, window - step) for i in range(0, window, step)})
    best = F.greatest(*[F.lead("_near", i).over(w) for i in starts], F.lit(None))
    present = F.lead("_seen", window - 1).over(w) - F.col("_seen") + F.col(col).isNotNull().cast("int")
    return df.withColumn(out, F.when(present == window, best)).drop("_near", "_seen")


def realized_forward_max(df: DataFrame, window: int = 250, col: str = "adj_close",
                         out: str = "real") -> DataFrame:
    """``real``: the highest ``col`` over this row and the next ``window - 1``."""
    return with_forward_max(df, col, window, out)


def label_max_return(df: DataFrame, window: int = 250, col: str = "adj_close") -> DataFrame:
    """Best return from today over the next ``window`` rows, today included.

    ``(max(adj[t..t+W-1]) - adj[t]) / adj[t]``; NULL on the last ``W - 1``
    rows and when ``adj[t]`` is 0.
    """
    df = with_forward_max(df, col, window, "label")
    return df.withColumn("label", safe_div(F.col("label") - F.col(col), F.col(col)))


def label_point_return(df: DataFrame, window: int = 250, col: str = "adj_close") -> DataFrame:
    """Return from today to exactly ``window`` rows later; NULL on the last ``W`` rows."""
    later = F.lead(col, window).over(_by_ticker())
    return df.withColumn("label", safe_div(later - F.col(col), F.col(col)))


def with_label(df: DataFrame, kind: str, window: int = 250) -> DataFrame:
    if kind == "max":
        return label_max_return(df, window)
    if kind == "point":
        return label_point_return(df, window)
    raise ValueError(f"label kind must be 'max' or 'point', not {kind!r}")
