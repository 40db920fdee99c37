"""The watchlist as a set of distinct tickers, and the forecast's universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BENCHMARK = "SPY"


def distinct_tickers(watchlist: DataFrame) -> DataFrame:
    """One row per distinct ticker string, compared exactly.

    Case and surrounding spaces matter: ``' ABC '`` and ``'abc'`` are tickers
    of their own. ``type`` and ``name`` are the smallest non-null values among
    the ticker's rows; ``rows`` counts its rows, exact repeats included.
    """
    return watchlist.groupBy("ticker").agg(
        F.min("type").alias("type"),
        F.min("name").alias("name"),
        F.count(F.lit(1)).alias("rows"),
    )


def watchlist_scan(watchlist: DataFrame, bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Distinct watchlist tickers with repeat counts and whether the feeds know them."""
    known_bars = bars.select("ticker").distinct().withColumn("has_bars", F.lit(True))
    known_actions = actions.select("ticker").distinct().withColumn("has_actions", F.lit(True))
    return (
        distinct_tickers(watchlist)
        .join(known_bars, "ticker", "left")
        .join(known_actions, "ticker", "left")
        .select(
            "ticker", "type", "name", "rows",
            F.coalesce("has_bars", F.lit(False)).alias("has_bars"),
            F.coalesce("has_actions", F.lit(False)).alias("has_actions"),
        )
    )


def in_universe(ticker_type: str):
    """Membership test of the forecast universe for ``ticker_type``.

    ``all`` keeps every ticker; otherwise a ticker is in when its type equals
    ``ticker_type`` exactly, and the benchmark is always in. A NULL type
    equals nothing.
    """
    if ticker_type == "all":
        return F.lit(True)
    return F.coalesce(
        (F.col("type") == F.lit(ticker_type)) | (F.col("ticker") == F.lit(BENCHMARK)),
        F.col("ticker") == F.lit(BENCHMARK),
    )


def universe(tickers: DataFrame, ticker_type: str) -> DataFrame:
    """Distinct tickers with ``in_universe`` for one ``ticker_type``."""
    return tickers.select(
        "ticker", F.lit(ticker_type).alias("ticker_type"), "type",
        in_universe(ticker_type).alias("in_universe"),
    )
