"""Company figures as they were known on each trading day.

A figure has two dates: the period that it describes and the day it was published. A
join on the period alone would show a bar figures that nobody had yet; here a figure counts only from
the day after its publication on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import nan_to_null, trading_date
from tidemark.operators.prices import by_ticker


def latest_known(bars: DataFrame, observations: DataFrame, series: list[str]) -> DataFrame:
    """``bars`` with one column per series: its latest figure published before the bar's date.

    ``bars`` has one row per ``ticker`` and ``date`` and is partitioned by ticker. An observation is known on a date
    if it was published on an earlier one (UTC). Of the known ones of a series the latest
    ``obs_date`` counts; of several the one published last, then the highest value. Figures without a value
    are ignored; a figure holds until a newer one is known; a bar before the first has NULL.

    Plan: observations are reduced to the best one per ticker, series and day of publication,
    with a map-side step that collapses repeats. They join the bars as further rows of the
    ticker, and one running maximum per series over both gives each bar its figures: a single
    pass over a ticker's rows, in which nothing published later can reach an earlier row.
    """
    kept = observations.where(F.col("series").isin(series) & F.col("ticker").isNotNull())
    figure = F.struct("obs_date", "published_at", nan_to_null("value").alias("value"))
    known = kept.where(nan_to_null("value").isNotNull()).groupBy(
        "ticker", F.date_add(trading_date("published_at", F.lit("UTC")), 1).alias("date"),
    ).agg(*[F.max(F.when(F.col("series") == s, figure)).alias(s) for s in series])

    own = [c for c in bars.columns if c not in ("ticker", "date")]
    rows = bars.withColumn("_bar", F.lit(True)).unionByName(
        by_ticker(known).withColumn("_bar", F.lit(False)), allowMissingColumns=True)
    # Figures known from a date on come before the bar of that date.
    w = (Window.partitionBy("ticker").orderBy("date", "_bar")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns({s: F.max(s).over(w) for s in series}).where("_bar")
    return rows.select("ticker", "date", *own, *[F.col(f"{s}.value").alias(s) for s in series])
