"""Data-quality reports on the raw feeds, computed with partial aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import period_of
from tidemark.operators.prices import clean_bars, with_trading_date


def bars_validation(bars: DataFrame) -> DataFrame:
    """Per ticker: repeats, corrections, bad closes, missing volume and late arrivals.

    ``late_rows`` counts raw rows for which a row of the same ticker with a
    later trading date has a strictly earlier fetch time. Raw rows are first
    reduced to one row per ``(ticker, date, fetched_at)`` with counts, so the
    per-ticker window runs over at most a few rows per trading day.
    """
    raw = with_trading_date(bars)
    all_cols = [c for c in bars.columns]
    distinct_rows = raw.groupBy(*all_cols, "date").agg(F.count(F.lit(1)).alias("copies"))
    per_fetch = distinct_rows.groupBy("ticker", "date", "fetched_at").agg(
        F.sum("copies").alias("n"), F.min("venue").alias("venue"),
        F.count(F.lit(1)).alias("distinct_n"),
    )
    later = Window.partitionBy("ticker").orderBy(F.unix_date("date").desc()).rangeBetween(
        Window.unboundedPreceding, -1)
    earliest_later_fetch = F.min("fetched_at").over(later)
    per_fetch = per_fetch.withColumn(
        "late", F.coalesce(F.col("fetched_at") > earliest_later_fetch, F.lit(False)))
    per_day = per_fetch.groupBy("ticker", "date").agg(
        F.sum("n").alias("rows"), F.sum("distinct_n").alias("distinct_rows"),
        F.count(F.lit(1)).alias("fetches"), F.min("venue").alias("venue"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late_rows"),
    )
    raw_stats = per_day.groupBy("ticker").agg(
        F.min("venue").alias("venue"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.sum((F.col("fetches") > 1).cast("long")).alias("corrected_days"),
        F.sum("late_rows").alias("late_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    clean_stats = clean_bars(bars).groupBy("ticker").agg(
        F.sum(F.col("close").isNull().cast("long")).alias("null_close"),
        F.count_if(F.col("close") <= 0).alias("nonpositive_close"),
        F.sum(F.col("volume").isNull().cast("long")).alias("null_volume"),
    )
    return raw_stats.join(clean_stats, "ticker", "left").select(
        "ticker", "venue",
        *[F.col(c).cast("long").alias(c) for c in (
            "rows", "days", "repeated_rows", "corrected_days", "null_close",
            "nonpositive_close", "null_volume", "late_rows")],
        "first_date", "last_date",
    )


def corp_actions_validation(actions: DataFrame, clean: DataFrame) -> DataFrame:
    """Per ticker: repeats, empty rows, events without a bar, dividends at or above the close."""
    distinct = with_trading_date(actions).groupBy(*actions.columns, "date").agg(
        F.count(F.lit(1)).alias("copies"))
    bars = clean.select("ticker", "date", F.col("close").alias("bar_close"), F.lit(True).alias("has_bar"))
    df = distinct.join(bars, ["ticker", "date"], "left")
    div = F.col("dividends") != 0
    return df.groupBy("ticker").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum(((F.col("dividends") == 0) & (F.col("splits") == 0)).cast("long")).alias("empty_rows"),
        F.sum(div.cast("long")).alias("dividend_days"),
        F.sum((F.col("splits") != 0).cast("long")).alias("split_days"),
        F.sum(F.col("has_bar").isNull().cast("long")).alias("no_bar_days"),
        F.sum(F.coalesce(div & (F.col("bar_close") > 0) & (F.col("dividends") >= F.col("bar_close")),
                         F.lit(False)).cast("long")).alias("dividend_ge_close"),
    )


def _is_period_end(date, freq):
    d = F.col(date)
    return (
        F.when(freq == "week", F.dayofweek(d) == 6)
        .when(freq == "month", d == F.last_day(d))
        .when(freq == "quarter", (d == F.last_day(d)) & (F.month(d) % 3 == 0))
    )


def series_obs_validation(obs: DataFrame) -> DataFrame:
    """Per (series, ticker): row counts, span, repeated periods and off-period-end dates.

    Keys and period ends use the group's frequency (its smallest ``freq``),
    found by a partially aggregated group-by and joined back (one row per
    series and ticker), so no group is ever gathered into one task.
    """
    freqs = obs.groupBy("series", "ticker").agg(F.min("freq").alias("group_freq")).select(
        F.col("series").alias("_series"), F.col("ticker").alias("_ticker"), "group_freq")
    same_group = (F.col("series") == F.col("_series")) & F.col("ticker").eqNullSafe(F.col("_ticker"))
    df = obs.join(freqs, same_group, "inner").drop("_series", "_ticker")
    fq = F.col("group_freq")
    period = (
        F.when(fq == "week", period_of("obs_date", "week"))
        .when(fq == "month", period_of("obs_date", "month"))
        .when(fq == "quarter", period_of("obs_date", "quarter"))
    )
    df = df.withColumns({"period": period, "year": F.year("obs_date"),
                         "off_end": F.coalesce(~_is_period_end("obs_date", fq), F.lit(True))})
    per_key = df.groupBy("series", "ticker", "group_freq", "period", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("value").isNull().cast("long")).alias("nulls"),
        F.min("obs_date").alias("first_obs"), F.max("obs_date").alias("last_obs"),
        F.sum(F.col("off_end").cast("long")).alias("off_end"),
    )
    return per_key.groupBy("series", "ticker").agg(
        F.min("group_freq").alias("freq"),
        F.sum("n").cast("long").alias("rows"),
        F.sum("nulls").cast("long").alias("null_values"),
        F.min("first_obs").alias("first_obs"),
        F.max("last_obs").alias("last_obs"),
        F.sum((F.col("n") > 1).cast("long")).alias("repeated_periods"),
        F.sum("off_end").cast("long").alias("off_end"),
    )


def return_quantiles(adjusted: DataFrame, probs=(0.01, 0.5, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each ticker's daily adjusted returns.

    A return is ``adj / previous adj - 1`` where both exist and the previous
    one is positive. ``percentile_approx`` keeps a mergeable sketch per
    ticker (map-side partial aggregation), with rank error at most
    ``n / accuracy``; ``n`` is exact.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("adj_close").over(w)
    ret = F.when(prev > 0, F.col("adj_close") / prev - F.lit(1.0))
    df = adjusted.withColumn("ret", ret)
    q = F.percentile_approx("ret", list(probs), accuracy)
    out = df.groupBy("ticker").agg(F.count("ret").alias("n"), q.alias("q"))
    return out.select(
        "ticker", F.col("n").cast("long").alias("n"),
        *[F.when(F.col("n") > 0, F.col("q")[i]).alias(name)
          for i, name in enumerate(("q01", "q50", "q99"))],
    )
