"""Joining daily bars with actions and periodic series; the union calendar; filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import next_period_keys, period_of
from tidemark.functions.dates import next_period_start, period_start
from tidemark.operators.prices import merge_daily


def consolidate_daily(bars: DataFrame, day_actions: DataFrame) -> DataFrame:
    """Full outer join of bars and actions on ``(ticker, date)``.

    On a bar date without an action the dividend and split are 0; on an action
    date without a bar the bar columns are NULL. An empty action side still
    yields its columns. Runs as :func:`merge_daily` inside the ticker
    partitioning of its inputs.
    """
    merged = merge_daily(bars, day_actions, keep="all")
    return merged.withColumns({
        "dividends": F.coalesce("dividends", F.lit(0.0)),
        "splits": F.coalesce("splits", F.lit(0.0)),
    })


def observation_keys(obs: DataFrame, unit: str, date: str = "obs_date") -> DataFrame:
    """Adds the next-period join keys ``(period, year)`` to observations."""
    nxt, join_year = next_period_keys(date, unit)
    return obs.withColumns({"period": nxt, "year": join_year})


def consolidate_periodic(
    bars: DataFrame, obs: DataFrame, unit: str, value_cols=("value",), keys: DataFrame | None = None,
) -> DataFrame:
    """Attach each observation to every bar of the next period, per ticker.

    Per ticker this is a full outer join of its bars with the observations on
    bar key ``(period of date, calendar year of date)`` = observation key
    ``(next period, join year)``. Each matching pair is a row, so two
    observations with one key repeat the bars; a bar without a match gets
    NULL values; an observation matching no bar of a ticker gives one row with
    that ticker and a NULL date. The observation's own date is not kept.

    Plan: matched rows come from a left join of bars with the keyed
    observations. The unmatched observations of a ticker are found without a
    cross product: each ticker's possible keys are generated from the
    observations' year span (a scalar subquery), equi-joined to the observations on the key, and
    anti-joined with the keys the ticker has bars in. ``keys`` are the ``(ticker, date)`` of the bars, in any number,
    where they come cheaper than from ``bars`` itself, which is then read once. Observations are
    broadcast where adaptive execution measures them small, as it does for
    market-wide series; larger ones join by a shuffle.
    """
    keyed_obs = observation_keys(obs, unit).select("period", "year", *value_cols)
    keyed_bars = bars.withColumns({
        "period": period_of("date", unit).cast("int"),
        "year": F.year("date").cast("int"),
    })
    matched = keyed_bars.join(keyed_obs, ["period", "year"], "left")

    lo = keyed_obs.select(F.min("year")).scalar()
    hi = keyed_obs.select(F.max("year")).scalar()
    n_periods = {"week": 53, "month": 12, "quarter": 4}[unit]
    own = bars if keys is None else keys
    ticker_keys = own.select(
        "ticker", period_of("date", unit).cast("int").alias("period"), F.year("date").cast("int").alias("year"),
    ).distinct()
    key_space = (
        ticker_keys.select("ticker").distinct()
        .select("ticker", F.explode(F.sequence(lo, hi)).alias("year"))
        .select("ticker", "year", F.explode(F.sequence(F.lit(1), F.lit(n_periods))).alias("period"))
    )
    unmatched = (
        key_space.join(ticker_keys, ["ticker", "period", "year"], "left_anti")
        .join(keyed_obs, ["period", "year"], "inner")
    )
    out_cols = list(bars.columns) + list(value_cols)
    filler = [
        (F.col(c) if c in ("ticker", *value_cols)
         else F.lit(None).cast(bars.schema[c].dataType)).alias(c)
        for c in out_cols
    ]
    return matched.select(*out_cols).unionByName(unmatched.select(*filler))


def union_calendar(own: DataFrame) -> DataFrame:
    """Distinct dates of all own rows (or own keys): the calendar every ticker is aligned on.

    Its size is bounded by the number of days in the data's span (at most
    about 366 per year), independent of the number of tickers.
    """
    return own.select("date").distinct()


def calendar_grid(own: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per ticker and calendar date on or after the ticker's first own date.

    ``own`` needs only ``ticker`` and ``date``. The calendar's dates are a scalar
    subquery, an array that every ticker unfolds: they are distinct, so their number is
    bounded by the days in the data's span (about 18,600 for 1976-2026), whatever the
    number of tickers. The calendar is so computed once, and the ticker partitioning of
    ``own`` is kept.
    """
    firsts = own.groupBy("ticker").agg(F.min("date").alias("first_date"))
    dates = calendar.select(F.collect_list("date")).scalar()
    return (
        firsts.select("ticker", "first_date", F.explode(dates).alias("date"))
        .where(F.col("date") >= F.col("first_date"))
        .select("ticker", "date")
    )


def align_calendar(own: DataFrame) -> DataFrame:
    """Own rows of every ticker placed on the union calendar, not yet filled.

    ``own`` is true where the ticker has an own row on that date; other rows
    carry NULL values.
    """
    calendar = union_calendar(own)
    grid = calendar_grid(own, calendar)
    flagged = own.withColumn("own", F.lit(True))
    aligned = grid.join(flagged, ["ticker", "date"], "left")
    return aligned.withColumn("own", F.coalesce("own", F.lit(False)))


def forward_fill(df: DataFrame, columns, order: str = "date") -> DataFrame:
    """Each NULL in ``columns`` takes the last non-NULL earlier value of its ticker.

    Columns fill independently and without limit; leading NULLs stay.
    Filling twice changes nothing.
    """
    w = (
        Window.partitionBy("ticker").orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def consolidate_by_period_start(bars: DataFrame, obs: DataFrame, unit: str,
                                value_cols=("value",)) -> DataFrame:
    """Attach each observation to the bars of the next period, keyed by period start.

    A left join of bars with observations on ``trunc(date, unit)`` =
    first day of the period after the observation's; unlike the ISO-week and
    calendar-year keys, week 53 and weeks spanning New Year match correctly.
    """
    keyed = obs.select(next_period_start("obs_date", unit).alias("_start"), *value_cols)
    return (
        bars.withColumn("_start", period_start("date", unit))
        .join(keyed, "_start", "left")
        .drop("_start")
    )


def latest_per_period(obs: DataFrame, unit: str) -> DataFrame:
    """One observation per next-period key: the latest published, then latest dated."""
    keyed = observation_keys(obs, unit)
    return keyed.groupBy("period", "year").agg(
        F.max_by("value", F.struct("published_at", "obs_date")).alias("value"))


def attach_series(panel: DataFrame, obs: DataFrame, series_units: dict) -> DataFrame:
    """Adds one column per market-wide series: its observation of the previous period.

    Each panel row gets the value observed in the period before its own
    (next-period keys); a revised period keeps its latest publication, so
    panel rows are never repeated. Series tables are market-wide and fixed in
    size (one row per period), so they are broadcast.
    """
    out = panel
    for name, unit in series_units.items():
        one = latest_per_period(
            obs.where((F.col("series") == name) & F.col("ticker").isNull()), unit)
        keyed = out.withColumns({"_period": period_of("date", unit).cast("int"),
                                 "_year": F.year("date").cast("int")})
        one = F.broadcast(one.select(F.col("period").alias("_period"), F.col("year").alias("_year"),
                                     F.col("value").alias(name)))
        out = keyed.join(one, ["_period", "_year"], "left").drop("_period", "_year")
    return out


def gaps(aligned: DataFrame) -> DataFrame:
    """Longest runs of rows without own data per ticker: ``gap_start, gap_end, days, open_ended``.

    ``aligned`` has ``ticker, date, own``. Filled rows between the same two own
    rows share the number of own rows before them, which names their run. A run
    is open-ended if it reaches the ticker's last date.
    """
    ticker = Window.partitionBy("ticker")
    before = F.sum(F.col("own").cast("int")).over(ticker.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    runs = aligned.select("ticker", "date", "own", before.alias("before"), F.max("date").over(ticker).alias("last_date"))
    return runs.where(~F.col("own")).groupBy("ticker", "before", "last_date").agg(
        F.min("date").alias("gap_start"), F.max("date").alias("gap_end"), F.count(F.lit(1)).alias("days"),
    ).select("ticker", "gap_start", "gap_end", "days", (F.col("gap_end") == F.col("last_date")).alias("open_ended"))
