"""The aligned, dividend-adjusted, forward-filled daily panel, and the long history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import date_serial
from tidemark.operators.align import (
    calendar_grid,
    consolidate_daily,
    forward_fill,
    union_calendar,
)
from tidemark.operators.prices import (
    actions_by_day,
    adjust_for_splits,
    clean_bars,
    merge_daily,
    restrict_to,
    with_dividend_factor,
    with_trading_date,
)
from tidemark.operators.universe import distinct_tickers
from tidemark.schemas import HISTORY_COLUMNS, PANEL_COLUMNS

DEFAULT_START = "1980-01-01"
VALUE_COLUMNS = ["dividends", "splits", "open", "high", "low", "close", "adj_close", "volume"]


def since(bars: DataFrame, start: str | None) -> DataFrame:
    """Raw bars that can have a trading date on or after ``start``.

    The instant filter (two days of slack cover every zone and session offset) reaches
    the Parquet scan; the exact date filter runs after cleaning.
    """
    if start is None:
        return bars
    bound = F.lit(start).cast("timestamp") - F.expr("INTERVAL 2 DAYS")
    return bars.where(F.col("ts") >= bound)


@dataclass(frozen=True)
class PanelInputs:
    """Clean bars, daily actions and own-date keys of the distinct watchlist tickers."""

    tickers: DataFrame
    clean: DataFrame
    actions: DataFrame
    own_keys: DataFrame


def panel_inputs(watchlist: DataFrame, bars: DataFrame, actions: DataFrame,
                 start: str | None = DEFAULT_START) -> PanelInputs:
    """Inputs of the panel and history jobs, restricted to watchlist tickers.

    ``clean`` holds the clean bars, hash-partitioned by ticker: the feed's
    one shuffle of bar-sized data. ``actions`` holds the daily actions,
    partitioned the same way. ``own_keys`` are the ``(ticker, date)`` of bars
    from ``start`` and of actions of any age; cleaning never drops a key, so
    they come from a scan of three feed columns, and the first dates and the
    calendar built from them aggregate map-side into tiny shuffles instead of
    repeating the clean-up.
    """
    tickers = distinct_tickers(watchlist).select("ticker")
    raw = restrict_to(since(bars, start), tickers)
    clean = clean_bars(raw)
    bar_keys = with_trading_date(raw.select("ticker", "ts", "tz")).select("ticker", "date")
    if start is not None:
        on_or_after = F.col("date") >= F.lit(start).cast("date")
        clean = clean.where(on_or_after)
        bar_keys = bar_keys.where(on_or_after)
    clean = clean.select("ticker", "date", "open", "high", "low", "close", "volume")
    raw_actions = restrict_to(actions, tickers)
    action_keys = with_trading_date(raw_actions.select("ticker", "ts", "tz")).select("ticker", "date")
    own_keys = bar_keys.unionByName(action_keys)
    return PanelInputs(tickers, clean, actions_by_day(raw_actions), own_keys)


def calendar_rows(watchlist: DataFrame, bars: DataFrame, actions: DataFrame,
                  start: str | None = DEFAULT_START, calendar: DataFrame | None = None) -> DataFrame:
    """Own rows of every ticker on the union calendar, with ``own`` flags, before any adjustment.

    ``calendar`` replaces the tickers' own dates, for a build of some tickers only.

    Plan: the calendar grid, the clean bars and the daily actions are all
    partitioned by ticker; they are merged per ``(ticker, date)`` with a
    union and an aggregate inside that partitioning (:func:`merge_daily`).
    """
    inputs = panel_inputs(watchlist, bars, actions, start)
    calendar = union_calendar(inputs.own_keys) if calendar is None else calendar
    grid = calendar_grid(inputs.own_keys, calendar)
    rows = merge_daily(inputs.clean, inputs.actions, keep="all", grid=grid)
    own = F.col("has_bar") | F.col("has_action")
    return rows.withColumn("own", own).withColumns({
        "dividends": F.when(F.col("own"), F.coalesce("dividends", F.lit(0.0))),
        "splits": F.when(F.col("own"), F.coalesce("splits", F.lit(0.0))),
    })


def aligned_panel(watchlist: DataFrame, bars: DataFrame, actions: DataFrame,
                  start: str | None = DEFAULT_START, calendar: DataFrame | None = None) -> DataFrame:
    """The calendar rows with dividend-adjusted closes, before filling.

    The backward dividend factor runs over the merged rows, where rows
    without a close have a multiplier of 1 and change nothing.
    """
    rows = with_dividend_factor(calendar_rows(watchlist, bars, actions, start, calendar))
    return rows.select("ticker", "date", "own", *VALUE_COLUMNS)


def fill_panel(aligned: DataFrame, *extra: str) -> DataFrame:
    """Adds ``date_num``, drops dates on or before 1899-12-30, then fills forward.

    Columns named in ``extra`` pass through unfilled, after the panel's own.
    """
    df = aligned.withColumn("date_num", date_serial("date")).where(F.col("date_num") > 0)
    return forward_fill(df, VALUE_COLUMNS).select(*PANEL_COLUMNS, *extra)


def build_panel(watchlist: DataFrame, bars: DataFrame, actions: DataFrame,
                start: str | None = DEFAULT_START, calendar: DataFrame | None = None) -> DataFrame:
    """Dividend-adjusted prices of every watchlist ticker on the union calendar.

    Own rows are the ticker's clean bars from ``start`` (dividend-adjusted)
    plus action-only dates of any age. The calendar is the union of all
    tickers' own dates; each ticker gets every calendar date from its first
    own date, and NULLs are filled from its previous row without limit.
    Prices are adjusted before filling, so filled rows never repeat a
    dividend into the factor. After the feed's one shuffle by ticker, the
    merge, the factor (dates descending) and the filling (dates ascending)
    add no shuffle of bar-sized data.
    """
    return fill_panel(aligned_panel(watchlist, bars, actions, start, calendar))


def split_adjusted_panel(watchlist: DataFrame, bars: DataFrame, actions: DataFrame,
                         start: str | None = DEFAULT_START) -> DataFrame:
    """The panel with prices adjusted for splits as well as dividends, and ``split_factor``.

    Own prices are adjusted before filling, so that a gap carries a price on the basis of its
    own day. A split may fall on a day without a bar. Dividends, splits and volume stay as they are.
    """
    rows = adjust_for_splits(aligned_panel(watchlist, bars, actions, start))
    return fill_panel(rows, "split_factor")


def build_history(watchlist: DataFrame, bars: DataFrame, actions: DataFrame,
                  window: int = 250) -> DataFrame:
    """Long daily history: adjusted closes and the realised forward maximum.

    All history, no start date; nothing is aligned or filled. Bars and
    actions are merged per key inside their ticker partitioning; the factor
    runs over all rows (action-only rows have multiplier 1), and ``real``
    over the bar rows alone, in a window partitioned by ticker and bar flag
    that reuses the same partitioning.
    """
    inputs = panel_inputs(watchlist, bars, actions, start=None)
    rows = consolidate_daily(inputs.clean, inputs.actions)
    rows = with_dividend_factor(rows)
    w = Window.partitionBy("ticker", "has_bar").orderBy("date").rowsBetween(0, window - 1)
    real = F.when(
        F.col("has_bar") & (F.count("adj_close").over(w) == window), F.max("adj_close").over(w),
    )
    return rows.withColumn("real", real).select(*HISTORY_COLUMNS)
