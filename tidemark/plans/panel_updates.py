"""The panel as a table that grows with each delivery instead of being rebuilt.

A delivery changes a ticker's panel in one of two ways. Bars of days after the latest panel
date add a row for each new day, to tickers without a bar too, as those carry their last row forward.
A late or corrected bar, a dividend or a first bar restates the ticker: its rows are written anew.

An update writes one folder with the added and restated rows, and a small table that says
in which update each ticker was last written whole; readers leave out a ticker's rows from before.
The next version of a manifest then names the folders, so an update takes effect in one step, and one
that fails leaves the panel as it was.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import date_serial
from tidemark.operators.align import forward_fill
from tidemark.operators.prices import clean_bars, restrict_to, with_trading_date
from tidemark.operators.universe import distinct_tickers
from tidemark.plans.panel import DEFAULT_START, VALUE_COLUMNS, build_panel, since
from tidemark.schemas import PANEL_COLUMNS
from tidemark.session import current_version, publish

#: After so many updates the whole panel is written anew, so that readers open few folders.
MOST_FOLDERS = 100


@dataclass(frozen=True)
class _State:
    """``number`` of the latest update, the folders with its rows, and the folder with its tickers."""

    number: int
    rows: list[str]
    tickers: str


def _state(spark: SparkSession, root: str) -> _State | None:
    version = current_version(spark, f"{root}/manifest")
    if version is None:
        return None
    found = spark.read.schema("number int, kind string, folder string").parquet(version).collect()  # a row per folder
    return _State(found[0]["number"], [x["folder"] for x in found if x["kind"] == "rows"], next(x["folder"] for x in found if x["kind"] == "tickers"))


def _rows(spark: SparkSession, state: _State) -> DataFrame:
    whole = spark.read.parquet(state.tickers)
    rows = spark.read.parquet(*state.rows).join(whole, "ticker")
    return rows.where(F.col("written") >= F.col("whole")).select(*PANEL_COLUMNS)


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel after the latest complete update."""
    state = _state(spark, root)
    if state is None:
        raise ValueError(f"no panel at {root}")
    return _rows(spark, state)


def _keys(feed: DataFrame) -> DataFrame:
    return with_trading_date(feed.select("ticker", "ts", "tz")).select("ticker", "date").distinct()


def _added(panel: DataFrame, bars: DataFrame, tickers: DataFrame, latest, days: list) -> DataFrame:
    """Rows of the new ``days`` for tickers without a dividend or split on them: own bars, else the last row again."""
    last = restrict_to(panel.where(F.col("date") == F.lit(latest)), tickers).select("ticker", "date", *VALUE_COLUMNS)
    grid = last.select("ticker", F.explode(F.array(*[F.lit(day) for day in days])).alias("date"))
    own = clean_bars(restrict_to(since(bars, str(latest)), tickers)).where(F.col("date") > F.lit(latest))
    own = own.withColumns({"dividends": F.lit(0.0), "splits": F.lit(0.0), "adj_close": F.col("close")})
    rows = last.unionByName(grid.join(own.select("ticker", "date", *VALUE_COLUMNS), ["ticker", "date"], "left"))
    filled = forward_fill(rows, VALUE_COLUMNS).where(F.col("date") > F.lit(latest))
    return filled.withColumn("date_num", date_serial("date")).select(*PANEL_COLUMNS)


def update_panel(root: str, watchlist: DataFrame, bars: DataFrame, actions: DataFrame,
                 new_bars: DataFrame, new_actions: DataFrame | None = None) -> None:
    """Brings the panel at ``root`` up to date with a delivery.

    ``bars`` and ``actions`` hold everything known, the delivery included; ``new_bars`` and
    ``new_actions`` are the delivered rows. The panel then equals :func:`build_panel` of all. It is built
    whole the first time, when the watchlist's tickers change, and when a day appears in the
    middle of the calendar, which every ticker then lacks. A delivery that was applied before changes nothing.
    """
    spark, root = bars.sparkSession, root.rstrip("/")
    state = _state(spark, root)
    number = state.number + 1 if state else 1
    names = distinct_tickers(watchlist).select("ticker")
    keys = _keys(restrict_to(new_bars, names)).where(F.col("date") >= F.lit(DEFAULT_START).cast("date"))
    if new_actions is not None:
        keys = keys.unionByName(_keys(restrict_to(new_actions, names)))

    panel = _rows(spark, state) if state else None
    # The calendar and the new days: one row per trading day.
    calendar = {x["date"] for x in panel.select("date").distinct().collect()} if state else set()
    days = {x["date"] for x in keys.select("date").distinct().collect()} - calendar
    latest = max(calendar, default=None)
    before = spark.read.parquet(state.tickers) if state else None
    whole = (
        latest is None or len(state.rows) >= MOST_FOLDERS or any(day < latest for day in days)
        or not names.join(before, "ticker", "left_anti").isEmpty() or not before.join(names, "ticker", "left_anti").isEmpty()
    )

    written = F.lit(number).alias("whole")
    if whole:
        tickers = names.select("ticker", written)
    else:
        late = keys.where(F.col("date") <= F.lit(latest)).select("ticker")
        first = keys.select("ticker").join(panel.where(F.col("date") == F.lit(latest)), "ticker", "left_anti")
        acted = _keys(restrict_to(since(actions, str(latest)), names)).where(F.col("date") > F.lit(latest)).select("ticker")
        restated = late.union(first).union(acted).distinct()
        tickers = before.join(restated, "ticker", "left_anti").unionByName(restated.select("ticker", written))
    tickers_at = f"{root}/tickers/{uuid.uuid4().hex}"
    tickers.write.parquet(tickers_at)
    tickers = spark.read.parquet(tickers_at)

    if whole:
        rows = build_panel(watchlist, bars, actions)
    else:
        every_day = spark.createDataFrame([(day,) for day in sorted(calendar | days)], "date date")
        rows = build_panel(restrict_to(watchlist, tickers.where(F.col("whole") == number)), bars, actions, calendar=every_day)
        if days:
            rows = rows.unionByName(_added(panel, bars, tickers.where(F.col("whole") < number), latest, sorted(days)))
    rows_at = f"{root}/rows/{uuid.uuid4().hex}"
    rows.withColumn("written", F.lit(number)).write.parquet(rows_at, compression="zstd")

    folders = [*([] if whole else state.rows), rows_at]
    entries = [(number, "tickers", tickers_at), *((number, "rows", x) for x in folders)]
    publish(spark.createDataFrame(entries, "number int, kind string, folder string").coalesce(1), f"{root}/manifest")
