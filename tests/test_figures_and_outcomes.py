"""Hand-checked rows: figures known on a day, forecasts against what followed, split-adjusted prices."""

import datetime as dt

import pytest

from tests.helpers import actions_df, bars_df, day, watchlist_df
from tidemark import schemas
from tidemark.operators import fundamentals, prices
from tidemark.plans.panel import split_adjusted_panel


def observations(spark, rows):
    """rows: (series, ticker, obs_date, value, published_at)."""
    return spark.createDataFrame(
        [(s, t, "quarter", day(d), v, dt.datetime.fromisoformat(p)) for s, t, d, v, p in rows], schemas.SERIES_OBS)


def test_figures_count_from_the_day_after_publication(spark):
    bars = bars_df(spark, [("A", f"2024-05-0{d}", 10) for d in range(1, 8)] + [("B", "2024-05-06", 5), ("a", "2024-05-06", 5)])
    obs = [
        ("eps", "A", "2024-03-31", 1.0, "2024-05-02 23:59:59"),
        ("eps", "A", "2024-03-31", 1.0, "2024-05-02 23:59:59"),
        ("eps", "A", "2023-12-31", 9.0, "2024-05-04 08:00:00"),  # a late restatement of an older period
        ("eps", "A", "2024-03-31", 1.5, "2024-05-05 00:00:00"),  # a revision
        ("eps", "A", "2024-06-30", None, "2024-05-05 00:00:00"),
        ("eps", "A", "2024-06-30", float("nan"), "2024-05-05 00:00:00"),
        ("sales", "A", "2024-03-31", 7.0, "2024-05-06 00:00:00"),
        ("sales", None, "2024-03-31", 8.0, "2024-05-01 00:00:00"),
        ("other", "A", "2024-03-31", 8.0, "2024-05-01 00:00:00"),
    ]
    clean = prices.clean_bars(bars).select("ticker", "date", "close")
    found = fundamentals.latest_known(clean, observations(spark, obs), ["eps", "sales"]).orderBy("ticker", "date").collect()
    assert [(r.ticker, r.date.day, r.eps, r.sales) for r in found] == [
        ("A", 1, None, None), ("A", 2, None, None), ("A", 3, 1.0, None), ("A", 4, 1.0, None), ("A", 5, 1.0, None),
        ("A", 6, 1.5, None), ("A", 7, 1.5, 7.0), ("B", 6, None, None), ("a", 6, None, None),
    ]
    later = observations(spark, [*obs, ("eps", "A", "2024-06-30", 99.0, "2024-05-06 10:00:00")])
    changed = fundamentals.latest_known(clean, later, ["eps", "sales"]).where("eps = 99").collect()
    assert [r.date.day for r in changed] == [7]


def test_split_does_not_look_like_a_crash(spark):
    """Closes 100, 102, 51, none, 52 with a split of 2 on the third day; B trades on all five."""
    bars = bars_df(spark, [("A", "2024-01-01", 100), ("A", "2024-01-02", 102), ("A", "2024-01-03", 51), ("A", "2024-01-05", 52)]
                   + [("B", f"2024-01-0{i}", 7) for i in range(1, 6)])
    actions = actions_df(spark, [("A", "2024-01-03", 0, 2)])
    found = split_adjusted_panel(watchlist_df(spark, [("A", "stock"), ("B", "stock")]), bars, actions).orderBy("ticker", "date").collect()
    assert [(r.split_factor, r.close, r.adj_close) for r in found if r.ticker == "A"] == [(0.5, 50, 50), (0.5, 51, 51), (1, 51, 51), (1, 51, 51), (1, 52, 52)]
    assert {(r.split_factor, r.close) for r in found if r.ticker == "B"} == {(1, 7)}
