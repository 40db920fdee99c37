"""The growing panel against a full build, over made-up deliveries."""

import datetime as dt

import pytest

from tests.conftest import assert_frames_match
from tests.helpers import actions_df, bars_df, watchlist_df
from tidemark.plans import panel_updates
from tidemark.plans.panel import build_panel

LATE = dt.datetime(2026, 7, 1)
OLD = [(t, f"2024-01-{d:02d}", 10.0 + d) for t in ("A", "B", "C") for d in (2, 3, 5, 8, 9)]

#: Name of a delivery, its bars, its actions, and the rows that it should write by ticker.
DELIVERIES = [
    ("first", OLD, [("A", "2024-01-05", 0.5, 0.0)], {"A": 5, "B": 5, "C": 5}),
    ("next day", [("A", "2024-01-10", 12.0), ("B", "2024-01-10", None)], [], {"A": 1, "B": 1, "C": 1}),
    ("correction", [("A", "2024-01-03", 99.0, 7, LATE)], [], {"A": 6}),
    ("two days, a dividend and a first bar", [("B", "2024-01-11", 13.0), ("C", "2024-01-12", 14.0), ("D", "2024-01-12", 5.0)], [("B", "2024-01-11", 1.0, 0.0)], {"A": 2, "B": 8, "C": 2, "D": 1}),
    ("delivered again", [("C", "2024-01-12", 14.0)], [], {"C": 8}),
    ("not on the watchlist", [("X", "2024-01-15", 1.0)], [], {}),
    ("a day inside the calendar", [("A", "2024-01-04", 11.0)], [], {"A": 9, "B": 9, "C": 9, "D": 1}),
]


def _written(spark, root):
    latest = panel_updates._state(spark, root).rows[-1]
    return {r["ticker"]: r["count"] for r in spark.read.parquet(latest).groupBy("ticker").count().collect()}


def test_each_delivery_writes_only_what_it_changes(spark, tmp_path):
    root = str(tmp_path / "panel")
    watchlist = watchlist_df(spark, [(t, "stock") for t in "ABCD"])
    bars, actions = [], []
    for name, new_bars, new_actions, rows in DELIVERIES:
        bars, actions = bars + new_bars, actions + new_actions
        known = bars_df(spark, bars), actions_df(spark, actions)
        panel_updates.update_panel(root, watchlist, *known, bars_df(spark, new_bars), actions_df(spark, new_actions))
        assert _written(spark, root) == rows, name
        assert_frames_match(panel_updates.read_panel(spark, root).toPandas(), build_panel(watchlist, *known).toPandas(), ["ticker", "date"])


def test_failed_update_leaves_the_panel(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "panel")
    watchlist, actions = watchlist_df(spark, [("A", "stock")]), actions_df(spark, [])
    first = bars_df(spark, [("A", "2024-01-02", 10.0)])
    panel_updates.update_panel(root, watchlist, first, actions, first)

    def stopped(*args, **kwargs):
        raise OSError("stopped")

    more = bars_df(spark, [("A", "2024-01-03", 11.0)])
    monkeypatch.setattr(panel_updates, "publish", stopped)
    with pytest.raises(OSError, match="stopped"):
        panel_updates.update_panel(root, watchlist, first.union(more), actions, more)
    assert panel_updates.read_panel(spark, root).count() == 1
