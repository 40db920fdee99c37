"""Small hand-checked examples of every boundary: frames, year ends, folds, loads."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import actions_df, bars_df, day, watchlist_df
from tidemark.functions import date_serial, next_period_keys
from tidemark.operators import modelling, prices, windows
from tidemark.operators.features import normalize_label
from tidemark.plans.panel import build_panel


def _series(spark, closes, volumes=None):
    volumes = volumes or [1000] * len(closes)
    rows = [("A", (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), float(c), v)
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return prices.clean_bars(bars_df(spark, rows)).select("ticker", "date", "close", "volume")


def _col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def _approx(values, expected):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, abs=1e-6)


def test_dividend_factor_example(spark):
    bars = bars_df(spark, [("A", f"2024-01-0{i + 1}", c) for i, c in enumerate([100, 100, 50, 50, 40])])
    acts = actions_df(spark, [("A", "2024-01-02", 2, 0), ("A", "2024-01-04", 5, 0),
                              ("A", "2024-01-09", 1, 0)])  # a dividend with no bar is ignored
    df = prices.adjusted_bars(prices.clean_bars(bars), prices.actions_by_day(acts))
    _approx(_col(df, "factor"), [0.882, 0.882, 0.9, 0.9, 1.0])
    _approx(_col(df, "adj_close"), [88.2, 88.2, 45.0, 45.0, 40.0])


def test_dividend_on_zero_or_null_close_and_equal_to_close(spark):
    bars = bars_df(spark, [("A", "2024-01-01", 10.0), ("A", "2024-01-02", 0.0),
                           ("A", "2024-01-03", None), ("A", "2024-01-04", 8.0),
                           ("A", "2024-01-05", 4.0)])
    acts = actions_df(spark, [("A", "2024-01-02", 1, 0), ("A", "2024-01-03", 1, 0),
                              ("A", "2024-01-04", 8, 0)])
    df = prices.adjusted_bars(prices.clean_bars(bars), prices.actions_by_day(acts))
    _approx(_col(df, "factor"), [0.0, 0.0, 0.0, 0.0, 1.0])
    assert _col(df, "adj_close")[2] is None


def test_window_features_and_labels(spark):
    base = _series(spark, [10, 12, 11, 15, 9, 10], [100, 200, 300, 400, 500, 600])
    base = base.withColumn("adj_close", F.col("close"))
    vr = windows.volume_ratio(base, short=2, long=4)
    _approx(_col(vr, "vrat"), [0.6, 0.714286, 0.777778, None, None, None])
    real = windows.realized_forward_max(base, 3)
    _approx(_col(real, "real"), [12, 15, 15, 15, None, None])
    mx = windows.label_max_return(base, 3)
    _approx(_col(mx, "label"), [0.2, 0.25, 0.363636, 0.0, None, None])
    pt = windows.label_point_return(base, 3)
    _approx(_col(pt, "label"), [0.5, -0.25, -0.090909, None, None, None])
    _approx(_col(normalize_label(mx), "scaled"), [0.55, 0.6875, 1.0, 0.0, None, None])
    ret = windows.trailing_returns(base, 10)
    _approx(_col(ret, "adj10"), [None, 0.2, -0.083333, 0.363636, -0.4, 0.111111])


def test_calendar_alignment_and_filling(spark):
    wl = watchlist_df(spark, [("A", "stock"), ("B", "stock")])
    bars = bars_df(spark, [("A", "2024-01-02", 10.0), ("A", "2024-01-03", 11.0),
                           ("A", "2024-01-05", 12.0), ("B", "2024-01-03", 20.0),
                           ("B", "2024-01-04", 21.0)])
    acts = actions_df(spark, [("A", "2024-01-03", 0.5, 0)])
    got = {(r["ticker"], r["date"].isoformat()): (r["close"], r["dividends"])
           for r in build_panel(wl, bars, acts).collect()}
    assert got == {
        ("A", "2024-01-02"): (10.0, 0.0), ("A", "2024-01-03"): (11.0, 0.5),
        ("A", "2024-01-04"): (11.0, 0.5), ("A", "2024-01-05"): (12.0, 0.0),
        ("B", "2024-01-03"): (20.0, 0.0), ("B", "2024-01-04"): (21.0, 0.0),
        ("B", "2024-01-05"): (21.0, 0.0),
    }


@pytest.mark.parametrize("date,unit,period,year", [
    ("2023-06-16", "week", 25, 2023), ("2023-12-29", "week", 1, 2024),
    ("2020-12-31", "week", 2, 2020), ("2022-01-01", "week", 1, 2023),
    ("2024-12-30", "week", 2, 2024), ("2023-12-15", "month", 1, 2024),
    ("2023-11-15", "quarter", 1, 2024),
])
def test_next_period_keys(spark, date, unit, period, year):
    nxt, yr = next_period_keys(F.lit(date).cast("date"), unit)
    row = spark.range(1).select(nxt.alias("p"), yr.alias("y")).first()
    assert (row["p"], row["y"]) == (period, year)


def test_date_serial(spark):
    dates = ["1899-12-30", "1900-03-01", "1970-01-01", "2024-01-02"]
    df = spark.createDataFrame([(day(d),) for d in dates], "date date")
    assert [r[0] for r in df.select(date_serial("date")).collect()] == [0, 61, 25569, 45293]


@pytest.mark.parametrize("n,ranges", [
    (1499, []), (1500, []), (1501, [(1, 751), (751, 1501)]),
    (2249, [(749, 1499), (1499, 2249)]), (2250, []),
    (3000, [(750, 1500), (1500, 2250), (2250, 3000)]),
])
def test_fold_bounds(spark, n, ranges):
    counts = spark.createDataFrame([("A", n)], "ticker string, n long")
    got = sorted((r["test_start"], r["test_end"]) for r in modelling.fold_bounds(counts).collect())
    assert got == ranges


def test_one_boosting_round():
    from tidemark.operators.boosting import boost
    X = np.array([[1.0], [2.0], [3.0], [4.0]])
    y = np.array([0.0, 0.0, 1.0, 1.0])
    params = dict(n_estimators=1, max_depth=1, learning_rate=0.1, min_child_weight=1,
                  subsample=1.0, colsample_bytree=1.0, gamma=0.0, reg_alpha=0.0)
    np.testing.assert_allclose(boost(X, y, params, [X], [1])[1][0],
                               [0.466667, 0.466667, 0.533333, 0.533333], atol=1e-6)
    np.testing.assert_allclose(boost(X, y, {**params, "gamma": 5.0}, [X], [1])[1][0], [0.5] * 4)


def test_fold_gap_trims_training_rows(spark):
    counts = spark.createDataFrame([("A", 3000)], "ticker string, n long")
    got = sorted((r["test_start"], r["train_end"]) for r in modelling.fold_bounds(counts, gap=249).collect())
    assert got == [(750, 501), (1500, 1251), (2250, 2001)]


def test_week_start_keys_fix_new_year_weeks(spark):
    from tidemark.operators.align import consolidate_by_period_start
    bars = spark.createDataFrame([("A", day("2021-01-04"), 1.0), ("A", day("2020-12-31"), 2.0)],
                                 "ticker string, date date, close double")
    obs = spark.createDataFrame([(day("2020-12-31"), 7.0)], "obs_date date, value double")
    got = {r["date"].isoformat(): r["value"] for r in consolidate_by_period_start(bars, obs, "week").collect()}
    assert got == {"2021-01-04": 7.0, "2020-12-31": None}


def test_canonical_names_and_stacking(spark):
    from tidemark.operators.reshape import canonical_names, stack_tables, tag_ticker
    vendor = spark.createDataFrame([(day("2024-01-02"), 1.0, 0.0, 1.0, 5)],
                                   "Date date, Close double, `Stock Splits` double, `Adj Close` double, Volume long")
    df = canonical_names(vendor)
    assert df.columns == ["date", "close", "splits", "adj_close", "volume"]
    both = stack_tables([tag_ticker(df, "A"), tag_ticker(df.drop("volume"), "B"), tag_ticker(df, "A")])
    assert both.count() == 3 and both.where("volume IS NULL").count() == 1
