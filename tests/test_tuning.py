"""What tuning sends to the fits, and what a forecast run keeps on disk."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import boosting, modelling, windows
from tidemark.operators.features import FEATURES
from tidemark.plans import forecast

GRID = {"n_estimators": [2, 4], "max_depth": [1], "learning_rate": [0.1], "min_child_weight": [1],
        "subsample": [0.5], "colsample_bytree": [1], "gamma": [0, 5], "reg_alpha": [0]}


@pytest.fixture(scope="module")
def training(spark):
    """60 training rows of each of two tickers."""
    days = spark.range(60).select(F.date_add(F.lit("2020-01-01"), F.col("id").cast("int")).alias("date"), F.rand(1).alias("scaled"))
    rows = days.crossJoin(spark.createDataFrame([("A",), ("B",)], "ticker string"))
    return rows.select("ticker", "date", F.lit("train").alias("role"), "scaled", *[F.rand(i).alias(x) for i, x in enumerate(FEATURES)]).localCheckpoint()


def test_tuning_sends_each_row_once(training, monkeypatch):
    sent = []
    spread = modelling._spread
    monkeypatch.setattr(modelling, "_spread", lambda rows, *keys: sent.append(rows) or spread(rows, *keys))
    errors = modelling.cross_validate(training, training.select("ticker").distinct(), GRID, test_size=10)
    assert sum(x.count() for x in sent if "scaled" in x.columns) == 120
    assert errors.groupBy("ticker").count().orderBy("ticker").collect() == [("A", 12), ("B", 12)]


def test_fits_of_a_ticker_sort_its_rows_once(training, monkeypatch):
    pdf = training.where("ticker = 'A'").toPandas()
    alone = modelling._fit_kernel(modelling.parameter_grid({**GRID, "gamma": [5]}), FEATURES, "scaled")(pdf)
    sorts = []
    argsort = np.argsort
    monkeypatch.setattr(boosting.np, "argsort", lambda *a, **k: sorts.append(k.get("axis")) or argsort(*a, **k))
    both = modelling._fit_kernel(modelling.parameter_grid(GRID), FEATURES, "scaled")(pdf)
    assert sorts.count(0) == 1
    assert both.groupby("n_trees").nodes.count().to_dict() == {2: 2, 4: 2}
    assert alone.nodes.tolist() == [x for x, c in zip(both.nodes, modelling.parameter_grid(GRID)) if c["gamma"] == 5]


def _feed(spark):
    start = datetime.datetime(2022, 12, 1, 5)
    bars = [("A", start + datetime.timedelta(i), "America/New_York", "X", *[10.0 + i % 7] * 5, 100 + i, start) for i in range(60)]
    columns = "ticker string, ts timestamp, tz string, venue string, open double, high double, low double, close double, adj_close double, volume long, fetched_at timestamp"
    watchlist = spark.createDataFrame([("A", "stock", "a", None)], "ticker string, type string, name string, added_on date")
    return watchlist, spark.createDataFrame(bars, columns), spark.createDataFrame([], "ticker string, ts timestamp, tz string, dividends double, splits double")


@pytest.mark.parametrize("window", [1, 2, 5, 7, 30, 40])
def test_forward_max_from_short_frames(spark, window):
    values = [float(x) for x in np.random.default_rng(window).permutation(30)]
    values[3] = None
    frames = [values[i:i + window] for i in range(30)]
    expected = [max(x) if len(x) == window and None not in x else None for x in frames]
    table = spark.createDataFrame([("A", i, x) for i, x in enumerate(values)], "ticker string, date int, adj_close double")
    found = windows.realized_forward_max(table, window)
    assert [x.real for x in found.orderBy("date").collect()] == expected
    # No frame is longer than the root of the window.
    assert window < 4 or f"currentrow$(), {window - 1}" not in found._jdf.queryExecution().analyzed().toString()


def test_fits_keep_their_many_tasks(spark, training, monkeypatch):
    """Also with as many shuffle partitions as tasks, where the rows' own split could pass for a join's."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        eligible = training.groupBy("ticker").count()
        errors = modelling.cross_validate(training, eligible, GRID, test_size=10)
        assert errors.rdd.getNumPartitions() == tasks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_training_rows_are_made_in_many_tasks(spark, monkeypatch):
    """Windows over few bytes are not merged into a few long tasks."""
    written = []
    monkeypatch.setattr(forecast, "staged", lambda df, label: written.append((label, df)) or df)
    forecast.Forecast(*_feed(spark)).training
    tasks = {label: df.rdd.getNumPartitions() for label, df in written}
    assert tasks["training"] >= 4 * spark.sparkContext.defaultParallelism


def test_refits_keep_their_many_tasks(spark, training):
    """Also where Spark would not send the winners to every task by itself."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": tasks, "spark.sql.autoBroadcastJoinThreshold": -1}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        best = training.groupBy("ticker").agg(F.lit(1).alias("candidate_id"), F.lit(True).alias("is_best"))
        assert modelling.refit_and_score(training, best, GRID).rdd.getNumPartitions() == tasks
        assert modelling.fit_boosted_trees(training, best, GRID).rdd.getNumPartitions() == tasks
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
