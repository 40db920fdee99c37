"""Properties of the boosting kernel."""

import datetime as dt

import numpy as np

from tidemark.operators.boosting import boost, column_sample, row_sample
from tidemark.operators.features import FEATURES
from tidemark.operators.modelling import DEFAULT_GRID, fit_boosted_trees, parameter_grid

PARAMS = dict(n_estimators=100, max_depth=1, learning_rate=0.1, min_child_weight=1,
              subsample=0.5, colsample_bytree=1.0, gamma=0.0, reg_alpha=0.0)


def _planted(n=3000, seed=7):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 8))
    y = 0.6 * (X[:, 2] > 0.3) + 0.2 * X[:, 5] + 0.05 * rng.normal(size=n)
    return X, y


def test_deterministic():
    X, y = _planted()
    a = boost(X, y, PARAMS, [X[:200]], [100])[100][0]
    b = boost(X, y, PARAMS, [X[:200]], [100])[100][0]
    np.testing.assert_array_equal(a, b)


def test_longer_fit_starts_with_the_shorter_one():
    X, y = _planted()
    long = boost(X, y, PARAMS, [X[:300]], [25, 100])
    short = boost(X, y, {**PARAMS, "n_estimators": 25}, [X[:300]], [25])
    np.testing.assert_allclose(long[25][0], short[25][0])


def test_beats_the_mean_on_planted_signal():
    X, y = _planted()
    train, test = slice(0, 2500), slice(2500, None)
    pred = boost(X[train], y[train], PARAMS, [X[test]], [100])[100][0]
    mae = np.mean(np.abs(pred - y[test]))
    base = np.mean(np.abs(y[train].mean() - y[test]))
    assert mae < 0.6 * base


def test_deeper_trees_and_penalties_run():
    X, y = _planted(500)
    p = {**PARAMS, "max_depth": 3, "reg_alpha": 0.5, "colsample_bytree": 0.5, "min_child_weight": 5}
    out = boost(X, y, p, [X], [10])[10][0]
    assert np.isfinite(out).all()


def test_sampling_is_by_position_and_round():
    m = row_sample(1000, 3, 0.5)
    assert 400 < m.sum() < 600
    np.testing.assert_array_equal(m, row_sample(1000, 3, 0.5))
    assert not np.array_equal(m, row_sample(1000, 4, 0.5))
    assert list(column_sample(8, 0, 1.0)) == list(range(8))
    assert len(column_sample(8, 0, 0.5)) == 4


def test_default_grid_order():
    cands = parameter_grid()
    assert [(c["gamma"], c["n_estimators"]) for c in cands] == [
        (0, 25), (0, 50), (0, 100), (5, 25), (5, 50), (5, 100)]
    assert [c["candidate_id"] for c in cands] == list(range(6))


def test_grid_as_dataframe(spark):
    from tidemark.operators.modelling import grid_frame
    rows = grid_frame(spark).orderBy("candidate_id").collect()
    assert [r["candidate_id"] for r in rows] == list(range(6))
    assert [(r["gamma"], r["n_estimators"]) for r in rows][:2] == [(0.0, 25.0), (0.0, 50.0)]


def test_no_least_child_weight():
    """A child still needs a row, so 0 means the same as 1."""
    X, y = _planted(200)
    none, one = (boost(X, y, {**PARAMS, "min_child_weight": w}, [X], [10])[10][0] for w in (0, 1))
    np.testing.assert_array_equal(none, one)


def _applied(model, row):
    """Start value and leaf values of a stored model for one row of features."""
    nodes = {(n["tree"], n["node"]): n for n in model["nodes"]}
    total = model["base_score"]
    for tree in range(model["n_trees"]):
        node = nodes[tree, 0]
        while node["feature"] >= 0:
            node = nodes[tree, node["left"] if row[node["feature"]] < node["threshold"] else node["right"]]
        total += node["value"]
    return total


def test_stored_trees_give_the_predictions_of_the_fit(spark):
    """Two made-up tickers, the second with an extra row that is not trained on."""
    rows, expected = [], {}
    grid = {**DEFAULT_GRID, "n_estimators": [5, 20], "max_depth": [2], "gamma": [0]}
    for ticker, seed in (("A", 1), ("B", 2)):
        X, y = _planted(120, seed)
        for i, (x, label) in enumerate(zip(X.tolist(), y.tolist())):
            rows.append((ticker, dt.date(2020, 1, 1) + dt.timedelta(days=i), "train", *x, label))
        for c in parameter_grid(grid):
            expected[ticker, c["candidate_id"]] = X, boost(X, y, c, [X], [c["n_estimators"]])[c["n_estimators"]][0]
    rows.append(("B", dt.date(2021, 1, 1), "score", *[0.0] * 8, None))
    rows.reverse()
    schema = "ticker string, date date, role string, " + ", ".join(f"{f} double" for f in FEATURES) + ", scaled double"
    training = spark.createDataFrame(rows, schema)
    models = fit_boosted_trees(training, training.select("ticker").distinct(), grid).collect()
    assert {(m.ticker, m.candidate_id) for m in models} == expected.keys()
    for m in models:
        X, pred = expected[m.ticker, m.candidate_id]
        assert m.train_rows == 120
        np.testing.assert_allclose([_applied(m, x) for x in X], pred, rtol=1e-9)
