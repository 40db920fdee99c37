"""The distributed tuning and refit equal a direct, one-candidate-at-a-time computation."""

import numpy as np
import pytest

from tidemark.operators.boosting import boost
from tidemark.operators.features import FEATURES
from tidemark.operators.modelling import parameter_grid
from tidemark.plans.forecast import Forecast
from tidemark.sources.tables import Feeds


@pytest.fixture(scope="module")
def run(spark, sf0001):
    f = Feeds(spark, sf0001)
    fc = Forecast(f.watchlist(), f.bars(), f.corp_actions())
    return {
        "training": fc.training.toPandas(),
        "eligible": [r["ticker"] for r in fc.eligible.collect()],
        "cv": fc.cv.toPandas(),
        "best": fc.best.toPandas(),
        "pred": fc.predictions.toPandas(),
    }


def _train_rows(training, ticker):
    t = training[(training["ticker"] == ticker) & (training["role"] == "train")]
    return t.sort_values("date").reset_index(drop=True)


def test_cv_equals_direct_fits(run):
    assert run["eligible"], "the smallest tables have a forecastable ticker"
    cands = parameter_grid()
    for ticker in run["eligible"]:
        t = _train_rows(run["training"], ticker)
        n = len(t)
        k = min(n // 750, 3)
        X, y = t[FEATURES].to_numpy(float), t["scaled"].to_numpy(float)
        got = run["cv"][run["cv"]["ticker"] == ticker].set_index(["candidate_id", "fold"])
        assert len(got) == k * len(cands)
        for j in range(k):
            start, end = n - (k - j) * 750, n - (k - j - 1) * 750
            for c in cands:
                rounds = int(c["n_estimators"])
                pred = boost(X[:start], y[:start], c, [X[start:end]], [rounds])[rounds][0]
                mae = float(np.mean(np.abs(pred - y[start:end])))
                assert got.loc[(c["candidate_id"], j), "mae"] == pytest.approx(mae, rel=1e-12, abs=1e-12)
                assert got.loc[(c["candidate_id"], j), "test_rows"] == 750


def test_best_and_refit_equal_direct_computation(run):
    cands = {c["candidate_id"]: c for c in parameter_grid()}
    for ticker in run["eligible"]:
        cv = run["cv"][run["cv"]["ticker"] == ticker]
        summary = cv.groupby("candidate_id")["mae"].agg(["mean", lambda s: s.std(ddof=0)])
        best_id = int(summary["mean"].idxmin())
        best = run["best"][run["best"]["ticker"] == ticker].set_index("candidate_id")
        assert best["is_best"].sum() == 1 and bool(best.loc[best_id, "is_best"])
        assert best.loc[best_id, "std_mae"] == pytest.approx(summary.iloc[:, 1][best_id], abs=1e-12)
        t = _train_rows(run["training"], ticker)
        score = run["training"][(run["training"]["ticker"] == ticker) & (run["training"]["role"] == "score")]
        score = score.sort_values("date")
        c = cands[best_id]
        rounds = int(c["n_estimators"])
        direct = boost(t[FEATURES].to_numpy(float), t["scaled"].to_numpy(float), c,
                       [score[FEATURES].to_numpy(float)], [rounds])[rounds][0]
        pred = run["pred"][run["pred"]["ticker"] == ticker].sort_values("date")
        assert len(pred) == 249 and pred["latest"].sum() == 1
        np.testing.assert_allclose(pred["prediction"].to_numpy(), direct, rtol=1e-12, atol=1e-12)
        assert bool(pred.iloc[-1]["latest"])
