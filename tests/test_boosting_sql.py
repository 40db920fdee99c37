"""A few boosted stumps without sampling, unrolled in DuckDB SQL, equal the kernel's."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from tidemark.operators.boosting import boost


def _round_sql(k: int, lr: float, gamma: float, mcw: float) -> str:
    prev = f"r{k - 1}"
    fx = "CASE c.f WHEN 0 THEN x0 WHEN 1 THEN x1 ELSE x2 END"
    bx = "CASE b.f WHEN 0 THEN x0 WHEN 1 THEN x1 ELSE x2 END"
    cands = " UNION ALL ".join(
        f"SELECT {f} AS f, (v + nv) / 2 AS thr FROM (SELECT v, LEAD(v) OVER (ORDER BY v) AS nv "
        f"FROM (SELECT DISTINCT x{f} AS v FROM g{k})) WHERE nv IS NOT NULL"
        for f in range(3))
    return f"""
g{k} AS (SELECT *, pred - y AS g FROM {prev}),
t{k} AS (SELECT SUM(g) AS G, COUNT(*)::DOUBLE AS H FROM g{k}),
c{k} AS ({cands}),
s{k} AS (SELECT c.f, c.thr, SUM(CASE WHEN {fx} < c.thr THEN g ELSE 0 END) AS GL,
                SUM(CASE WHEN {fx} < c.thr THEN 1 ELSE 0 END)::DOUBLE AS HL
         FROM c{k} c, g{k} GROUP BY c.f, c.thr),
b{k} AS (SELECT s.f, s.thr, s.GL, s.HL,
                round(s.GL * s.GL / (s.HL + 1) + (t.G - s.GL) * (t.G - s.GL) / (t.H - s.HL + 1)
                      - t.G * t.G / (t.H + 1), 9) AS gain
         FROM s{k} s, t{k} t WHERE s.HL >= {mcw} AND t.H - s.HL >= {mcw}
         ORDER BY gain DESC, s.f, s.thr LIMIT 1),
r{k} AS (SELECT g.id, g.x0, g.x1, g.x2, g.y,
                g.pred + CASE WHEN b.gain >= {gamma} AND b.gain > 1e-6 THEN
                    CASE WHEN {bx.replace('x', 'g.x')} < b.thr THEN -{lr} * b.GL / (b.HL + 1)
                         ELSE -{lr} * (t.G - b.GL) / (t.H - b.HL + 1) END
                  ELSE -{lr} * t.G / (t.H + 1) END AS pred
         FROM g{k} g CROSS JOIN t{k} t LEFT JOIN b{k} b ON TRUE)"""


def unrolled_sql(rounds: int, lr: float, gamma: float, mcw: float) -> str:
    body = ",".join(_round_sql(k, lr, gamma, mcw) for k in range(1, rounds + 1))
    return f"""WITH r0 AS (SELECT id, x0, x1, x2, y, AVG(y) OVER () AS pred FROM data),{body}
SELECT id, pred FROM r{rounds} ORDER BY id"""


@pytest.mark.parametrize("gamma,mcw", [(0.0, 1), (0.05, 1), (0.0, 4)])
def test_three_stumps_match_unrolled_sql(gamma, mcw):
    # Made-up rows with repeated feature values, so ties and equal thresholds occur.
    rng = np.random.default_rng(11)
    X = np.column_stack([rng.integers(0, 6, 40), np.round(rng.normal(size=40), 1), rng.integers(0, 3, 40)])
    X = X.astype(float)
    y = 0.3 * (X[:, 0] > 2) - 0.2 * X[:, 2] + 0.1 * rng.normal(size=40)
    data = pd.DataFrame({"id": range(40), "x0": X[:, 0], "x1": X[:, 1], "x2": X[:, 2], "y": y})
    con = duckdb.connect()
    con.register("data", data)
    expected = con.execute(unrolled_sql(3, 0.1, gamma, mcw)).df()["pred"].to_numpy()
    params = dict(n_estimators=3, max_depth=1, learning_rate=0.1, min_child_weight=mcw,
                  subsample=1.0, colsample_bytree=1.0, gamma=gamma, reg_alpha=0.0)
    got = boost(X, y, params, [X], [3])[3][0]
    np.testing.assert_allclose(got, expected, rtol=1e-12, atol=1e-12)
