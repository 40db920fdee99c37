"""Squared-error gradient-boosted regression trees, the per-group kernel.

This kernel runs inside ``applyInPandas`` on one group (one ticker, or one
ticker and fold) at a time; Spark distributes the groups. It follows Chen and
Guestrin, *XGBoost: A Scalable Tree Boosting System* (KDD 2016), with the
library's conventions:

* start from ``mean(y)``; each round has gradient ``g = prediction - y`` and
  hessian 1; ``G`` and ``H`` are their sums in a node;
* with ``T(G) = sign(G) * max(|G| - reg_alpha, 0)`` and ``lambda = 1`` a node
  scores ``T(G)^2 / (H + lambda)``; gain is left + right - parent;
* a node splits if its best gain is at least ``gamma`` and above ``1e-6`` and
  both children have ``H >= min_child_weight``; trees grow to ``max_depth``;
* a leaf adds ``-learning_rate * T(G) / (H + lambda)``; an empty sample adds 0.

Thresholds are midpoints between consecutive distinct values (``x <
threshold`` goes left); gains are rounded to nine decimals and ties go to the
lowest feature index, then the lowest threshold. Rows and columns are sampled
by an integer hash of their position and the round, so a fit depends only on
its rows in date order, never on partitioning or thread timing.
"""

from __future__ import annotations

import numpy as np

_P = 2_147_483_647
_A = 1_103_515_245
_B = 123_456_789
_LAMBDA = 1.0

# Row samples of recent rounds: fewer rows have the start of the same sample.
_samples: dict[tuple, np.ndarray] = {}


def _hash(i: np.ndarray, rnd: int, seed: int) -> np.ndarray:
    h = ((i + 1) * _A + (rnd + 1) * _B + seed) % _P
    return h * h % _P


def row_sample(n: int, rnd: int, subsample: float, seed: int = 0) -> np.ndarray:
    """Boolean mask of the rows used in round ``rnd``."""
    if subsample >= 1.0:
        return np.ones(n, dtype=bool)
    key = rnd, subsample, seed
    if len(_samples.get(key, ())) < n:
        if len(_samples) >= 1000:
            _samples.clear()
        _samples[key] = _hash(np.arange(max(n, 8192), dtype=np.int64), rnd, seed) < subsample * _P
    return _samples[key][:n].copy()


def column_sample(d: int, rnd: int, colsample: float, seed: int = 0) -> np.ndarray:
    """Sorted indices of the features used in round ``rnd``."""
    k = max(1, int(np.floor(colsample * d + 1e-9)))
    if k >= d:
        return np.arange(d)
    keys = _hash(np.arange(d, dtype=np.int64), rnd, seed)
    return np.sort(np.argsort(keys, kind="stable")[:k])


def _soft(G, alpha):
    if alpha == 0:
        return G
    return np.sign(G) * np.maximum(np.abs(G) - alpha, 0.0)


def _score(G, H, alpha):
    t = _soft(G, alpha)
    return t * t / (H + _LAMBDA)


class Tree:
    """A fitted tree as flat node arrays; node 0 is the root."""

    __slots__ = ("feature", "threshold", "left", "right", "value")

    def __init__(self):
        self.feature: list[int] = [-1]
        self.threshold: list[float] = [np.nan]
        self.left: list[int] = [-1]
        self.right: list[int] = [-1]
        self.value: list[float] = [0.0]

    def add_children(self, nid: int, feature: int, threshold: float) -> tuple[int, int]:
        self.feature[nid], self.threshold[nid] = feature, threshold
        ids = []
        for _ in range(2):
            self.feature.append(-1)
            self.threshold.append(np.nan)
            self.left.append(-1)
            self.right.append(-1)
            self.value.append(0.0)
            ids.append(len(self.value) - 1)
        self.left[nid], self.right[nid] = ids
        return ids[0], ids[1]

    def route(self, X: np.ndarray) -> np.ndarray:
        """Leaf id of every row of ``X``."""
        node = np.zeros(len(X), dtype=np.int64)
        while True:
            feat = np.asarray(self.feature)[node]
            inner = feat >= 0
            if not inner.any():
                return node
            rows = np.nonzero(inner)[0]
            f = feat[rows]
            thr = np.asarray(self.threshold)[node[rows]]
            go_left = X[rows, f] < thr
            node[rows] = np.where(go_left, np.asarray(self.left)[node[rows]],
                                  np.asarray(self.right)[node[rows]])

    def predict(self, X: np.ndarray) -> np.ndarray:
        return np.asarray(self.value)[self.route(X)]


class SortedRows:
    """Row order of every feature, shared by the fits on the same rows.

    A round draws the same rows whatever the other parameters are, so the drawn rows in each
    feature's order, and where equal values follow each other, are kept for the next fit.
    """

    def __init__(self, X: np.ndarray):
        self.values = np.ascontiguousarray(X.T)
        self.order = np.argsort(X, axis=0, kind="stable").T.copy()
        # Numbers the distinct values of each feature, in its row order.
        ordered = np.take_along_axis(self.values, self.order, axis=1)
        self.rank = np.zeros(ordered.shape, np.int32)
        np.cumsum(~(ordered[:, 1:] <= ordered[:, :-1]), axis=1, out=self.rank[:, 1:])
        self._drawn: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}

    def members(self, members: np.ndarray, cols: np.ndarray, key: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Member rows in the order of each feature in ``cols``, and whether the next value is equal.

        ``key`` names the draw under which the result is kept; without one it is not.
        """
        if key in self._drawn:
            return self._drawn[key]
        every = len(cols) == len(self.order)
        order, rank = (self.order, self.rank) if every else (self.order[cols], self.rank[cols])
        places = np.flatnonzero(members.take(order, mode="clip"))
        rows = order.ravel().take(places, mode="clip").reshape(len(cols), -1)
        rank = rank.ravel().take(places, mode="clip").reshape(len(cols), -1)
        found = rows, rank[:, 1:] == rank[:, :-1]
        if key is not None:
            self._drawn[key] = found
        return found


def _best_split(data, g, members, cols, G, H, params, key=None):
    """Best (gain, feature, threshold) of one node over the allowed features.

    Every feature sees the same member rows, so the members in each
    feature's order form a regular (features x members) matrix and all
    features are scanned in one vectorised pass. That pass computes the gains
    without rounding; only those that may be the best after rounding are computed in full.
    """
    alpha, mcw = params["reg_alpha"], params["min_child_weight"]
    m = int(H)
    lo, hi = max(int(np.ceil(mcw)) - 1, 0), m - 1 - max(int(np.ceil(mcw)), 1)
    if m < 2 or len(cols) == 0 or hi < lo:
        return (-np.inf, -1, np.nan)
    rows, equal = data.members(members, cols, key)
    gl = np.cumsum(g.take(rows, mode="clip"), axis=1)[:, lo:hi + 1]
    hl = np.arange(lo + 1, hi + 2, dtype=np.float64)
    if alpha == 0:
        left, right = 1.0 / (hl + _LAMBDA), 1.0 / (H - hl + _LAMBDA)
        rough = gl * (left + right)
        rough -= 2 * G * right
        rough *= gl
        rough += G * G * right
    else:
        rough = _score(gl, hl, alpha) + _score(G - gl, H - hl, alpha)
    np.putmask(rough, equal[:, lo:hi + 1], -np.inf)
    top = float(rough.max())
    if not np.isfinite(top):
        return (-np.inf, -1, np.nan)
    near = np.flatnonzero(rough >= top - 1e-8 - 1e-12 * max(top, G * G))
    k, j = np.divmod(near, rough.shape[1])
    gl, hl = gl[k, j], hl[j]
    if alpha == 0:
        gr = G - gl
        gain = gl * gl * (1.0 / (hl + _LAMBDA)) + gr * gr * (1.0 / (H - hl + _LAMBDA))
    else:
        gain = _score(gl, hl, alpha) + _score(G - gl, H - hl, alpha)
    gain = np.round(gain - _score(G, H, alpha), 9)
    best = int(np.argmax(gain))
    f, pos = int(cols[k[best]]), lo + int(j[best])
    below, above = data.values[f, rows[k[best], pos:pos + 2]]
    return (float(gain[best]), f, float((below + above) / 2.0))


def fit_tree(g, sample, data, cols, params, key=None) -> tuple[Tree, np.ndarray]:
    """Grows one tree on the sampled rows; returns it and every training row's leaf.

    ``data`` holds the rows' order by feature and ``key`` names the sample in it.
    """
    tree = Tree()
    node = np.zeros(len(g), dtype=np.int64)
    frontier = [0]
    for _ in range(int(params["max_depth"])):
        nxt = []
        for nid in frontier:
            members = (node == nid) & sample
            drawn = np.flatnonzero(members)
            G, H = float(g.take(drawn).sum()), float(len(drawn))
            gain, f, thr = _best_split(data, g, members, cols, G, H, params, key if nid == 0 else None)
            if f < 0 or gain < params["gamma"] or gain <= 1e-6:
                continue
            left, right = tree.add_children(nid, f, thr)
            node = np.where(node == nid, np.where(data.values[f] < thr, left, right), node)
            nxt += [left, right]
        frontier = nxt
        if not frontier:
            break
    for nid in range(len(tree.value)):
        if tree.feature[nid] < 0:
            members = (node == nid) & sample
            drawn = np.flatnonzero(members)
            G, H = float(g.take(drawn).sum()), float(len(drawn))
            tree.value[nid] = -params["learning_rate"] * float(_soft(G, params["reg_alpha"])) / (H + _LAMBDA)
    return tree, node


def boost(X: np.ndarray, y: np.ndarray, params: dict, eval_sets=(), snapshots=None,
          seed: int = 0, trees: list | None = None, data: SortedRows | None = None):
    """Fits ``max(snapshots)`` rounds and predicts each eval set at each snapshot.

    Trees of a longer fit start with exactly the trees of a shorter one, so
    one fit of the most rounds serves every round count of a parameter family.
    Returns ``{rounds: [predictions per eval set]}``. When a list is passed as
    ``trees``, ``("base", start value)`` and then every fitted tree are
    appended to it. Fits on the same ``X`` can share its ``data``.
    """
    X = np.ascontiguousarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    snapshots = sorted(set(snapshots or [int(params["n_estimators"])]))
    n, d = X.shape
    base = float(y.mean()) if n else 0.0
    pred = np.full(n, base)
    evals = [np.full(len(E), base) for E in eval_sets]
    eval_arrays = [np.ascontiguousarray(E, dtype=np.float64) for E in eval_sets]
    data = data or SortedRows(X)
    out = {}
    if trees is not None:
        trees.append(("base", base))
    if 0 in snapshots:
        out[0] = [e.copy() for e in evals]
    for rnd in range(max(snapshots)):
        g = pred - y
        sample = row_sample(n, rnd, params["subsample"], seed)
        cols = column_sample(d, rnd, params["colsample_bytree"], seed)
        tree, leaf = fit_tree(g, sample, data, cols, params,
                              (rnd, seed, params["subsample"], params["colsample_bytree"]))
        pred = pred + np.asarray(tree.value)[leaf]
        if trees is not None:
            trees.append(tree)
        for i, E in enumerate(eval_arrays):
            evals[i] = evals[i] + tree.predict(E)
        if rnd + 1 in snapshots:
            out[rnd + 1] = [e.copy() for e in evals]
    return out
