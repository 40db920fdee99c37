"""Per-ticker model tuning as Spark jobs: grid, walk-forward folds, fits.

Folds and selection are plain DataFrame operations. Only the fits cross into
Python, as grouped ``applyInPandas`` calls with one group per ticker. A group holds one
ticker's training rows, which the trading calendar bounds (one row per
trading day), so a group never grows with the number of tickers.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import boosting
from tidemark.operators.features import FEATURES

# Ship the kernels to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(boosting)

# Default tuning grid of the forecast.
DEFAULT_GRID = {
    "n_estimators": [25, 50, 100],
    "max_depth": [1],
    "learning_rate": [0.1],
    "min_child_weight": [1],
    "subsample": [0.5],
    "colsample_bytree": [1],
    "gamma": [0, 5],
    "reg_alpha": [0],
}

TEST_SIZE = 750
MAX_FOLDS = 3


def parameter_grid(grid: dict | None = None) -> list[dict]:
    """Candidates of a grid: parameter names sorted, the last varying fastest.

    Each candidate is a dict of parameters plus its ``candidate_id``.
    """
    grid = DEFAULT_GRID if grid is None else grid
    names = sorted(grid)
    out = []
    for i, values in enumerate(itertools.product(*[list(grid[n]) for n in names])):
        cand = dict(zip(names, values))
        cand["candidate_id"] = i
        out.append(cand)
    return out


def grid_frame(spark, grid: dict | None = None) -> DataFrame:
    """The candidates as a small DataFrame, one row per candidate."""
    cands = parameter_grid(grid)
    return spark.createDataFrame(pd.DataFrame(
        [{k: float(v) if k != "candidate_id" else int(v) for k, v in c.items()} for c in cands]
    ))


def _families(cands: list[dict]) -> list[tuple[dict, list[dict]]]:
    """Candidates grouped by every parameter except the number of rounds."""
    fams: dict[tuple, list[dict]] = {}
    for c in cands:
        key = tuple(sorted((k, v) for k, v in c.items() if k not in ("n_estimators", "candidate_id")))
        fams.setdefault(key, []).append(c)
    return [(dict(k), v) for k, v in fams.items()]


def number_training_rows(training: DataFrame) -> DataFrame:
    """Training rows (role ``train``) numbered ``row_idx`` 0..n-1 per ticker, with ``n``."""
    train = training.where(F.col("role") == "train")
    w = Window.partitionBy("ticker").orderBy("date")
    return train.withColumns({
        "row_idx": (F.row_number().over(w) - 1).cast("long"),
        "n": F.count(F.lit(1)).over(Window.partitionBy("ticker")).cast("long"),
    })


def fold_count(n, test_size: int = TEST_SIZE, max_folds: int = MAX_FOLDS):
    """``K = min(n // test_size, max_folds)`` as a column expression."""
    return F.least(F.floor(n / F.lit(test_size)), F.lit(max_folds)).cast("int")


def has_folds(n, test_size: int = TEST_SIZE, max_folds: int = MAX_FOLDS):
    """A ticker is validated only with at least two folds and a non-empty first training set."""
    k = fold_count(n, test_size, max_folds)
    return (k >= 2) & (n > k * F.lit(test_size))


def fold_bounds(counts: DataFrame, test_size: int = TEST_SIZE, max_folds: int = MAX_FOLDS,
                gap: int = 0) -> DataFrame:
    """Folds of tickers with ``n`` training rows: fold ``j`` tests ``[start, end)``.

    ``start = n - (K - j) * T`` and ``end = n - (K - j - 1) * T``; each fold
    trains on every row before ``train_end = start - gap``. Labels look up to
    a window ahead, so a ``gap`` of the label horizon keeps training labels
    from overlapping the test block; the default 0 trains right up to it.
    """
    k = fold_count(F.col("n"), test_size, max_folds)
    valid = counts.where(has_folds(F.col("n"), test_size, max_folds)).withColumn("k", k)
    folds = valid.select("ticker", "n", "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("fold"))
    start = F.col("n") - (F.col("k") - F.col("fold")) * test_size
    return folds.select(
        "ticker", F.col("fold").cast("int").alias("fold"),
        start.alias("test_start"),
        (F.col("n") - (F.col("k") - F.col("fold") - 1) * test_size).alias("test_end"),
        F.greatest(start - F.lit(gap), F.lit(0)).alias("train_end"),
    )


def walk_forward_folds(training: DataFrame, test_size: int = TEST_SIZE,
                       max_folds: int = MAX_FOLDS) -> DataFrame:
    """One row per ticker and fold, with the boundary rows' dates."""
    numbered = number_training_rows(training)
    counts = numbered.select("ticker", "n").distinct()
    folds = fold_bounds(counts, test_size, max_folds)
    dates = numbered.select("ticker", "row_idx", "date")

    out = folds.withColumns({
        "train_last_idx": F.col("test_start") - 1,
        "test_last_idx": F.col("test_end") - 1,
    })
    for idx_col, name in (("train_last_idx", "train_last_date"),
                          ("test_start", "test_first_date"),
                          ("test_last_idx", "test_last_date")):
        d = dates.select("ticker", F.col("row_idx").alias(idx_col), F.col("date").alias(name))
        out = out.join(d, ["ticker", idx_col], "left")
    return out.select(
        "ticker", "fold", F.col("test_start").alias("train_rows"), "test_start", "test_end",
        "train_last_date", "test_first_date", "test_last_date",
    )


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partitions fit input by its group keys into many small tasks.

    Fit input is small in bytes but heavy in CPU, so adaptive execution
    would coalesce it into a few tasks. An explicit count of about four
    tasks per core (at least the shuffle partitions) lets the scheduler
    balance uneven groups, and the grouping reuses this partitioning. Rows that
    a join has just partitioned by the same keys into as many parts would not be
    dealt again, and their parts be coalesced, so rows come here before any join
    or after one with a broadcast table of a row per ticker.
    """
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
            4 * spark.sparkContext.defaultParallelism)
    return rows.repartition(n, *keys)


def dealt_by_ticker(rows: DataFrame) -> DataFrame:
    """Rows in many tasks by ticker, for windows that take far longer than their bytes suggest."""
    return _spread(rows, "ticker")


def _with_facts(rows: DataFrame, facts: DataFrame):
    """Groups each ticker's rows with its few rows of ``facts``, without joining the two.

    A kernel gets the rows of every ticker and skips those without facts.
    """
    facts = _spread(facts.withColumnRenamed("ticker", "owner"), "owner")
    return _spread(rows, "ticker").groupBy("ticker").cogroup(facts.groupBy("owner"))


CV_SCHEMA = "ticker string, candidate_id int, fold int, test_rows bigint, mae double"
PREDICTION_SCHEMA = "ticker string, date date, prediction double"


def _cv_kernel(cands: list[dict], features: list[str], label: str):
    families = _families(cands)

    def run(pdf: pd.DataFrame, folds: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(folds):
            pdf = pdf.sort_values("day", kind="stable")
            X, y = pdf[features].to_numpy(np.float64), pdf[label].to_numpy(np.float64)
        for fold in folds.itertuples() if len(pdf) else ():
            known, test = slice(0, fold.train_end), slice(fold.test_start, fold.test_end)
            data = boosting.SortedRows(X[known])
            for params, members in families:
                rounds = [int(c["n_estimators"]) for c in members]
                res = boosting.boost(X[known], y[known], {**params, "n_estimators": max(rounds)}, [X[test]], rounds, data=data)
                for c in members:
                    pred = res[int(c["n_estimators"])][0]
                    rows.append((fold.owner, int(c["candidate_id"]), int(fold.fold), len(pred),
                                 float(np.mean(np.abs(pred - y[test])))))
        return pd.DataFrame(rows, columns=["ticker", "candidate_id", "fold", "test_rows", "mae"])

    return run


def cross_validate(training: DataFrame, eligible: DataFrame, grid: dict | None = None,
                   test_size: int = TEST_SIZE, max_folds: int = MAX_FOLDS,
                   label: str = "scaled", gap: int = 0) -> DataFrame:
    """Walk-forward error of every candidate on every fold of every eligible ticker.

    A ticker's training rows are sent once and meet its folds in one group, which
    fits each parameter family's most rounds on each fold and scores them at every round
    count of the grid. What is shuffled does not grow with the folds or the grid.
    """
    train = training.where(F.col("role") == "train")
    counts = train.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).join(eligible.select("ticker"), "ticker", "left_semi")
    folds = fold_bounds(counts, test_size, max_folds, gap)
    rows = train.select("ticker", F.unix_date("date").alias("day"), *FEATURES, label)
    kernel = _cv_kernel(parameter_grid(grid), FEATURES, label)
    return _with_facts(rows, folds).applyInPandas(kernel, CV_SCHEMA)


def select_best(cv: DataFrame) -> DataFrame:
    """Mean and population standard deviation of fold errors; the lowest mean wins.

    Ties go to the lowest ``candidate_id``; exactly one row per ticker is best.
    """
    summary = cv.groupBy("ticker", "candidate_id").agg(
        F.avg("mae").alias("mean_mae"), F.stddev_pop("mae").alias("std_mae"),
    )
    w = Window.partitionBy("ticker").orderBy("mean_mae", "candidate_id")
    return summary.withColumn("is_best", F.row_number().over(w) == 1)


def _refit_kernel(cands: list[dict], features: list[str], label: str):
    by_id = {int(c["candidate_id"]): c for c in cands}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        params = dict(by_id[int(pdf["candidate_id"].iloc[0])])
        train = pdf[pdf["role"] == "train"]
        score = pdf[pdf["role"] == "score"]
        X, y = train[features].to_numpy(np.float64), train[label].to_numpy(np.float64)
        Xs = score[features].to_numpy(np.float64)
        n = int(params["n_estimators"])
        pred = boosting.boost(X, y, params, [Xs], [n])[n][0]
        return pd.DataFrame({"ticker": score["ticker"].to_numpy(), "date": score["date"].to_numpy(),
                             "prediction": pred})

    return run


def refit_and_score(training: DataFrame, best: DataFrame, grid: dict | None = None,
                    label: str = "scaled") -> DataFrame:
    """Refits each ticker's winner on all its training rows and predicts its score rows."""
    winners = best.where("is_best").select("ticker", "candidate_id")
    rows = (
        training.where(F.col("role").isin("train", "score"))
        .join(F.broadcast(winners), "ticker", "inner")
        .select("ticker", "date", "role", "candidate_id", *FEATURES, label)
    )
    kernel = _refit_kernel(parameter_grid(grid), FEATURES, label)
    return _spread(rows, "ticker").groupBy("ticker").applyInPandas(kernel, PREDICTION_SCHEMA)


MODEL_SCHEMA = (
    "ticker string, candidate_id int, n_trees int, base_score double, train_rows bigint, "
    "train_mae double, nodes array<struct<tree:int, node:int, feature:int, threshold:double, "
    "left:int, right:int, value:double>>"
)


def _fit_kernel(cands: list[dict], features: list[str], label: str):
    families = _families(cands)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        X, y = pdf[features].to_numpy(np.float64), pdf[label].to_numpy(np.float64)
        data = boosting.SortedRows(X)
        rows = []
        for params, members in families:
            rounds = [int(c["n_estimators"]) for c in members]
            fitted: list = []
            res = boosting.boost(X, y, {**params, "n_estimators": max(rounds)}, [X], rounds,
                                 trees=fitted, data=data)
            base = float(fitted[0][1])
            for c in members:
                k = int(c["n_estimators"])
                nodes = [
                    {"tree": t, "node": i, "feature": int(tr.feature[i]),
                     "threshold": float(tr.threshold[i]), "left": int(tr.left[i]),
                     "right": int(tr.right[i]), "value": float(tr.value[i])}
                    for t, tr in enumerate(fitted[1:k + 1]) for i in range(len(tr.value))
                ]
                rows.append({
                    "ticker": pdf["ticker"].iloc[0], "candidate_id": int(c["candidate_id"]),
                    "n_trees": k, "base_score": base, "train_rows": len(pdf),
                    "train_mae": float(np.mean(np.abs(res[k][0] - y))) if len(y) else float("nan"),
                    "nodes": nodes,
                })
        return pd.DataFrame(rows, columns=["ticker", "candidate_id", "n_trees", "base_score",
                                           "train_rows", "train_mae", "nodes"])

    return run


def fit_boosted_trees(training: DataFrame, eligible: DataFrame, grid: dict | None = None,
                      label: str = "scaled") -> DataFrame:
    """One fitted ensemble per eligible ticker and candidate, on all its training rows.

    Models come back as rows: the start value and every tree node as an
    array of structs, so they can be stored, inspected or applied in SQL.
    """
    rows = (
        training.where(F.col("role") == "train")
        .join(F.broadcast(eligible.select("ticker")), "ticker", "left_semi")
        .select("ticker", "date", *FEATURES, label)
    )
    kernel = _fit_kernel(parameter_grid(grid), FEATURES, label)
    return _spread(rows, "ticker").groupBy("ticker").applyInPandas(kernel, MODEL_SCHEMA)
