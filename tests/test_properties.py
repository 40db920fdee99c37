"""Invariants over the test tables: partitioning, idempotence, forecast shape, plans."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match
from tidemark import jobs
from tidemark.operators.align import forward_fill
from tidemark.plans.upsert import read_clean_bars, upsert_clean_bars
from tidemark.session import new_work_dir
from tidemark.sources.tables import Feeds


def test_panel_does_not_depend_on_partition_count(spark, sf0001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.build_panel(spark, sf0001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = jobs.build_panel(spark, sf0001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_frames_match(a, b, ["ticker", "date"], rtol=0, atol=0)


def test_filling_twice_changes_nothing(spark, sf0001):
    once = jobs.forward_fill(spark, sf0001)
    cols = ["open", "high", "low", "close", "adj_close", "volume"]
    twice = forward_fill(once, cols).select(*once.columns)
    assert_frames_match(twice.toPandas(), once.toPandas(), ["ticker", "date"], rtol=0, atol=0)


def test_upsert_is_idempotent_and_order_free(spark, odd):
    bars = Feeds(spark, odd).bars()
    table = f"{new_work_dir(spark, 'test-upsert')}/bars"
    early = bars.where(F.col("fetched_at") < F.lit("2026-08-01").cast("timestamp"))
    late = bars.where(F.col("fetched_at") >= F.lit("2026-08-01").cast("timestamp"))
    upsert_clean_bars(spark, late, table)
    upsert_clean_bars(spark, early, table)
    first = read_clean_bars(spark, table).toPandas()
    upsert_clean_bars(spark, early, table)
    upsert_clean_bars(spark, bars, table)
    again = read_clean_bars(spark, table).toPandas()
    batch = jobs.bars_upsert(spark, odd).toPandas()
    assert_frames_match(first, batch, ["ticker", "date"], rtol=0, atol=0)
    assert_frames_match(again, batch, ["ticker", "date"], rtol=0, atol=0)


def test_forecast_keeps_every_watchlist_row(spark, sf0001):
    f = Feeds(spark, sf0001)
    out = jobs.forecast_by_type(spark, sf0001).toPandas()
    assert len(out) == f.watchlist().count()
    failed = out[out["status"] != "ok"]
    assert (failed["mae"] == -1).all() and (failed["predict_pct"] == -1).all()
    ok = out[out["status"] == "ok"]
    assert (ok["mae"] >= 0).all()
    both = out.dropna(subset=["close_last"])
    assert ((both["predict"] - both["close_last"] * (1 + both["predict_pct"])).abs() < 1e-9).all()
    assert out["predict_date"].nunique() == 1
    excluded = out[out["status"] == "excluded"]
    assert (excluded["type"] != "stock").all() and (excluded["ticker"] != "SPY").all()


def test_forecast_from_the_wide_file_is_the_same(spark, sf001):
    order = ["ticker", "type", "name", "added_on"]
    direct, through_file = (f(spark, sf001).toPandas() for f in (jobs.forecast, jobs.forecast_from_wide_panel))
    assert (direct["status"] == "ok").any()
    assert_frames_match(through_file, direct, order)


def test_training_rows_precede_test_rows(spark, sf001):
    folds = jobs.walk_forward_folds(spark, sf001).toPandas()
    assert len(folds)
    assert (folds["train_last_date"] < folds["test_first_date"]).all()
    assert ((folds["test_end"] - folds["test_start"]) == 750).all()


def test_quantiles_within_rank_error(spark, sf001):
    import numpy as np
    got = jobs.return_quantiles_approx(spark, sf001).toPandas().set_index("ticker")
    adj = jobs.dividend_factor(spark, sf001).toPandas().sort_values(["ticker", "date"])
    for ticker, g in adj.groupby("ticker"):
        a = g["adj_close"].to_numpy(dtype=float)
        prev, cur = a[:-1], a[1:]
        ok = ~np.isnan(prev) & ~np.isnan(cur) & (prev > 0)
        rets = np.sort(cur[ok] / prev[ok] - 1)
        n = len(rets)
        assert got.loc[ticker, "n"] == n
        for q, col in ((0.01, "q01"), (0.5, "q50"), (0.99, "q99")):
            if n == 0:
                assert got.loc[ticker, col] is None or np.isnan(got.loc[ticker, col])
                continue
            target = int(np.ceil(q * n))
            ranks = np.nonzero(np.isclose(rets, got.loc[ticker, col], rtol=0, atol=0))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


PLANNED = ["build_panel", "build_history", "feature_matrix", "bars_validation", "align_calendar",
           "adjusted_max_return", "consolidate_weekly", "consolidate_daily", "corp_actions_validation",
           "series_obs_validation", "return_quantiles_approx", "upload_file_check", "fill_coverage",
           "label_max_return", "normalize_label", "panel_with_series"]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_have_no_unpartitioned_window_or_python(spark, sf0001, name):
    import re
    plan = jobs.__dict__[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if line.strip().startswith(("+- Window [", "Window [", ":- Window [")) or " Window [" in line:
            keys = re.search(r"\) AS [^\[\]]+\], \[([^\[\]]*)\]", line)
            assert keys and keys.group(1).strip(), f"window without partition key: {line.strip()[:120]}"


@pytest.mark.parametrize("name", ["consolidate_weekly", "consolidate_monthly", "consolidate_quarterly"])
def test_periodic_joins_clean_the_feed_once(spark, sf0001, name):
    """Prices are read by one scan only; the others take tickers and dates."""
    plan = jobs.__dict__[name](spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max_by(") == 1
