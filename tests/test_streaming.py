"""Streaming refresh jobs over made-up feed files, with restarts, against the batch jobs."""

import datetime as dt
import tempfile

from tests.conftest import assert_frames_match
from tests.helpers import actions_df, bars_df, watchlist_df
from tidemark import schemas
from tidemark.plans.panel import build_history, build_panel
from tidemark.plans.upsert import read_clean_bars
from tidemark.operators.prices import clean_bars
from tidemark.streaming import refresh

LATE = dt.datetime(2026, 7, 1)


def _days(ticker, n, start=dt.date(2024, 1, 1), close=10.0):
    return [(ticker, (start + dt.timedelta(days=i)).isoformat(), close + i % 7) for i in range(n)]


def _run(spark, start_job, folder, parts):
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/batch-{i:05d}")
        start_job().awaitTermination()


def test_history_and_panel_streams_match_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist_df(spark, [("A", "stock"), ("B", "stock"), ("C", "etf")])
    acts = actions_df(spark, [("A", "2024-01-20", 0.5, 0), ("C", "2024-01-05", 0.2, 0)])
    first = bars_df(spark, _days("A", 300) + _days("B", 280, close=20.0))
    # A late correction of one A bar, fetched later, and one new A bar.
    second = bars_df(spark, [("A", "2024-01-03", 99.0, 1000, LATE), ("A", "2024-10-27", 11.0, 1000, LATE)])
    folder = f"{root}/landing"

    def history_job():
        stream = refresh.read_stream(spark, f"{folder}/*", schemas.BARS, files_per_batch=1)
        return refresh.start_history_refresh(stream, wl, acts, f"{root}/h", f"{root}/h-ckpt")

    _run(spark, history_job, folder, [first, second])
    all_bars = first.unionByName(second)
    assert_frames_match(refresh.read_history(spark, f"{root}/h").toPandas(),
                        build_history(wl, all_bars, acts).toPandas(), ["ticker", "date"])

    folder2 = f"{root}/landing2"

    def panel_job():
        stream = refresh.read_stream(spark, f"{folder2}/*", schemas.BARS, files_per_batch=1)
        return refresh.start_panel_refresh(stream, wl, acts, f"{root}/p", f"{root}/p-ckpt")

    _run(spark, panel_job, folder2, [first, second])
    assert_frames_match(refresh.read_panel(spark, f"{root}/p").toPandas(),
                        build_panel(wl, all_bars, acts).toPandas(), ["ticker", "date"])


def test_rows_of_the_clean_table_are_shuffled_once_and_not_merged_again(spark):
    stored = clean_bars(bars_df(spark, _days("A", 5) + _days("B", 3))).localCheckpoint()
    again = clean_bars(stored)
    assert sorted(again.collect()) == sorted(stored.collect())
    plan = again._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange") == 1


def test_bars_stream_replayed_file_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = bars_df(spark, _days("A", 50) + [("A", "2024-01-02", 50.0, 7, LATE)])
    folder = f"{root}/landing"

    def job():
        stream = refresh.read_stream(spark, f"{folder}/*", schemas.BARS, files_per_batch=1)
        return refresh.start_bars_upsert(stream, root, f"{root}/ckpt")

    # The same rows delivered twice, in two files (a redelivery).
    _run(spark, job, folder, [rows, rows])
    got = read_clean_bars(spark, refresh.clean_table(root)).toPandas()
    assert_frames_match(got, clean_bars(rows).toPandas(), ["ticker", "date"], rtol=0, atol=0)
