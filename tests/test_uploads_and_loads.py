"""Uploaded-file parsing, per-table checks and exactly-once warehouse loads."""

import tempfile

import pytest

from tidemark import schemas
from tidemark.plans.loading import LoadReplay
from tidemark.sources import uploads
from tidemark.sources.warehouse import Warehouse

HEADER = "ticker,type,name,mae,predict,close_last,predict_date,predict_pct"


def lines_df(spark, files):
    rows = [(uri, i + 1, line) for uri, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.UPLOAD_LINES)


def test_fields_quotes_and_carriage_returns(spark):
    lines = lines_df(spark, {"f.csv": [
        "whatever header\r",
        'A,etf,"Acme, ""Class A""",1,2,3,2024-01-02,0.5\r',
        'B,,"",1e-3,-2.5,.5,2024-01-02,NaN',
        "",
        "C,stock",
        "",
    ]})
    recs = {r["line_no"]: (r["fields"], r["n_fields"]) for r in uploads.upload_records(lines).collect()}
    assert sorted(recs) == [2, 3, 4, 5]
    assert recs[2] == (["A", "etf", 'Acme, "Class A"', "1", "2", "3", "2024-01-02", "0.5"], 8)
    assert recs[3][0][:3] == ["B", None, ""]
    assert recs[4] == ([None], 1)
    assert recs[5] == (["C", "stock"], 2)


def test_file_check_and_quarantine(spark):
    lines = lines_df(spark, {
        "good.csv": [HEADER, "A,etf,Acme,0.1,10,9,2024-01-02,0.1"],
        "bad.csv": [HEADER, "A,etf,Acme,0.1,10,9,2024-02-30,0.1", "A,etf,Acme,n/a,10,9,2024-01-02,0.1"],
        "hist.csv": ["2024-01-02,0,0,1,1,1,1,1,1200.0,,A", "2024-01-03,0,0,1,1,1,1,1,1200,,A"],
    })
    check = {(r["uri"], r["table_id"]): r for r in uploads.upload_file_check(lines).collect()}
    assert check[("good.csv", "analytics.predictions")]["loadable"]
    assert not check[("good.csv", "analytics.prices")]["loadable"]
    bad = check[("bad.csv", "analytics.predictions")]
    assert (bad["records"], bad["bad_records"], bad["first_bad_line"]) == (2, 2, 2)
    assert check[("hist.csv", "analytics.prices")]["loadable"]  # first line is skipped
    q = {(r["uri"], r["line_no"]): r for r in uploads.upload_quarantine(uploads.upload_records(lines)).collect()
         if r["table_id"] == "analytics.predictions"}
    assert (q[("bad.csv", 2)]["column"], q[("bad.csv", 2)]["value"]) == ("predict_date", "2024-02-30")
    assert (q[("bad.csv", 3)]["column"], q[("bad.csv", 3)]["value"]) == ("mae", "n/a")


def _requests(spark, rows):
    import datetime as dt
    out = [(rid, dt.datetime(2026, 7, 1) + dt.timedelta(hours=i), t, u, flag)
           for i, (rid, t, u, flag) in enumerate(rows)]
    return spark.createDataFrame(out, schemas.LOAD_REQUESTS)


def test_append_append_replace_counts_and_failed_load_keeps_table(spark):
    three = [HEADER] + [f"T{i},stock,N{i},0.1,10,9,2024-01-02,0.1" for i in range(3)]
    two = [HEADER] + [f"U{i},stock,N{i},0.1,10,9,2024-01-02,0.1" for i in range(2)]
    broken = [HEADER, "V,stock,N,0.1,10,9,not-a-date,0.1"]
    lines = lines_df(spark, {"three.csv": three, "two.csv": two, "broken.csv": broken})
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    replay = LoadReplay(spark, wh, lines)
    t = "analytics.predictions"
    reqs = _requests(spark, [(1, t, "three.csv", 1), (2, t, "two.csv", 0), (3, t, "two.csv", 0),
                             (4, t, "broken.csv", 0), (5, t, "two.csv", 1), (6, None, "two.csv", 0),
                             (7, t, "missing.csv", 0)])
    report = {r["request_id"]: r for r in replay.apply(reqs).collect()}
    assert [report[i]["rows_after"] for i in range(1, 6)] == [3, 5, 7, 7, 2]
    assert report[4]["outcome"] == "failed" and report[4]["rows_loaded"] == 0
    assert report[6]["outcome"] == "rejected" and report[6]["rows_after"] is None
    assert report[7]["outcome"] == "rejected"
    assert wh.count(t) == 2
    again = replay.apply(reqs.unionByName(reqs))
    assert again.count() == 7 and wh.count(t) == 2


def test_load_csv_with_bad_value_leaves_table_intact(spark, tmp_path):
    from tidemark.plans.history import load_csv
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    good = tmp_path / "good.csv"
    good.write_text(HEADER + "\nA,etf,Acme,0.1,10,9,2024-01-02,0.1\n")
    bad = tmp_path / "bad.csv"
    bad.write_text(HEADER + "\nA,etf,Acme,oops,10,9,2024-01-02,0.1\n")
    assert load_csv(wh, "analytics.predictions", str(good), 1, replace=True) == 1
    with pytest.raises(Exception):
        load_csv(wh, "analytics.predictions", str(bad), 2, replace=True)
    assert wh.count("analytics.predictions") == 1


def test_extra_watchlist_columns_pass_through(spark):
    from pyspark.sql import functions as F

    from tidemark.plans.forecast import update_watchlist
    base = spark.createDataFrame(
        [("A", "stock", "Acme", None, 0.5, 1.0, 2.0, None, 0.1, "desk 4"),
         ("A", "stock", "Acme", None, 0.5, 1.0, 2.0, None, 0.1, "desk 4"),
         ("a", None, "Acme", None, None, None, None, None, None, "desk 9")],
        "ticker string, type string, name string, added_on date, mae double, predict double, "
        "close_last double, predict_date date, predict_pct double, owner string")
    results = spark.createDataFrame([("A", 0.2, 12.0, 10.0, None, 0.2)],
                                    "ticker string, mae double, predict double, close_last double, "
                                    "predict_date date, predict_pct double")
    out = update_watchlist(base, results)
    assert out.columns[-1] == "owner" and out.count() == 3
    lower = out.where(F.col("ticker") == "a").first()
    assert lower["mae"] is None and lower["close_last"] is None and lower["owner"] == "desk 9"
    assert {r["mae"] for r in out.where(F.col("ticker") == "A").collect()} == {0.2}


def test_csv_export_and_scan_round_trip(spark, tmp_path):
    from tidemark.sources.csv_files import csv_export, csv_scan
    rows = spark.createDataFrame([("A", 1.5, 7, None), ("B, Inc", None, None, "x")],
                                 "ticker string, price double, volume long, note string")
    path = str(tmp_path / "out.csv")
    csv_export(rows, path)
    typed = csv_scan(spark, path, rows.schema).orderBy("ticker").collect()
    assert [tuple(r) for r in typed] == [("A", 1.5, 7, None), ("B, Inc", None, None, "x")]
    inferred = csv_scan(spark, path)
    assert dict(inferred.dtypes)["volume"] in ("int", "bigint")
