"""Published tables, uploaded fields and warehouse loads at their edges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import bars_df
from tidemark import jobs, schemas
from tidemark.operators.align import gaps
from tidemark.operators.quality import bars_validation
from tidemark.plans.loading import LoadReplay
from tidemark.plans.upsert import clean_bar_table, read_clean_bars, upsert_clean_bars
from tidemark.session import current_version, new_work_dir, publish
from tidemark.sources.csv_files import csv_export, csv_scan
from tidemark.sources.parts import PartedTable
from tidemark.sources.uploads import split_fields
from tidemark.sources.warehouse import Warehouse

HEADER = "ticker,type,name,mae,predict,close_last,predict_date,predict_pct"
PREDICTIONS = "analytics.predictions"


def test_fields_of_a_line(spark):
    long = "x" * 100_000
    lines = {
        ",a,b": [None, "a", "b"], "a,,b": ["a", None, "b"], "a,b,": ["a", "b", None], "": [None], ",": [None, None],
        '"a,b","say ""hi""",c': ["a,b", 'say "hi"', "c"], '"",x': ["", "x"], f'"{long}",{long}': [long, long],
    }
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", split_fields("line").alias("fields"))
    assert {r["line"]: r["fields"] for r in rows.collect()} == lines


def test_failed_publish_keeps_the_version_before(spark):
    target = new_work_dir(spark, "test-table")
    publish(spark.range(3), target)
    with pytest.raises(Exception, match="stop here"):
        publish(spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("stop here")).cast("long")).otherwise(F.col("id"))), target)
    assert spark.read.parquet(current_version(spark, target)).count() == 3
    assert publish(spark.read.parquet(current_version(spark, target)).where("id > 0"), target).count() == 2
    assert spark.read.parquet(current_version(spark, target)).count() == 2


def test_csv_keeps_spaces_around_strings(spark):
    path = new_work_dir(spark, "test-csv")
    rows = spark.createDataFrame([(" A ",), ("A",), ("b\t",)], "ticker string")
    csv_export(rows, path)
    assert sorted(r[0] for r in csv_scan(spark, path, rows.schema).collect()) == [" A ", "A", "b\t"]


def test_files_without_records_load(spark):
    files = {"none.csv": [HEADER], "one.csv": [HEADER, ",stock,N,0.1,10,9,2024-01-02,0.1"]}
    lines = spark.createDataFrame([(u, i + 1, x) for u, own in files.items() for i, x in enumerate(own)], schemas.UPLOAD_LINES)
    asked = [("none.csv", 0), ("one.csv", 0), ("one.csv", 0), ("none.csv", 1), ("one.csv", 0)]
    requests = spark.createDataFrame([(i, dt.datetime(2026, 7, 1, i), PREDICTIONS, u, flag) for i, (u, flag) in enumerate(asked)], schemas.LOAD_REQUESTS)
    warehouse = Warehouse(spark, new_work_dir(spark, "test-warehouse"))
    replay = LoadReplay(spark, warehouse, lines)
    first = replay.apply(requests.where("request_id < 3")).orderBy("request_id").collect()
    assert [(r["rows_loaded"], r["rows_after"]) for r in first] == [(0, 0), (1, 1), (1, 2)]
    assert warehouse.read(PREDICTIONS).count() == 2
    both = replay.apply(requests).orderBy("request_id").collect()
    assert [(r["rows_loaded"], r["rows_after"]) for r in both] == [(0, 0), (1, 1), (1, 2), (0, 0), (1, 1)]
    assert [tuple(r)[:3] for r in warehouse.read(PREDICTIONS).collect()] == [(None, "stock", "N")]


def test_closes_that_are_all_null_count_as_not_nonpositive(spark):
    day = dt.datetime(2026, 1, 5, 5)
    row = {"ticker": "N", "ts": day, "tz": "America/New_York", "venue": "X", "fetched_at": day}
    bars = spark.createDataFrame([tuple(row.get(f.name) for f in schemas.BARS.fields)], schemas.BARS)
    assert bars_validation(bars).first()["nonpositive_close"] == 0


def test_gaps_between_own_days(spark):
    own = {"A": [True, False, False, True, False], "B": [True, True, True, True, True]}
    rows = spark.createDataFrame([(t, dt.date(2026, 1, i + 1), x) for t, own_days in own.items() for i, x in enumerate(own_days)], "ticker string, date date, own boolean")
    found = sorted(tuple(r) for r in gaps(rows).collect())
    assert found == [("A", dt.date(2026, 1, 2), dt.date(2026, 1, 3), 2, False), ("A", dt.date(2026, 1, 5), dt.date(2026, 1, 5), 1, True)]


def test_gaps_agree_with_fill_coverage(spark, sf0001):
    days = {r["ticker"]: r["n"] for r in jobs.panel_gaps(spark, sf0001).groupBy("ticker").agg(F.sum("days").alias("n")).collect()}
    filled = {r["ticker"]: r["filled_rows"] for r in jobs.fill_coverage(spark, sf0001).where("filled_rows > 0").collect()}
    assert days == filled


def test_failed_update_leaves_the_parts_as_they_were(spark, tmp_path):
    """The rows of the failing update are made up: the second cannot be computed."""
    table = PartedTable(spark, f"{tmp_path}/table", "year", "id bigint")
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([(1, 2020), (2, 2021), (3, 2021)], "id long, year int"))
    broken = spark.createDataFrame([(9, 2020, "4"), (9, 2021, "four")], "id long, year int, text string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.replace(broken.select((F.col("id") + F.col("text").cast("int")).alias("id"), "year"))
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3]
    table.replace(spark.createDataFrame([(4, 2021), (5, 2022)], "id long, year int"))
    assert sorted(r.id for r in table.read().collect()) == [1, 4, 5]
    assert [r.id for r in table.read({2021}).collect()] == [4]


def test_failed_upsert_leaves_the_clean_bars(spark, tmp_path):
    table = f"{tmp_path}/bars"
    upsert_clean_bars(spark, bars_df(spark, [("A", "2024-01-02", 1), ("A", "2025-01-02", 2)]), table)
    late = bars_df(spark, [("A", "2025-01-02", 3, 1, dt.datetime(2026, 7, 1)), ("A", "2025-01-03", 4)])
    with pytest.raises(Exception, match="made to fail"):
        upsert_clean_bars(spark, late.withColumn("close", F.when(F.col("close") == 4, F.raise_error(F.lit("made to fail"))).otherwise(F.col("close"))), table)
    assert sorted(r.close for r in read_clean_bars(spark, table).collect()) == [1, 2]
    before = clean_bar_table(spark, table).folders()
    upsert_clean_bars(spark, late, table)
    assert sorted(r.close for r in read_clean_bars(spark, table).collect()) == [1, 3, 4]
    after = clean_bar_table(spark, table).folders()
    assert [part for part in after if after[part] != before[part]] == [2025]
