"""The clean bar table: an upsert of feed rows keyed by (ticker, date).

The table is divided by year of the trading date. An upsert merges the new rows with the
stored rows of only the years they touch, so a daily batch rewrites one year, not the whole
history, and takes effect in one step (:mod:`tidemark.sources.parts`). Each key keeps
the set of fetch times it has seen, which makes re-merging rows already
merged a no-op.

Plan: feed rows are merged per key by a hash aggregation whose
map-side step collapses copies and older fetches, so a hot key or group of
copies never lands whole on one task. The merged rows are range-partitioned on
``(year, ticker)``: each task writes one or two years, with tickers in order inside them for
tight Parquet statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.prices import BAR_COLUMNS, clean_rows, merge_clean_rows, with_trading_date
from tidemark.sources.parts import PartedTable

CLEAN_BARS = (
    "ticker string, date date, ts timestamp, tz string, venue string, open double, high double, low double, close double, "
    "adj_close double, volume bigint, fetched_at timestamp, versions int, fetch_times array<timestamp>"
)


def clean_bar_table(spark: SparkSession, table: str) -> PartedTable:
    return PartedTable(spark, table, "year", CLEAN_BARS)


def read_clean_bars(spark: SparkSession, table: str, with_fetch_times: bool = False) -> DataFrame:
    cols = BAR_COLUMNS + ["versions"] + (["fetch_times"] if with_fetch_times else [])
    return clean_bar_table(spark, table).read().select(*cols)


def upsert_clean_bars(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Merges raw feed rows into the clean bar table at ``table``."""
    stored = clean_bar_table(spark, table)
    rows = clean_rows(raw).withColumn("fetch_times", F.array("fetched_at"))
    if stored.folders():
        dates = with_trading_date(raw.select("ts", "tz").distinct())
        touched = {r["year"] for r in dates.select(F.year("date").alias("year")).distinct().collect()}  # a row per year
        rows = rows.unionByName(stored.read(touched).drop("versions"))
    merged = merge_clean_rows(rows).withColumn("year", F.year("date"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored.replace(merged.repartitionByRange(parts, "year", "ticker").sortWithinPartitions("year", "ticker", "date"))
