"""Readers of the raw feed tables, each with a declared schema.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``.
Declared schemas make type drift fail loudly instead of silently changing the
plan, and let Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """The watchlist with its declared columns first; unknown columns pass through.

    Extra columns a user keeps on the watchlist (notes, owners, ...) are
    carried unchanged to the forecast output.
    """
    raw = spark.read.parquet(path)
    present = set(raw.columns)
    missing = [f.name for f in schemas.WATCHLIST.fields if f.name not in present]
    if "ticker" in missing:
        raise ValueError(f"watchlist at {path} has no ticker column")
    declared = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schemas.WATCHLIST.fields
    ]
    known = {f.name for f in schemas.WATCHLIST.fields}
    extras = [F.col(f"`{c}`") for c in raw.columns if c not in known]
    return raw.select(*declared, *extras)


@dataclass(frozen=True)
class Feeds:
    """The raw tables of one data directory."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def watchlist(self) -> DataFrame:
        return read_watchlist(self.spark, self.path("watchlist"))

    def bars(self) -> DataFrame:
        return read_table(self.spark, self.path("bars"), schemas.BARS)

    def corp_actions(self) -> DataFrame:
        return read_table(self.spark, self.path("corp_actions"), schemas.CORP_ACTIONS)

    def series_obs(self) -> DataFrame:
        return read_table(self.spark, self.path("series_obs"), schemas.SERIES_OBS)

    def forecast_log(self) -> DataFrame:
        return read_table(self.spark, self.path("forecast_log"), schemas.FORECAST_LOG)

    def upload_lines(self) -> DataFrame:
        return read_table(self.spark, self.path("upload_lines"), schemas.UPLOAD_LINES)

    def load_requests(self) -> DataFrame:
        return read_table(self.spark, self.path("load_requests"), schemas.LOAD_REQUESTS)
