"""Warehouse tables stored as Parquet folders under one root, with a log of loads.

Each load writes its rows to a new folder. The log then says, load by load, how
many rows it added and which folder still belongs to its table; a table is the
folders that the latest version of the log names. A load thus takes effect in
one step, when the log's next version is complete, and one that fails or stops
before that leaves every table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import WAREHOUSE_TABLES
from tidemark.session import current_version, publish

REPORT_SCHEMA = "request_id bigint, table_id string, outcome string, rows_loaded bigint, rows_after bigint"
LOG_SCHEMA = f"{REPORT_SCHEMA}, path string"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, tables: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(WAREHOUSE_TABLES if tables is None else tables)

    def log(self) -> DataFrame:
        """One row per load request applied so far; ``path`` is set while its rows are in the table."""
        version = current_version(self.spark, f"{self.root}/_loads")
        if version is None:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(version)

    def counts(self) -> DataFrame:
        """``table_id, table_rows`` of every table with loads."""
        return self.log().where("path IS NOT NULL").groupBy("table_id").agg(F.sum("rows_loaded").alias("table_rows"))

    def count(self, table_id: str) -> int:
        """Total rows of the table."""
        found = self.counts().where(F.col("table_id") == table_id).first()
        return int(found["table_rows"]) if found else 0

    def read(self, table_id: str) -> DataFrame:
        """The table's rows; an empty table if nothing was ever loaded."""
        live = self.log().where((F.col("table_id") == table_id) & F.col("path").isNotNull())
        folders = [r["path"] for r in live.select("path").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], self.tables[table_id])
        return self.spark.read.schema(self.tables[table_id]).parquet(*folders)

    def stage(self, table_id: str, rows: DataFrame) -> str:
        """Writes rows for a table to a new folder, which belongs to no table yet."""
        path = f"{self.root}/{table_id.replace('.', '/')}/{uuid.uuid4().hex}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.tables[table_id].fields]).write.parquet(path)
        return path

    def commit(self, loads: DataFrame, replaced: DataFrame) -> None:
        """Adds loads to the log; tables in ``replaced`` (column ``table_id``) drop what they held before."""
        dropped = replaced.select("table_id", F.lit(True).alias("dropped"))
        kept = self.log().join(dropped, "table_id", "left").withColumn("path", F.when(F.col("dropped").isNull(), F.col("path")))
        columns = ["request_id", "table_id", "outcome", "rows_loaded", "rows_after", "path"]
        publish(kept.select(*columns).union(loads.select(*columns)), f"{self.root}/_loads")

    def load(self, table_id: str, rows: DataFrame, load_id: int, replace: bool) -> int:
        """Appends ``rows`` (or replaces the table with them); returns the table's rows afterwards."""
        path = self.stage(table_id, rows)
        added = self.spark.read.schema(self.tables[table_id]).parquet(path).count()
        after = added + (0 if replace else self.count(table_id))
        loaded = self.spark.createDataFrame([(int(load_id), table_id, "loaded", added, after, path)], LOG_SCHEMA)
        self.commit(loaded, loaded.where(F.lit(replace)))
        return after
