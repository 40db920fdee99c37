"""Tables that are updated part by part and change in one step.

A table is divided by one column with few values, such as the year. An update writes the new content
of the parts it touches to a folder of its own; then the next version of a small manifest names, for
every part, the folder that holds it. Readers see the table as the latest complete manifest states it, so an
update that fails or stops midway leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import current_version, list_names, publish


class PartedTable:
    """``key`` is an integer column of the rows to write; it is not kept in the files."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str):
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema

    def folders(self) -> dict[int, str]:
        """The folder of each part; empty before the first write. There are as many as the key has values."""
        version = current_version(self.spark, f"{self.root}/manifest")
        if version is None:
            return {}
        return {r["part"]: r["folder"] for r in self.spark.read.schema("part int, folder string").parquet(version).collect()}

    def read(self, parts: set[int] | None = None) -> DataFrame:
        """The rows of all parts, or of those given."""
        paths = [folder for part, folder in self.folders().items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame) -> None:
        """Replaces the content of every part that ``rows`` has a row of; other parts stay as they are."""
        written = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.write.partitionBy(self.key).parquet(written, compression="zstd")
        prefix = f"{self.key}="
        new = {int(x.removeprefix(prefix)): f"{written}/{x}" for x in list_names(self.spark, written) if x.startswith(prefix)}
        folders = sorted((self.folders() | new).items())
        publish(self.spark.createDataFrame(folders, "part int, folder string").coalesce(1), f"{self.root}/manifest")
