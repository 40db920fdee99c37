"""Headered CSV datasets: export with staging, typed import that fails fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.session import current_version, publish

CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "", "dateFormat": "yyyy-MM-dd",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads a headered CSV dataset, or its latest version if it was exported; an empty field is NULL.

    With a schema, a value that does not parse raises (FAILFAST) instead of
    becoming NULL; without one, types are inferred.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    path = current_version(spark, path) or path
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("mode", "FAILFAST").csv(path)


def csv_export(df: DataFrame, path: str) -> DataFrame:
    """Replaces the CSV dataset at ``path`` with ``df`` as a new version.

    Spark writes one headered part file per partition; readers take the
    folder as one file. Nothing is funnelled through a single task.
    """
    return publish(df, path, fmt="csv", **CSV_OPTIONS)
