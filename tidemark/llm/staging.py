"""Intermediate results written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then share one computation, read only the columns they need,
    and survive the loss of an executor. The files lie under the folder of
    ``spark.checkpoint.dir``.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
