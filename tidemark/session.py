"""Session-level helpers: the shared work folder and staged publishing.

Jobs that write tables (clean bars, warehouse loads, published outputs) put
them under the folder named by the session's ``spark.checkpoint.dir``, which
on a cluster is a shared file system every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION = "version-"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if none is configured."""
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a shared folder"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, folder = _fs(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []


def _versions(spark: SparkSession, target: str) -> dict[int, bool]:
    """Number of each version of a published dataset, and whether it was written completely."""
    fs, _ = _fs(spark, target)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {
        int(x.removeprefix(VERSION)): bool(fs.exists(jvm_path(f"{target}/{x}/_SUCCESS")))
        for x in list_names(spark, target) if x.startswith(VERSION)
    }


def current_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the latest complete version of a published dataset; None if there is none."""
    target = target.rstrip("/")
    complete = [n for n, done in _versions(spark, target).items() if done]
    return f"{target}/{VERSION}{max(complete):08d}" if complete else None


def publish(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> DataFrame:
    """Writes ``df`` as the next version of the dataset at ``target`` and returns it.

    A version counts once its write has committed, which Spark marks by the
    last file it adds; until then, and if the write fails, readers get the
    version before. Nothing is deleted, so ``df`` may read ``target`` itself.
    Earlier versions stay until the owner of the folder removes them.
    """
    spark, target = df.sparkSession, target.rstrip("/")
    path = f"{target}/{VERSION}{max(_versions(spark, target), default=0) + 1:08d}"
    df.write.format(fmt).options(**options).partitionBy(*partition_by or []).save(path)
    return spark.read.format(fmt).options(**options).schema(df.schema).load(path)


def table_target(spark: SparkSession, name: str) -> str:
    """Where a job publishes the table ``name``: one place for all runs."""
    return f"{checkpoint_dir(spark)}/tidemark/tables/{name}"
