"""Prepares a text collection for training: filter, identify, deduplicate, mask and pack.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it
kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language_id, near_dedup, packing, personal_data, quality
from tidemark.llm.jobs import vocabulary
from tidemark.llm.staging import staged


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose ids are in ``verdicts``, as often as they occur in ``docs``."""
    return docs.join(verdicts.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short, too repetitive or unlike any language of the collection."""
    return _kept(docs, quality.quality(docs).filter("kept"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a recognisable language and labels the rest with the predicted one.

    If no document has a label to learn from, all with a letter are kept and ``lang`` stays null.
    """
    return language_id.labelled(docs, language_id.train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies, and one row of each document."""
    return _kept(docs, near_dedup.near_duplicates(docs).filter("kept")).dropDuplicates(["doc_id"])


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by labels and brings ``n_chars`` up to date."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 2048; ``ids`` holds them, ready for training."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"), end_id=0, with_ids=True)


STAGES = [
    ("quality rules", good_quality),
    ("language ID", known_language),
    ("near-duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
