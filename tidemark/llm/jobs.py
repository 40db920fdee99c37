"""One function per job over text collections: ``(spark, data_dir)`` to a DataFrame.

A data directory holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``embeddings.parquet`` (vec_id, embedding). Vocabulary files lie in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe_codec, language_id, licenses, near_dedup, packing, personal_data, secrets, token_files, unigram_counts, vector_join
from tidemark.llm import quality as rules
from tidemark.session import new_work_dir


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return near_dedup.near_duplicates(_documents(spark, data_dir))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids to compressed files, reads them back, and returns place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write(_documents(spark, data_dir), path, vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.read(spark, path).drop("ids")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, payment cards and phone numbers, disguised ones too."""
    return personal_data.find(_documents(spark, data_dir))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys, by pattern and by how random they look."""
    return secrets.find(_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text that they decode to."""
    found = bpe_codec.encode_and_decode(_documents(spark, data_dir), vocabulary("word_bpe_49k.json"), digests=True)
    return found.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts, perplexity and verdict of each document."""
    return rules.quality(_documents(spark, data_dir))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document under a unigram vocabulary."""
    return unigram_counts.token_counts(_documents(spark, data_dir), vocabulary("piece_bpe_32k.model"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces placed in as few 2048-token sequences as can be found."""
    return packing.pack(_documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), end_id=0)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.95."""
    return vector_join.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out of training."""
    return language_id.identify(_documents(spark, data_dir))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents state, name or link to."""
    return licenses.summary(licenses.scan(_documents(spark, data_dir)))
