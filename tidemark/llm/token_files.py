"""Token ids of a text collection in compressed, independently readable blocks.

``write`` makes a folder with two Parquet datasets: ``table`` holds how often
each id occurs in the whole collection, ``blocks`` the ids of consecutive
documents, coded with that table (see ``rans``). Documents lie in ascending order
of their ids: ``part`` and ``block`` give the order of the blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import pieces, rans
from tidemark.llm.staging import staged

#: Ids after which a block ends with its document.
BLOCK_IDS = 1 << 19

_CODED = "n_ids long, words binary, states binary, places binary, checksums binary"
_BLOCKS = f"part int, block int, start long, doc_ids binary, lengths binary, {_CODED}"


def _tokenize(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = pieces.byte_level(vocabulary), np.array([end_id], np.uint32)
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            ids = [np.concatenate([x, end]) for x in encoder.texts(part.column(1).to_pylist())]
            narrow = [x.astype("<u2").tobytes() if int(x.max()) < 1 << 16 else x.astype("<u4").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(len, ids), pa.int64()), pa.array(narrow, pa.binary())], ["doc_id", "n", "ids"])


def _ids(row: bytes, n: int) -> np.ndarray:
    return np.frombuffer(row, "<u2" if len(row) == 2 * n else "<u4")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for row, n in zip(batch.column("ids"), batch.column("n").to_pylist(), strict=True):
            found = np.bincount(_ids(row.as_py(), n))
            if len(found) > len(counts):
                counts = np.pad(counts, (0, len(found) - len(counts)))
            counts[: len(found)] += found
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])


def _encode(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    table, part, block, start = rans.Table.of(counts), TaskContext.get().partitionId(), 0, 0
    documents: list[int] = []
    ids: list[np.ndarray] = []

    def coded() -> pa.RecordBatch:
        found = rans.encode(np.concatenate(ids), table)
        row = {"part": part, "block": block, "start": start, "doc_ids": np.array(documents, "<i8").tobytes(), "lengths": np.array([len(x) for x in ids], "<i8").tobytes()}
        row |= {x.name: getattr(found, x.name) for x in fields(found)}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("n_ids", pa.int64()), *((x, pa.binary()) for x in ("words", "states", "places", "checksums"))]))

    size = 0
    for batch in batches:
        for key, n, row in zip(batch.column("doc_id").to_pylist(), batch.column("n").to_pylist(), batch.column("ids"), strict=True):
            documents.append(key)
            ids.append(_ids(row.as_py(), n))
            size += n
            if size >= BLOCK_IDS:
                yield coded()
                documents, ids, size, block, start = [], [], 0, block + 1, start + size
    if ids:
        yield coded()


def _decode(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = rans.Table.of(counts)
    for batch in batches:
        for row in range(len(batch)):
            values = {x: batch.column(x)[row].as_py() for x in batch.schema.names}
            ids = rans.decode(rans.Block(**{x.name: values[x.name] for x in fields(rans.Block)}), table)
            lengths = np.frombuffer(values["lengths"], "<i8")
            after = np.cumsum(lengths)
            parts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(after - lengths, after, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(values["doc_ids"], "<i8")), pa.array(after - lengths + values["start"]), pa.array(lengths), pa.array([zlib.crc32(x) for x in parts], pa.int64()), pa.array(parts, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
            )


def _counts(table: DataFrame) -> np.ndarray:
    """The frequency table as an array; it has at most as many rows as the vocabulary has ids."""
    rows = table.toArrow()
    counts = np.zeros(max([0, *rows.column("id").to_pylist()]) + 1, np.int64)
    counts[rows.column("id").to_numpy()] = rows.column("n").to_numpy()
    return counts


def write(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encodes every whole ``text`` with a byte-level vocabulary file and writes the ids to ``path``.

    ``end_id`` follows each document. A null text is an empty document; repeated
    doc_ids are documents of their own, next to each other. An empty table gives
    files without blocks.
    """
    rows = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    tokens = staged(rows.mapInArrow(lambda x: _tokenize(x, vocabulary, end_id), "doc_id long, n long, ids binary"), "token-ids")
    tokens.select("n", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).write.parquet(f"{path}/table")
    counts = _counts(documents.sparkSession.read.parquet(f"{path}/table"))
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n", "ids")
    ordered.mapInArrow(lambda x: _encode(x, counts), _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and ``ids`` (unsigned 32-bit, little-endian)."""
    counts = _counts(spark.read.parquet(f"{path}/table"))
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # Blocks know their start within their part, so only the parts' own starts are sent to all: one row for each part.
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")
    return placed.mapInArrow(lambda x: _decode(x, counts), "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
