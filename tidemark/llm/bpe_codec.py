"""Byte-pair ids of whole texts, and the texts that those ids decode to."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_bpe import word_level


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: str, digests: bool) -> Iterator[pa.RecordBatch]:
    encoder, names = word_level(vocabulary)
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            counts, ids, texts = [], [], []
            for found in encoder.texts(part.column(1).to_pylist()):
                text = " ".join(map(names.__getitem__, found.tolist())).encode()
                row = found.astype("<u4").tobytes()
                counts.append(len(found))
                ids.append(hashlib.sha256(row).hexdigest() if digests else row)
                texts.append(hashlib.sha256(text).hexdigest() if digests else text.decode())
            kind = pa.string() if digests else pa.binary()
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(ids, kind), pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])


def encode_and_decode(documents: DataFrame, vocabulary: str, digests: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (unsigned 32-bit, little-endian) and ``decoded`` of every whole text.

    ``vocabulary`` is a file of the ``tokenizers`` library with word ends. Decoding
    joins the ids' strings with spaces, as that library does for a vocabulary without
    a decoder. With ``digests`` both results are SHA-256 in lowercase hex. A null or
    blank text has no ids.
    """
    kind = "string" if digests else "binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda x: _encode(x, vocabulary, digests), f"doc_id long, n_tokens long, ids {kind}, decoded string")
