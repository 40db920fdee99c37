"""Language identification with a string kernel.

A text is represented by which character n-grams of one to three bytes it holds at
all (a blended spectrum). The kernel of two texts is the cosine of those sets. A
bounded labelled sample gives the landmarks of a Nyström approximation and the rows
of a one-versus-rest kernel ridge regression. As the kernel is linear in the sets, the
landmarks' weights fold into one matrix, and a batch is scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import shingles as sh

#: Labelled documents that the classifier learns from, spread evenly over the languages.
SAMPLE = 4000
LANDMARKS = 512
RIDGE = 1e-3
#: Size of the hashed n-gram space.
WIDTH = 1 << 14
UNKNOWN = "und"

_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[65:91] += 32
_LETTER[:65][[i for i in range(65) if i != 32]] = 32
_LETTER[[*range(91, 97), *range(123, 128)]] = 32


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: 1 for each n-gram that it holds. Case, digits and punctuation do not count."""
    found = np.zeros((len(offsets) - 1, WIDTH), np.float32)
    letters = _LETTER[data]
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        own = letters[start:end]
        key = own
        found[row, key] = 1
        for size in (2, 3):
            if len(own) < size:
                break
            key = key[:-1] * np.uint32(256) + own[size - 1 :]
            found[row, (key * np.uint32(2654435761)) >> np.uint32(18)] = 1
    return found


@dataclass(frozen=True)
class Classifier:
    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, packed: np.ndarray, labels: list[str]) -> Classifier:
        """Kernel ridge regression on the landmarks' Nyström features; ``packed`` has a bit per n-gram."""

        def units(rows: np.ndarray) -> np.ndarray:
            sets = np.unpackbits(rows, axis=1).astype(np.float32)
            return sets / np.sqrt(np.maximum(1, sets.sum(axis=1, keepdims=True)))

        languages = sorted(set(labels))
        marks = units(packed[np.linspace(0, len(packed) - 1, min(LANDMARKS, len(packed))).astype(int)])
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        use = values > 1e-6 * values.max()
        project = vectors[:, use] / np.sqrt(values[use])
        features = np.vstack([units(packed[i : i + 200]) @ marks.T for i in range(0, len(packed), 200)]) @ project
        targets = (np.array(labels)[:, None] == np.array(languages)).astype(np.float64)
        fitted = np.linalg.solve(features.T @ features + RIDGE * len(packed) * np.eye(features.shape[1]), features.T @ targets)
        return cls(languages, (marks.T @ (project @ fitted)).astype(np.float32))

    def predict(self, sets: np.ndarray) -> tuple[list[str], np.ndarray]:
        scores = sets @ self.weights / np.maximum(1, np.sqrt(sets.sum(axis=1, keepdims=True)))
        best = scores.argmax(axis=1)
        return [self.languages[x] for x in best], np.clip(scores.max(axis=1), 0, 1).astype(np.float64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in sh.chunks(batch.column(1)):
            for start in range(0, len(offsets) - 1, 200):
                part = offsets[start : start + 201]
                bits = np.packbits(presence(data, part).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row + start, len(bits)), pa.array([x.tobytes() for x in bits], pa.binary())], ["lang", "grams"])


def _predict(batches: Iterator[pa.RecordBatch], classifier: Classifier | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in sh.chunks(batch.column(1)):
            for start in range(0, len(offsets) - 1, 200):
                part = offsets[start : start + 201]
                size = len(part) - 1
                names, scores = classifier.predict(presence(data, part)) if classifier else ([UNKNOWN] * size, np.zeros(size))
                lettered = batch.column(2).slice(row + start, size).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row + start, size), pa.array([x if y else UNKNOWN for x, y in zip(names, lettered, strict=True)]), pa.array(np.where(lettered, scores, 0.0))],
                    ["doc_id", "lang_pred", "score"],
                )


def train(labelled: DataFrame) -> Classifier | None:
    """Learns from ``text`` and ``lang`` of at most ``SAMPLE`` rows of ``labelled``; none if no row has both."""
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    # Exponential keys scaled by a language's size draw as many rows from a rare language as from a common one.
    draw = -F.log((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) + 1) / F.lit(1 << 30)) * F.col("n")
    chosen = rows.select("doc_id", "lang").join(sizes, "lang").select("doc_id", draw.alias("key")).orderBy("key", "doc_id").limit(SAMPLE)
    sample = rows.join(chosen.hint("broadcast"), "doc_id", "left_semi").select("lang", "text").mapInArrow(_pack, "lang string, grams binary").toArrow()
    if not len(sample):
        return None
    packed = np.frombuffer(b"".join(sample.column("grams").to_pylist()), np.uint8).reshape(len(sample), -1)
    return Classifier.fit(packed, sample.column("lang").to_pylist())


def predict(documents: DataFrame, classifier: Classifier | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Only the text counts. A null text or one without a letter gives ``und`` and 0.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("lettered", F.col("text").rlike(r"\p{L}"))
    return rows.mapInArrow(lambda x: _predict(x, classifier), "doc_id long, lang_pred string, score double")


def _label(batches: Iterator[pa.RecordBatch], classifier: Classifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, lang = batch.schema.get_field_index("text"), batch.schema.get_field_index("lang")
        found: list[str] = []
        for _, data, offsets in sh.chunks(batch.column(text)):
            for start in range(0, len(offsets) - 1, 200):
                found += classifier.predict(presence(data, offsets[start : start + 201]))[0]
        yield batch.set_column(lang, batch.schema.field(lang), pa.array(found, batch.schema.field(lang).type))


def labelled(documents: DataFrame, classifier: Classifier | None) -> DataFrame:
    """The rows of ``documents`` whose text has a letter, with the predicted language in ``lang``.

    Every such row comes out once, repeated ones too; other columns stay. Without a
    classifier ``lang`` stays as it is.
    """
    lettered = documents.filter(F.col("text").rlike(r"\p{L}"))
    return lettered if classifier is None else lettered.mapInArrow(lambda x: _label(x, classifier), documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def identify(documents: DataFrame) -> DataFrame:
    """Predictions for all documents by a classifier trained on those not held out, with ``held_out``."""
    classifier = train(documents.filter(~held_out()))
    return predict(documents, classifier).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
