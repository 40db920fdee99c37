"""Exact join of vectors by cosine similarity, in pairs of blocks.

Distinct vectors are packed into blocks, one row each, and written once. Every block then
meets every other: the tasks read both from the written files, so the vectors are not
copied for the comparison, and what a run writes grows with the table. A pair of blocks is
compared by a matrix product in single precision; cosines too close to the limit for that are computed in double precision.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.staging import staged

#: Vectors in a block at most.
BLOCK = 4000
#: Rounding error of a cosine in single precision for each component, at most.
ROUNDING = 1.2e-7


def _unit(values: np.ndarray, width: int) -> np.ndarray:
    """Unit vectors from the components of vectors of one length."""
    values = np.asarray(values, np.float64).reshape(-1, width)
    # Squares of very small or large components would become 0 or infinite.
    values = values / np.abs(values).max(axis=1, keepdims=True, initial=0)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``id``, ``copies`` and ``vector`` packed into blocks of vectors of one length."""
    waiting: dict[int, list[pa.RecordBatch]] = {}

    def packed(width: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting.pop(width)).combine_chunks()
        columns = [rows.column(x).combine_chunks() for x in ("id", "copies")] + [rows.column("vector").combine_chunks().flatten()]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns]
        return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([width]), *lists], ["block", "width", "ids", "copies", "vectors"])

    for batch in batches:
        widths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for width in np.unique(widths).tolist():
            rows = batch.take(pa.array(np.flatnonzero(widths == width)))
            while len(rows):
                room = BLOCK - sum(map(len, waiting.get(width, [])))
                waiting.setdefault(width, []).append(rows.slice(0, room))
                if len(rows) >= room:
                    yield packed(width)
                rows = rows.slice(room)
    for width in list(waiting):
        yield packed(width)


def _near(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs of unit vectors with a cosine of at least ``least``."""
    single = right.astype(np.float32).T
    slack = ROUNDING * (len(single) + 2)
    for start in range(0, len(left), 500):
        cosines = left[start : start + 500].astype(np.float32) @ single
        a, b = np.divmod(np.flatnonzero(cosines >= least - slack), len(right))
        close = np.flatnonzero(cosines[a, b] < least + slack)
        sure = np.ones(len(a), bool)
        for part in np.array_split(close, len(close) // 100_000 + 1):
            sure[part] = np.einsum("ij,ij->i", left[a[part] + start], right[b[part]]) >= least
        yield a[sure] + start, b[sure]


def _links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between two blocks: how many each linked vector has, and enough of them to keep components."""
    for batch in batches:
        for row in range(len(batch)):
            width = batch.column("width")[row].as_py()
            ids, copies, vectors, others, other_copies, other_vectors = (
                batch.column(x)[row].values.to_numpy(zero_copy_only=False) for x in ("ids", "copies", "vectors", "other_ids", "other_copies", "other_vectors"))
            same = batch.column("block")[row].as_py() == batch.column("other_block")[row].as_py()
            left = _unit(vectors, width)
            right = left if same else _unit(other_vectors, width)
            counts, other_counts = np.zeros(len(ids)), np.zeros(len(others))
            pairs = []
            for a, b in _near(left, right, least):
                apart = ids[a] != others[b]
                a, b = a[apart], b[apart]
                counts += np.bincount(a, other_copies[b], len(ids))
                if not same:  # A block paired with itself holds each link in both directions.
                    other_counts += np.bincount(b, copies[a], len(others))
                pairs.append((a.astype(np.int32), b.astype(np.int32)))
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            label, other = ids.copy(), others.copy()
            while len(a):
                before = label.copy(), other.copy()
                np.minimum.at(label, a, other[b])
                np.minimum.at(other, b, label[a])
                if (before[0] == label).all() and (before[1] == other).all():
                    break
            i, j = np.unique(a), np.unique(b)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids[i], others[j]]), pa.int64()),
                pa.array(np.concatenate([counts[i], other_counts[j]]).astype(np.int64)),
                pa.array(np.concatenate([label[i], other[j]]), pa.int64()),
            ], ["id", "n_links", "other"])


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """The links and the component of each vector.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (array of numbers). Two rows are
    linked if their vectors have one length and a cosine, in double precision, of at least ``cosine``.
    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    vec_id reachable) and ``kept`` (whether it is that row). Null and zero vectors and those
    with null or non-finite components link with nothing. Equal vectors are compared once and counted as often as they occur.
    Repeated rows are links of each other. An empty table gives an empty result.
    """
    # Single-precision components stay so, which halves what is written.
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    values = F.col("embedding").cast(f"array<{kind}>")
    sound = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0), F.lit(False))
    # Adding 0 turns -0.0 into 0.0, so that equal vectors have equal texts.
    plain = F.transform(values, lambda x: x + F.lit(0).cast(kind))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.when(sound, plain).alias("vector"))
    distinct = rows.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    blocks = staged(distinct.mapInArrow(_blocks, f"block string, width long, ids array<long>, copies array<long>, vectors array<{kind}>"), "vector-blocks")

    others = blocks.withColumnsRenamed({x: f"other_{x}" for x in blocks.columns})
    # This kind of join reads both sides where they meet, without a shuffle or a broadcast.
    pairs = blocks.hint("shuffle_replicate_nl").join(others, F.expr("width = other_width AND block <= other_block"))
    found = staged(pairs.mapInArrow(lambda x: _links(x, cosine), "id long, n_links long, other long"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    labels = components(found.filter("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    members = rows.select("id", F.unhex(F.md5(F.col("vector").cast("string"))).alias("key"))
    classes = members.filter("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    known = classes.join(counts, "id", "left").join(labels, "id", "left").select("key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    linked = members.filter("key IS NOT NULL").join(known, "key").select("id", "n_links", "component")
    alone = members.filter("key IS NULL").select("id", F.lit(0).cast("long"), "id")
    result = linked.union(alone).toDF("vec_id", "n_links", "component_id")
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))
