"""Near-duplicate documents by HyperMinHash registers, banding and exact verification.

1. Every text becomes its set of word shingles, and the set 128 compressed
   registers. Texts with equal sets form a class; one representative goes on.
2. Representatives that agree in a whole band of registers share a bucket. Each
   is compared with the bucket's first document: the registers estimate the
   similarity, and pairs near the threshold or above it are counted on full sets.
3. Verified links join into components. Buckets that still hold several
   components are compared in blocks, across components only, so that no link
   is lost and no list of all pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import registers as reg
from tidemark.llm import shingles as sh
from tidemark.llm.components import components
from tidemark.llm.staging import staged

SHINGLE_WORDS = 5
#: Registers in a band: 25 bands find a pair of similarity 0.75 with probability 0.999.
BAND = 5
#: Documents of a bucket compared in one task; larger buckets use several tasks.
BLOCK = 500
#: Standard errors by which an estimate may fall short of the threshold before a pair is dropped.
MARGIN = 4


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in sh.chunks(column):
        hashes, firsts = sh.words(data, offsets, fold_case=True)
        yield from sh.shingles(hashes, firsts, size)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1] * rows.itemsize), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            counts, sums, xors, rows, sets = [], [], [], [], []
            for hashes in _sets(part.column(1), size):
                counts.append(len(hashes))
                sums.append(int(hashes.sum(dtype=np.uint64).view(np.int64)))
                xors.append(int(np.bitwise_xor.reduce(hashes, initial=0).astype(np.uint64).view(np.int64)))
                sets.append(hashes)
                if len(sets) == 200:
                    rows.append(reg.registers(sets))
                    sets = []
            rows.append(reg.registers(sets))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()), pa.array(xors, pa.int64()), _binary(np.vstack(rows))], ["id", "n_shingles", "total", "parity", "registers"])


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            sets = list(_sets(part.column(1), size))
            rows = _binary(reg.registers(sets))
            yield pa.RecordBatch.from_arrays([part.column(0), rows, pa.array([x.tobytes() for x in sets], pa.binary())], ["id", "registers", "hashes"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, reg.BUCKETS)


def _least_agreeing(threshold: float, sizes: np.ndarray) -> np.ndarray:
    """The lowest estimate at which a pair with a smaller set of this size is still verified."""
    return threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / np.minimum(sizes, reg.BUCKETS))


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    joined = np.concatenate([a, b])
    joined.sort()
    common = int(np.count_nonzero(joined[1:] == joined[:-1]))
    return 100 * common >= percent * (len(joined) - common)


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose full sets are similar enough."""
    for batch in batches:
        if not len(batch):
            continue
        agreeing = (_matrix(batch.column("registers_a")) == _matrix(batch.column("registers_b"))).sum(axis=1)
        left = [np.frombuffer(x, np.uint64) for x in batch.column("hashes_a").to_pylist()]
        right = [np.frombuffer(x, np.uint64) for x in batch.column("hashes_b").to_pylist()]
        sizes = np.array([min(len(a), len(b)) for a, b in zip(left, right, strict=True)])
        likely = reg.similarity(agreeing) >= _least_agreeing(percent / 100, sizes)
        linked = [bool(x) and _linked(a, b, percent) for x, a, b in zip(likely, left, right, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _across(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the components that meet in one block of a bucket, at most one for each union."""
    ids, labels = rows.column("id").to_numpy(), rows.column("component").to_numpy()
    matrix = _matrix(rows.column("registers"))
    sets = [np.frombuffer(x, np.uint64) for x in rows.column("hashes").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    root = {int(x): int(x) for x in np.unique(labels)}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    found: list[tuple[int, int]] = []
    for i in range(len(ids) - 1):
        smaller, larger = np.minimum(sizes[i], sizes[i + 1 :]), np.maximum(sizes[i], sizes[i + 1 :])
        estimate = reg.similarity((matrix[i] == matrix[i + 1 :]).sum(axis=1))
        likely = (labels[i + 1 :] != labels[i]) & (100 * smaller >= percent * larger) & (estimate >= _least_agreeing(percent / 100, smaller))
        for j in (np.flatnonzero(likely) + i + 1).tolist():
            one, other = find(int(labels[i])), find(int(labels[j]))
            if one != other and _linked(sets[i], sets[j], percent):
                root[max(one, other)] = min(one, other)
                found.append((int(ids[i]), int(ids[j])))
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def near_duplicates(documents: DataFrame, percent: int = 75, size: int = SHINGLE_WORDS) -> DataFrame:
    """The group of near copies of each document.

    ``documents`` has the columns ``doc_id`` (integer) and ``text``; others are
    ignored. Two documents are linked if their sets of ``size``-word shingles
    (A-Z in lower case) share at least ``percent`` per cent of their union.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable by links) and ``kept`` (whether it is that document). A null or
    blank text has no shingles, links with nothing and is kept. Repeated rows
    are copies of each other. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = staged(texts.mapInArrow(lambda x: _sketch(x, size), "id long, n_shingles long, total long, parity long, registers binary"), "sketches")
    same = ["n_shingles", "total", "parity"]
    # Only sets that several rows share; written first, so that Spark may split the rows of a large class in the join.
    classes = staged(sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "classes")
    found = sketches.join(classes, same, "left").withColumn("first", F.coalesce("first", "id"))
    members = staged(found.select("id", "n_shingles", "first", F.when((F.col("n_shingles") > 0) & (F.col("id") == F.col("first")), F.col("registers")).alias("registers")), "members")

    bands = members.filter("registers IS NOT NULL").select("id", "registers", F.explode(F.sequence(F.lit(0), F.lit(reg.BUCKETS // BAND - 1))).alias("band"))
    bands = bands.select("id", F.xxhash64("band", F.expr(f"substring(registers, {2 * BAND} * band + 1, {2 * BAND})")).alias("bucket"))
    buckets = bands.groupBy("bucket").agg(F.min("id").alias("center"), F.count("*").alias("n")).filter("n > 1")
    # Dealt anew by id, so that no large bucket stays in one file or task and Spark may split it in the join.
    shared = staged(bands.join(buckets, "bucket").repartition("id", "bucket").distinct(), "buckets")

    close = shared.select("id").distinct()
    sets = staged(texts.join(close.hint("shuffle_hash"), "id", "left_semi").mapInArrow(lambda x: _full_sets(x, size), "id long, registers binary, hashes binary").dropDuplicates(["id"]), "sets")
    side = lambda x: sets.select(*[F.col(c).alias(f"{c}_{x}") for c in sets.columns])
    pairs = shared.filter("id != center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(side("a"), F.col("a") == F.col("id_a")).join(side("b"), F.col("b") == F.col("id_b")).drop("id_a", "id_b")
    links = staged(pairs.mapInArrow(lambda x: _verify(x, percent), "a long, b long"), "links")
    labels = components(links)

    labelled = shared.filter("n > 2").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("low < high")
    rows = labelled.select("bucket", "id", "component").join(mixed.select("bucket", "blocks"), "bucket")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = rows.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "component").join(sets, "id")
    more = staged(rows.groupBy("bucket", "low", "high").applyInArrow(lambda x: _across(x, percent), "a long, b long"), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    found = members.join(labels.withColumnRenamed("id", "first"), "first", "left")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "first").alias("component_id")).withColumn("kept", F.expr("doc_id <=> component_id"))
