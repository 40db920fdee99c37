"""Periodic runs of words: passages that a faulty extraction or generation repeats over and over.

Each text is a task's own work: its words become a grammar (see ``repair``), runs are looked
for once around each symbol's boundary, and so the work grows with a long text about as n log n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import repair
from tidemark.llm import shingles as sh

#: Least words and periods of a run.
WORDS, PERIODS = 24, 3

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def text_runs(words: list[bytes], least: int, times: int) -> np.ndarray:
    """Rows of start, end and period of the runs in a list of words."""
    known: dict[bytes, int] = {}
    return repair.periodic_runs(np.array([known.setdefault(x, len(known)) for x in words], np.int64), least, times)


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    return [x for x, inside in zip(words, np.cumsum(edges).tolist(), strict=False) if not inside]


def _find(batches: Iterator[pa.RecordBatch], least: int, times: int) -> Iterator[pa.RecordBatch]:
    # Words one period apart agree over all of a run but one period, so a text with a run repeats this many words.
    repeated = max(1, -(-least * (times - 1) // times))
    for batch in batches:
        for row, data, offsets in sh.chunks(batch.column(1)):
            hashes, firsts = sh.words(data, offsets, fold_case=False)
            runs, texts = [], []
            for i, distinct in enumerate(sh.shingles(hashes, firsts, repeated)):
                words = data[offsets[i] : offsets[i + 1]].tobytes().split()
                found = np.empty((0, 3), np.int64)
                if len(words) >= least and len(distinct) <= len(words) - repeated:
                    found = text_runs(words, least, times)
                runs.append([{"start": s, "length": e - s, "period": p} for s, e, p in found.tolist()])
                texts.append(b" ".join(_collapsed(words, found) if len(found) else words))
            ids = batch.column(0).slice(row, len(runs))
            yield pa.RecordBatch.from_arrays([ids, pa.array(runs, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def find(documents: DataFrame, least: int = WORDS, times: int = PERIODS) -> DataFrame:
    """The periodic runs of each whole ``text``, and the text without the repetition.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of at least
    ``least`` words that repeats its smallest period ``times`` times or more (3 at least) and that
    no neighbouring word continues. Returns ``doc_id``, ``runs`` (``start``, ``length`` and ``period``,
    by start, then period) and ``collapsed``: the words, joined by one space, without those that lie in a run
    after its first period. Runs may overlap. A null or blank text has no runs and an empty
    ``collapsed``; repeated rows come out as often as they occur.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(lambda x: _find(x, least, times), schema)


def report(found: DataFrame) -> DataFrame:
    """One line per document of ``find``: number of runs, the run with the most periods, and digests.

    That run is ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in thousandths, rounded down); of
    equals the first, then the one with the smallest period. Without a run they are null.
    """
    most = F.expr("aggregate(runs, runs[0], (best, x) -> if(x.length * best.period > best.length * x.period, x, best))")
    most = F.when(F.size("runs") > 0, most)
    lines = F.expr("concat_ws('', transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\\n')))")
    rows = found.withColumn("most", most)
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
