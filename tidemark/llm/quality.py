"""Quality rules for whole texts: counts of words, symbols and repeats, and n-gram perplexity.

Character trigrams of all documents, labelled or not, make one Kneser-Ney model. Texts
are dealt into blocks, and each block is joined with the model's rows for its own
trigrams. A document passes if its perplexity lies within its language's band around the
median, whose width follows from how much the language's texts differ, the short ones more than the long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import kneser_ney as kn
from tidemark.llm import shingles as sh
from tidemark.llm.staging import staged

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Half the width of a language's perplexity band, in typical deviations from its median.
BAND = 5
#: The least typical deviation, in bits for a single character: prose varies that much by chance.
LEAST_SPREAD = 1.0
#: A mean over more characters than this is taken to be no steadier.
STEADY_CHARS = 4000
#: Characters of text that are scored together, on average.
BLOCK_CHARS = 8_000_000

_COLUMNS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "model", "perplexity"]
_SCHEMA = pa.schema([*((x, pa.int64()) for x in _COLUMNS[:6]), ("model", pa.string()), ("perplexity", pa.float64())])

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _total(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many marks lie between consecutive edges."""
    before = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[edges]
    return before[1:] - before[:-1]


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    starts, ends = sh.word_spans(data, offsets)
    firsts = np.searchsorted(starts, offsets)
    n_words = np.diff(firsts)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    breaks = np.concatenate([[-1], np.flatnonzero(data == 10), [len(data)]])
    line = np.searchsorted(breaks, starts)
    opens = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    line_owner = owner[opens]
    lines = np.maximum(breaks[line[opens] - 1] + 1, offsets[line_owner]), np.minimum(breaks[line[opens]], offsets[line_owner + 1])
    hashes, line_hashes = sh.span_hashes(data, False, (starts, ends), lines)
    salt = sh.mix(np.arange(len(n_words), dtype=np.uint64))
    repeated = pd.Series(line_hashes ^ salt[line_owner]).duplicated().to_numpy()

    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        window = sh.mix(sum(hashes[inside + i] * _PLACES[i] for i in range(3))) ^ salt[owner[inside]]
        again = inside[pd.Series(window).duplicated(keep=False).to_numpy()]
        for i in range(3):
            covered[again + i] = True
    visible = ((data & 0xC0) != 0x80) & ~sh.WHITE[data]
    return [n_words, _total(visible, offsets), _total(_SYMBOL[data], offsets), np.bincount(line_owner, repeated, len(n_words)).astype(np.int64), _total(covered, firsts)]


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of all texts in order, and where each text's begin (and the end)."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    edges = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    inside = np.ones(max(0, len(points) - 2), bool)
    for edge in (edges[1:-1] - 1, edges[1:-1] - 2):
        inside[edge[(edge >= 0) & (edge < len(inside))]] = False
    return kn.grams(points)[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(edges, len(inside))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each trigram in each chunk of texts."""
    for batch in batches:
        for _, data, offsets in sh.chunks(batch.column("text")):
            codes, distinct = pd.factorize(_characters(data, offsets)[0])
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(np.bincount(codes, minlength=len(distinct)))], ["gram", "n"])


def _needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct trigrams of each block of texts, some of them repeated."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for block in np.unique(blocks).tolist():
            for _, data, offsets in sh.chunks(batch.column("text").take(pa.array(np.flatnonzero(blocks == block)))):
                distinct = pd.unique(_characters(data, offsets)[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), block)), pa.array(distinct)], ["block", "gram"])


def _score(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Counts and perplexity of a block's texts.

    ``known`` has the model's rows for all of their trigrams; sorted by trigram, they are looked up by binary search.
    """
    order = np.argsort(known.column("gram").to_numpy())
    table, bits = known.column("gram").to_numpy()[order], known.column("bits").to_numpy()[order]
    found = []
    for batch in texts.to_batches():
        for row, data, offsets in sh.chunks(batch.column("text")):
            grams, edges = _characters(data, offsets)
            total = np.concatenate([[0], np.cumsum(bits[np.searchsorted(table, grams)])]) if len(grams) else np.zeros(1)
            sizes = np.diff(edges)
            mean = (total[edges[1:]] - total[edges[:-1]]) / np.maximum(sizes, 1)
            own = batch.slice(row, len(sizes))
            found.append(pa.RecordBatch.from_arrays([own.column("doc_id"), *map(pa.array, _measure(data, offsets)), own.column("lang"), pa.array(2**mean, mask=sizes == 0)], _COLUMNS))
    return pa.Table.from_batches(found, _SCHEMA)


def quality(documents: DataFrame) -> DataFrame:
    """Counts, perplexity and verdict of each document.

    ``documents`` has ``doc_id``, ``text`` and ``lang``. ``base_failed`` marks texts with
    fewer than 50 words or with over half of their words in repeated three-word windows;
    ``kept`` is false for those and for texts outside the perplexity band of their language,
    which ``model`` names. Texts without a label share a band. A null text has no words and
    fails.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.col("lang").cast("string"))
    counts = staged(texts.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "n-grams")
    model = staged(kn.model(counts), "model")
    blocks = int((counts.agg(F.sum("n")).first()[0] or 0) // BLOCK_CHARS) + 1
    # Both uses of the dealt texts share one shuffle.
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).repartition("block")
    known = dealt.mapInArrow(_needed, "block long, gram long").distinct().join(model, "gram")
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, model string, perplexity double"
    failed = F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")
    scored = staged(dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score, schema).withColumn("base_failed", failed), "quality")
    return _judged(scored)


def _judged(scored: DataFrame) -> DataFrame:
    """Adds ``kept``: whether a text passed the base rules and lies within its language's band.

    Deviations of the logarithm count times the root of the text's length, as a mean over n characters varies by
    1 / sqrt(n). The fewer texts a language has, the less they say about its spread, and the wider is its band.
    """
    bits = F.log2("perplexity")
    passed = scored.filter("NOT base_failed")
    middle = passed.groupBy(F.col("model").alias("of")).agg(F.percentile_approx(bits, 0.5, 10_000).alias("median"), F.count("*").alias("texts"))

    def deviations(rows: DataFrame) -> DataFrame:
        far = F.abs(bits - F.col("median")) * F.sqrt(F.least("word_chars", F.lit(STEADY_CHARS)))
        return rows.join(middle, F.col("model").eqNullSafe(F.col("of")), "left").withColumn("far", far)

    spread = deviations(passed).groupBy(F.col("of").alias("spread_of")).agg(F.percentile_approx("far", 0.5, 10_000).alias("spread"))
    most = BAND * (1 + 10 / F.sqrt("texts")) * F.greatest("spread", F.lit(LEAST_SPREAD))
    found = deviations(scored).join(spread, F.col("of").eqNullSafe(F.col("spread_of")), "left")
    return found.select(*scored.columns, (~F.col("base_failed") & F.coalesce(F.col("far") <= most, F.lit(True))).alias("kept"))
