"""Documents packed into as few token sequences of fixed length as can be found.

Pieces of equal length are interchangeable, so the search works on the number of
pieces of each length, a table no longer than a sequence, whatever the size of the
collection. Its result is a list of fillings, each used a number of times; the
pieces then take their places in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import pieces
from tidemark.llm.staging import staged

#: Fillings looked at before the search settles for the best plan so far; see ``plan``.
STEPS = 2_000

Filling = tuple[int, tuple[int, ...]]


@dataclass(frozen=True)
class Plan:
    """``fillings`` are (times used, lengths); no plan has fewer than ``least`` sequences."""

    fillings: list[Filling]
    least: int

    @property
    def sequences(self) -> int:
        return sum(times for times, _ in self.fillings)


def _sums(counts: np.ndarray, room: int) -> tuple[list[int], list[int]]:
    """The lengths with pieces left, and for each the totals up to ``room`` that it and shorter ones can make, as bits."""
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    reach, found, mask = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        copies, step = min(int(counts[length]), room // length), 1
        while copies:
            step = min(step, copies)
            reach |= (reach << (step * length)) & mask
            copies -= step
            step *= 2
        found.append(reach)
    return lengths, found


def _fillings_of(total: int, counts: np.ndarray, lengths: list[int], sums: list[int]) -> Iterator[tuple[int, ...]]:
    """All sets of pieces that make exactly ``total``, those with the longest pieces first."""
    stack: list[tuple[int, int, int, tuple[int, ...]]] = [(total, len(lengths) - 1, 0, ())]
    while stack:
        left, i, used, chosen = stack.pop()
        if not left:
            yield chosen
            continue
        while i >= 0 and sums[i] >> left & 1:
            length = lengths[i]
            if length <= left and used < counts[length] and sums[i] >> (left - length) & 1:
                stack.append((left, i - 1, 0, chosen))
                stack.append((left - length, i, used + 1, (*chosen, length)))
                break
            i, used = i - 1, 0


def _dominated(filling: tuple[int, ...], waste: int, left: int) -> bool:
    """Whether a piece of ``left``, as bits, could replace pieces of the filling that fit into its place.

    Whatever is then done with the longer piece can be done with the shorter ones, so a plan with the
    filling is never better than one with the exchange.
    """
    single = several = 0
    for length in filling:
        several |= (several | single) << length
        single |= 1 << length
    # Each total, and all up to ``waste`` more; a single piece only gives way to a longer one.
    for bits, most in ((several, waste), (single << 1, waste - 1)):
        if most < 0:
            continue
        reach, width = bits, 1
        while width <= most:
            step = min(width, most + 1 - width)
            reach |= reach << step
            width += step
        if reach & left:
            return True
    return False


def _fillings(counts: np.ndarray, room: int, slack: int) -> Iterator[tuple[int, ...] | None]:
    """The undominated ways to fill ``room`` that waste at most ``slack``, least waste first; None for each other one."""
    lengths, sums = _sums(counts, room)
    reach = sums[-1] if sums else 1
    for waste in range(min(slack, room) + 1):
        if reach >> (room - waste) & 1:
            for filling in _fillings_of(room - waste, counts, lengths, sums):
                left = sum(1 << x for x in lengths if counts[x] > filling.count(x))
                fits = left & ((1 << (waste + 1)) - 1)
                yield None if fits or _dominated(filling, waste, left) else filling


def _longest(counts: np.ndarray) -> np.ndarray:
    """For each room, the longest length with pieces left that fits."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def _times(counts: np.ndarray, filling: tuple[int, ...]) -> int:
    return min(int(counts[x]) // filling.count(x) for x in set(filling))


def _best_fit(counts: np.ndarray) -> list[Filling]:
    """Each sequence takes the longest piece left, then always the longest that still fits."""
    counts, plan = counts.copy(), []
    while counts.any():
        filling, room = [], len(counts) - 1
        left = counts.copy()
        while length := int(_longest(left)[room]):
            filling.append(length)
            left[length] -= 1
            room -= length
        times = _times(counts, tuple(filling))
        for x in filling:
            counts[x] -= times
        plan.append((times, tuple(filling)))
    return plan


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no plan can undercut.

    For each size k, pieces longer than ``capacity - k`` stand alone and other pieces over
    half the capacity need a sequence each; what shorter pieces of k or more exceed of the
    room beside those needs further sequences.
    """
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    half = capacity // 2
    k = np.arange(1, half + 1)
    large = number[capacity] - number[half]
    beside = (number[capacity - k] - number[half]) * capacity - (total[capacity - k] - total[half])
    rest = total[half] - total[k - 1] - beside
    return int(large + np.maximum(0, -(-rest // capacity)).max(initial=0))


def _choices(counts: np.ndarray, slack: int) -> Iterator[Filling | None]:
    """How to go on from the pieces left: fillings around the longest, each as often as it can, then less often."""
    capacity = len(counts) - 1
    longest = int(np.flatnonzero(counts)[-1])
    others = counts.copy()
    others[longest] -= 1
    for rarer in (False, True):
        for filling in _fillings(others, capacity - longest, slack):
            if filling is None:
                yield None
                continue
            whole = (longest, *filling)
            most, waste = _times(counts, whole), capacity - longest - sum(filling)
            if waste:
                most = min(most, max(1, slack // waste))
            yield from ((times, whole) for times in (range(most - 1, 0, -1) if rarer else [most]))


def plan(counts: np.ndarray, steps: int | None = STEPS) -> Plan:
    """Fillings that hold ``counts[n]`` pieces of each length n in few sequences.

    Branch and bound by bin completion: the longest piece left is put into a sequence with
    every undominated set of others in turn. The best-fit plan is the first incumbent; a branch ends when its
    pieces need as many sequences as the incumbent has. The search ends when no shorter plan is possible. That
    can take very long, so it also ends after ``steps`` fillings, with the best plan so far; with None it goes on until
    the plan is proven shortest.
    """
    capacity = len(counts) - 1
    best = _best_fit(counts)
    size, least = sum(x for x, _ in best), least_sequences(counts)
    lengths = np.arange(len(counts))

    def slack(left: np.ndarray, used: int) -> int:
        return (size - 1 - used) * capacity - int((lengths * left).sum())

    stack: list[tuple[np.ndarray, int, Filling | None, Iterator[Filling | None]]] = []
    if size > least:
        stack.append((counts, 0, None, _choices(counts, slack(counts, 0))))
    taken = 0
    while stack and size > least and (steps is None or taken < steps):
        left, used, _, choices = stack[-1]
        taken += 1
        choice = next(choices, False)
        if choice is False:
            stack.pop()
        if not choice:
            continue
        times, filling = choice
        after = left.copy()
        for x in filling:
            after[x] -= times
        used += times
        if not after.any():
            if used < size:
                best, size = [*(x[2] for x in stack[1:]), choice], used
        elif used + least_sequences(after) < size and slack(after, used) >= 0:
            stack.append((after, used, choice, _choices(after, slack(after, used))))
    return Plan(best, size if not stack or size == least else least)


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, end = pieces.byte_level(vocabulary), np.array([end_id], np.uint32)
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            rows: list[tuple] = []
            for key, found in zip(part.column(0).to_pylist(), encoder.texts(part.column(1).to_pylist()), strict=True):
                ids = np.concatenate([found, end]).astype("<u4")
                first = len(ids) - (len(ids) - 1) // capacity * capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(key, i, a, b - a, zlib.crc32(ids[a:b]), *([ids[a:b].tobytes()] if with_ids else [])) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: len(columns)]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])


def _place(batches: Iterator[pa.RecordBatch], fillings: list[Filling], capacity: int) -> Iterator[pa.RecordBatch]:
    """Gives the n-th piece of a length the n-th place that the plan has for that length."""
    times = np.array([x for x, _ in fillings], np.int64)
    first = np.cumsum(times) - times
    places: dict[int, list[tuple[int, int, int]]] = {}
    for i, (_, filling) in enumerate(fillings):
        offset = 0
        for length in filling:
            places.setdefault(length, []).append((int(times[i]), int(first[i]), offset))
            offset += length
    tables = {x: np.array(rows, np.int64).T for x, rows in places.items()}
    for batch in batches:
        lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            many, begin, inside = tables[int(length)]
            after = np.cumsum(many)
            place = np.searchsorted(after, ranks[own], "right")
            sequence[own] = begin[place] + ranks[own] - (after - many)[place]
            offset[own] = inside[place]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack(documents: DataFrame, vocabulary: str, end_id: int, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence of ``capacity`` tokens.

    Each whole text is encoded with a byte-level vocabulary file and followed by
    ``end_id``. Only longer documents are cut, so that all pieces but the first are
    full. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. ``with_ids`` adds the tokens themselves: ``ids``, as
    little-endian unsigned 32-bit integers. The pieces of one ``sequence_id``, joined by
    ``offset``, are a training sequence. A null text is empty and still has its end id; an
    empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    columns = ["doc_id long", "piece int", "start long", "length long", "ids_crc32 long", *(["ids binary"] if with_ids else [])]
    cut = staged(rows.mapInArrow(lambda x: _cut(x, vocabulary, end_id, capacity, with_ids), ", ".join(columns)), "pieces")
    salts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = cut.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    fillings = plan(counts).fillings
    before = sizes.select("length", "salt", (F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("own", own).join(before, ["length", "salt"])
    ranked = ranked.select(*cut.columns, (F.col("own") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(lambda x: _place(x, fillings, capacity), ", ".join([*columns, "sequence_id long", "offset long"]))
