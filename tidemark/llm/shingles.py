"""Words and word shingles of whole texts, hashed with array operations.

The functions work on the UTF-8 buffer of an Arrow string column, so no text
becomes a Python object. A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is a chunk of its own.
CHUNK_BYTES = 2_000_000

_rng = np.random.default_rng(20240229)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64, kept for the next chunk."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows, whole texts at a time; a null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where all words start and end; no word crosses from one text into the next."""
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(WHITE[data], out=solid[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1] | edge[1:]
    end[:-1] &= ~solid[1:] | edge[1:]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def span_hashes(data: np.ndarray, fold_case: bool, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """A hash of the bytes of each span, for each pair of starts and ends."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * _power(_BASE, len(data)), out=total[1:])
    back = _power(_INVERSE, len(data) + 1)
    return [mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64)) for starts, ends in spans]


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each text (and the end)."""
    spans = word_spans(data, offsets)
    return span_hashes(data, fold_case, spans)[0], np.searchsorted(spans[0], offsets)


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has one shingle, its whole sequence;
    a text without words has none.
    """
    placed = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for place in range(size):
        placed += hashes[place : place + len(placed)] * _PLACES[place]
    placed = mix(placed)
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if end - first >= size:
            found = np.sort(placed[first : end - size + 1])
            distinct = np.empty(len(found), bool)
            distinct[0] = True
            np.not_equal(found[1:], found[:-1], out=distinct[1:])
            yield found[distinct]
        elif end > first:
            short = (hashes[first:end] * _PLACES[: end - first]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(end - first)], np.uint64))
        else:
            yield np.empty(0, np.uint64)
