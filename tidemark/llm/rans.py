"""Range asymmetric numeral system coding of integer ids with one shared frequency table.

A block interleaves ``LANES`` coders: id ``i`` belongs to lane ``i % LANES``, so one
array operation advances all lanes. Blocks are independent. Every ``SEGMENT``
steps a checkpoint keeps the lanes' states, the place in the word stream and a
checksum of the ids up to the next one, so segments also decode independently.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

PRECISION = 20
LANES = 2048
SEGMENT = 256
_LOW = np.uint64(1 << 31)
_HALF = np.uint64(32)
_BITS = np.uint64(PRECISION)
_MASK = np.uint64((1 << PRECISION) - 1)


@dataclass(frozen=True)
class Table:
    """Share of each id in ``2**PRECISION`` slots; ids that never occur have none."""

    share: np.ndarray
    start: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Table:
        """Shares in proportion to the counts, at least one slot for each id that occurs."""
        slots = 1 << PRECISION
        if np.count_nonzero(counts) > slots // 2:
            raise ValueError(f"more than {slots // 2} different ids")
        share = np.where(counts > 0, np.maximum(1, counts * slots // max(1, counts.sum())), 0).astype(np.int64)
        rest = slots - int(share.sum())
        for i in np.argsort(-share, kind="stable"):
            step = rest if rest > 0 else max(rest, 1 - int(share[i]))
            share[i] += step
            rest -= step
            if not rest:
                break
        start = np.cumsum(share) - share
        return cls(share.astype(np.uint64), start.astype(np.uint64), np.repeat(np.arange(len(share), dtype=np.uint32), share))


@dataclass(frozen=True)
class Block:
    """One encoded run of ids."""

    n_ids: int
    words: bytes
    states: bytes
    places: bytes
    checksums: bytes


def encode(ids: np.ndarray, table: Table) -> Block:
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, np.argmax(table.share), np.int64)
    padded[: len(ids)] = ids
    rows = padded.reshape(steps, LANES)
    share, start = table.share[rows], table.start[rows]
    limit = share << np.uint64(63 - PRECISION)
    state = np.full(LANES, _LOW, np.uint64)
    words: list[np.ndarray] = []
    states: list[np.ndarray] = []
    for step in range(steps - 1, -1, -1):
        full = state >= limit[step]
        words.append(state[full].astype(np.uint32))
        state = np.where(full, state >> _HALF, state)
        whole, part = np.divmod(state, share[step])
        state = (whole << _BITS) + part + start[step]
        if step % SEGMENT == 0:
            states.append(state)
    sizes = np.cumsum([0, *(len(x) for x in reversed(words))])
    checks = [zlib.crc32(np.ascontiguousarray(ids[i : i + SEGMENT * LANES], "<u4")) for i in range(0, len(ids), SEGMENT * LANES)]
    join = lambda x, kind: np.concatenate(x[::-1]).astype(kind).tobytes() if x else b""
    return Block(len(ids), join(words, "<u4"), join(states, "<u8"), sizes[:-1:SEGMENT].astype("<i8").tobytes(), np.array(checks, "<u4").tobytes())


def decode_segment(block: Block, table: Table, segment: int) -> np.ndarray:
    """The ids between one checkpoint and the next; raises ValueError if they are damaged."""
    words = np.frombuffer(block.words, "<u4")
    place = int(np.frombuffer(block.places, "<i8")[segment])
    state = np.frombuffer(block.states, "<u8").reshape(-1, LANES)[segment].astype(np.uint64)
    first = segment * SEGMENT * LANES
    n_ids = min(block.n_ids - first, SEGMENT * LANES)
    found = np.empty((-(-n_ids // LANES), LANES), np.uint32)
    for row in found:
        slot = state & _MASK
        row[:] = ids = table.owner[slot]
        state = table.share[ids] * (state >> _BITS) + slot - table.start[ids]
        short = np.flatnonzero(state < _LOW)
        if place + len(short) > len(words):
            raise ValueError(f"segment {segment} is damaged: it needs more words than there are")
        state[short] = (state[short] << _HALF) | words[place : place + len(short)]
        place += len(short)
    ids = found.reshape(-1)[:n_ids]
    if zlib.crc32(np.ascontiguousarray(ids, "<u4")) != int(np.frombuffer(block.checksums, "<u4")[segment]):
        raise ValueError(f"segment {segment} is damaged: its ids fail their checksum")
    return ids


def decode(block: Block, table: Table) -> np.ndarray:
    """All ids of a block."""
    segments = len(block.checksums) // 4
    return np.concatenate([np.empty(0, np.uint32), *(decode_segment(block, table, i) for i in range(segments))])
