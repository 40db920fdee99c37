"""Grammar compression of a sequence by recursive pairing, and the periodic runs found on the grammar."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np


def pair_up(ids: list[int], first_new: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Re-Pair: the most frequent pair of neighbours becomes a new symbol until no pair occurs twice.

    Returns the symbols that remain and the pair behind each new symbol, which are numbered from
    ``first_new``. Of equally frequent pairs the smallest goes first.
    """
    n = len(ids)
    symbols, after, before = [*ids, -1], list(range(1, n + 2)), list(range(-1, n))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i in range(n - 1):
        places[ids[i], ids[i + 1]].append(i)
    heap = [(-len(x), pair) for pair, x in places.items() if len(x) > 1]
    heapify(heap)
    rules: list[tuple[int, int]] = []
    while heap:
        count, pair = heappop(heap)
        present = [i for i in sorted(set(places.pop(pair, ()))) if symbols[i] == pair[0] and symbols[after[i]] == pair[1]]
        found, free = [], 0
        for i in present:
            if i >= free:  # "a a a" holds the pair "a a" once
                found.append(i)
                free = after[i] + 1
        if len(found) < 2:
            continue
        if heap and -len(found) > heap[0][0]:
            # Other replacements took some places since: another pair may be more frequent now.
            places[pair] = present
            heappush(heap, (-len(found), pair))
            continue
        new = first_new + len(rules)
        rules.append(pair)
        for i in found:
            gone = after[i]
            symbols[i], symbols[gone] = new, -2
            after[i] = after[gone]
            if after[i] <= n:
                before[after[i]] = i
        changed = set()
        for i in found:
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    key = symbols[left], symbols[after[left]]
                    if not (left == i and key[1] == new):
                        places[key].append(left)
                        changed.add(key)
        for key in changed:
            if len(places[key]) > 1:
                heappush(heap, (-len(places[key]), key))
    return [x for x in symbols if x >= 0], rules


@dataclass(frozen=True)
class Extensions:
    """How far two stretches of a sequence agree, from identifiers of all stretches of 1, 2, 4 ... words."""

    ranks: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray) -> Extensions:
        ranks, size = [ids.astype(np.int64)], 1
        while 2 * size <= len(ids):
            last = ranks[-1]
            both = last[: len(ids) - 2 * size + 1] * (int(last.max()) + 1) + last[size : len(ids) - size + 1]
            ranks.append(np.unique(both, return_inverse=True)[1].astype(np.int64))
            size *= 2
        return cls(ranks)

    def matching(self, places: np.ndarray, lag: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretches around ``places`` in which words ``lag`` apart agree, within ``start`` to ``end``."""
        low, high = places.copy(), places.copy()
        for k in range((end - start).bit_length() - 1, -1, -1):
            if k >= len(self.ranks):
                continue
            size, rank = 1 << k, self.ranks[k]
            fits = np.flatnonzero(high + lag + size <= end)
            high[fits[rank[high[fits]] == rank[high[fits] + lag[fits]]]] += size
            fits = np.flatnonzero(low - size >= start)
            low[fits[rank[low[fits] - size] == rank[low[fits] - size + lag[fits]]]] -= size
        return low, high + lag


def _crossing(ids: np.ndarray, known: Extensions, start: int, middle: int, end: int, least: int, times: int) -> np.ndarray:
    """Periodic stretches within ``start`` to ``end`` around ``middle``: rows of start, end and period.

    A stretch of ``times`` periods reaches a whole period beyond the boundary on one side at least, so
    the word next to the boundary occurs again one period away on that side.
    """
    most = (end - start) // times
    right = np.flatnonzero(ids[middle + 1 : min(end, middle + most + 1)] == ids[middle]) + 1
    left = np.flatnonzero(ids[max(start, middle - 1 - most) : middle - 1][::-1] == ids[middle - 1]) + 1
    lag = np.concatenate([right, left])
    if not len(lag):
        return np.empty((0, 3), np.int64)
    places = np.concatenate([np.full(len(right), middle), middle - 1 - left])
    low, high = known.matching(places, lag, start, end)
    long = high - low >= np.maximum(least, times * lag)
    return shortest_periods(np.column_stack([low[long], high[long], lag[long]]))


def shortest_periods(found: np.ndarray) -> np.ndarray:
    """One row for each start and end, with the smallest period, in that order."""
    found = found[np.lexsort(found.T[::-1])]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[new]


def periodic_runs(ids: np.ndarray, least: int, times: int) -> np.ndarray:
    """All longest stretches that repeat a period at least ``times`` times over ``least`` words or more.

    The sequence becomes a grammar. Whatever lies in it crosses the boundary between the two parts of exactly
    one smallest symbol around it, so each symbol is searched once, around its boundary, and
    what is found holds wherever the symbol occurs. Parts of longer stretches are dropped.
    Returns rows of start, end and period by start, then period. ``times`` is 3 or more: two
    periods that meet at a boundary show nothing on either side of it.
    """
    if times < 3:
        raise ValueError(f"a run has at least 3 periods, not {times}")
    first_new = int(ids.max(initial=0)) + 1
    rest, rules = pair_up(ids.tolist(), first_new)
    while len(rest) > 1:
        # What is left has no repeated pair; neighbours join into a balanced tree over it.
        joined = list(range(first_new + len(rules), first_new + len(rules) + len(rest) // 2))
        rules += zip(rest[::2], rest[1::2], strict=False)
        rest = joined + rest[2 * len(joined) :]
    sizes = [1] * first_new
    for left, right in rules:
        sizes.append(sizes[left] + sizes[right])
    known = Extensions.of(ids)
    places: dict[int, list[int]] = defaultdict(list)
    if rest:
        places[rest[0]].append(0)
    found = [np.empty((0, 3), np.int64)]
    for symbol in range(len(sizes) - 1, first_new - 1, -1):
        if sizes[symbol] < least:
            continue
        own = places.pop(symbol)
        left, right = rules[symbol - first_new]
        places[left] += own
        places[right] += [x + sizes[left] for x in own]
        start = own[0]
        inside = _crossing(ids, known, start, start + sizes[left], start + sizes[symbol], least, times)
        for row in inside:
            moved = np.tile(row, (len(own), 1))
            moved[:, :2] += (np.array(own) - start)[:, None]
            found.append(moved)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 2] * (len(ids) + 1) + runs[:, 1]
    longest = np.ones(len(runs), bool)
    longest[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    runs = shortest_periods(runs[longest])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
