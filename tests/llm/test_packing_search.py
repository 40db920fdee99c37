"""The packing search against all packings of small sets, and on sets with a known optimum."""

import random

import numpy as np

from tidemark.llm import packing


def fewest(items, capacity):
    """Every packing tried, item by item."""
    items = sorted(items, reverse=True)
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k, full in enumerate(bins):
            if full + items[i] <= capacity and full not in bins[:k]:
                place(i + 1, [*bins[:k], full + items[i], *bins[k + 1 :]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


def test_plans_are_proven_shortest():
    rng = random.Random(1)
    for _ in range(600):
        capacity = rng.choice([10, 20, 50])
        items = [rng.randint(1, capacity) if rng.random() < 0.5 else rng.randint(capacity // 5, capacity // 2) for _ in range(rng.randint(0, 12))]
        counts = np.bincount(np.array(items, int), minlength=capacity + 1)
        plan = packing.plan(counts, steps=None)
        assert plan.sequences == plan.least == fewest(items, capacity), items
        held = np.zeros(capacity + 1, int)
        for times, filling in plan.fillings:
            assert sum(filling) <= capacity
            np.add.at(held, list(filling), times)
        assert (held == counts).all()


def test_triples_that_fill_every_sequence():
    """Twenty sequences of three pieces without any waste; best fit needs 24."""
    for seed in range(2):
        rng = random.Random(seed)
        items = []
        for _ in range(20):
            first = rng.randint(380, 490)
            second = rng.randint(250, (1000 - first) // 2)
            items += [first, second, 1000 - first - second]
        plan = packing.plan(np.bincount(items, minlength=1001), steps=None)
        assert plan.sequences == plan.least == 20


def test_search_that_stops_states_its_bound():
    counts = np.bincount([6, 6, 4, 4, 4, 3, 3, 3, 3, 2, 2], minlength=11)
    stopped = packing.plan(counts, steps=0)
    assert packing.least_sequences(counts) <= stopped.least <= packing.plan(counts, steps=None).sequences <= stopped.sequences
