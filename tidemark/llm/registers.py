"""HyperMinHash registers: per bucket the leading zeros of the least hash and its next bits.

A set's 64-bit shingle hashes fall into ``BUCKETS`` buckets by their top bits.
Each bucket keeps the least of the remaining bits, stored as a small floating
number: the exponent (which counts the leading zeros) and ``MANTISSA_BITS``
bits after the leading one. Two sets agree in a bucket with the probability of
their Jaccard similarity, plus a small chance that different values share a
register, which ``similarity`` corrects for.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 128
MANTISSA_BITS = 10
_SHIFT = np.uint64(64 - BUCKETS.bit_length() + 1)
_LOW = np.uint64((1 << int(_SHIFT)) - 1)
#: For each bucket, the order in which it looks for a filled one when it is empty.
_BORROW = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)
#: Chance that the registers of two different least hashes are equal: the same
#: exponent (probability 1/3 over geometric exponents) and the same mantissa.
COLLISION = 1 / 3 / (1 << MANTISSA_BITS)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BUCKETS`` 16-bit registers per sorted set of hashes; zeros for an empty set.

    A bucket without a hash borrows the register of the first filled bucket in
    its own fixed order, so that small sets agree with the same probability.
    """
    least = np.zeros((len(sets), BUCKETS), np.uint64)
    filled = np.zeros((len(sets), BUCKETS), bool)
    for row, hashes in enumerate(sets):
        bucket = (hashes >> _SHIFT).astype(np.intp)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        least[row, bucket[first]] = (hashes[first] & _LOW) + np.uint64(1)
        filled[row, bucket[first]] = True
    for row in np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1)):
        empty = np.flatnonzero(~filled[row])
        order = _BORROW[empty]
        least[row, empty] = least[row, order[np.arange(len(empty)), filled[row][order].argmax(axis=1)]]
    # The bits of a double are its exponent and mantissa; values stay below 2**58, so 6 exponent bits tell them apart.
    bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return (bits & np.uint64(0xFFFF)).astype(np.uint16)


def similarity(agreeing: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from the number of equal registers, less chance collisions."""
    return np.clip((agreeing / BUCKETS - COLLISION) / (1 - COLLISION), 0, 1)
