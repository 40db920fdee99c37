"""A character trigram model with modified Kneser-Ney smoothing, as a table.

An n-gram is a number: its characters' code points, 21 bits each. The model has a row
for every trigram of the collection, so it grows with what the texts hold; it is counted,
smoothed and joined in partitions and never gathered in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 21


def grams(points: np.ndarray) -> np.ndarray:
    """The trigram that starts at each character but the last two."""
    wide = points.astype(np.int64)
    return (wide[:-2] << 2 * BITS) | (wide[1:-1] << BITS) | wide[2:]


def _discounts(counts: DataFrame) -> list[float]:
    """What to take from n-grams seen once, twice, and more often."""
    found = dict(counts.filter("n <= 4").groupBy("n").count().collect())  # at most 4 rows
    n1, n2, n3, n4 = (max(1, found.get(i, 0)) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    limits = ((1 - 2 * y * n2 / n1, 1), (2 - 3 * y * n3 / n2, 2), (3 - 4 * y * n4 / n3, 3))
    return [min(max(x, 0.1), most) for x, most in limits]


def _smoothed(counts: DataFrame, context: Column, lower: DataFrame, rest: Column) -> DataFrame:
    """``gram``, ``n`` and ``p``, the probability of the last character; discounted mass is spread by ``lower``."""
    one, two, more = _discounts(counts)
    taken = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    rows = counts.select("gram", "n", taken.alias("taken"), context.alias("context"), rest.alias("rest"))
    totals = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("free"))
    shorter = lower.select(F.col("gram").alias("rest"), F.col("p").alias("lower"))
    return rows.join(totals, "context").join(shorter, "rest").select("gram", "n", ((F.col("n") - F.col("taken") + F.col("free") * F.col("lower")) / F.col("total")).alias("p"))


def model(counts: DataFrame) -> DataFrame:
    """``gram`` and ``bits``, its negative binary logarithm of probability, from ``gram`` and ``n`` of all texts."""
    ends = lambda rows, n: rows.select(F.col("gram").bitwiseAND((1 << n * BITS) - 1).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    pairs = ends(counts, 2)
    singles = ends(pairs, 1)
    total = singles.agg(F.sum("n").alias("total"))
    one = singles.crossJoin(F.broadcast(total)).select("gram", (F.col("n") / F.col("total")).alias("p"))
    shifted = F.shiftright("gram", BITS)
    two = _smoothed(pairs, shifted, one, F.col("gram").bitwiseAND((1 << BITS) - 1))
    three = _smoothed(counts, shifted, two, F.col("gram").bitwiseAND((1 << 2 * BITS) - 1))
    return three.select("gram", (-F.log2("p")).alias("bits"))
