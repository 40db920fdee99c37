"""Null-safe arithmetic.

Spark sessions run with ANSI mode on, where a division by zero raises, and
NaN sorts above every number and wins ``max``. Every data-dependent division
goes through :func:`safe_div`, and feed doubles go through :func:`nan_to_null`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num, den) -> Column:
    """``num / den``, or NULL when either side is NULL or ``den`` is zero."""
    return F.try_divide(num, den)


def nan_to_null(c) -> Column:
    """Map a double NaN to NULL, leaving every other value as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))
