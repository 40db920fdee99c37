"""Column expressions built only from Spark built-ins, so they stay in codegen."""

from tidemark.functions.arith import nan_to_null, safe_div
from tidemark.functions.dates import (
    date_serial,
    next_period_keys,
    period_of,
    trading_date,
)

__all__ = [
    "nan_to_null", "safe_div", "date_serial", "next_period_keys", "period_of",
    "trading_date",
]
