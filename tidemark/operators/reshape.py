"""Per-ticker tables in a vendor's column names: canonical names, ticker tags, stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vendor column names of a daily bar feed and their canonical names; any
# other column is lower-cased.
CANONICAL_NAMES = {"Date": "date", "Stock Splits": "splits", "Adj Close": "adj_close"}


def canonical_names(df: DataFrame) -> DataFrame:
    """Renames vendor columns (``Date``, ``Stock Splits``, ``Adj Close``, ``Open`` ...)
    to the lower-case names the jobs use."""
    return df.withColumnsRenamed({c: CANONICAL_NAMES.get(c, c.lower()) for c in df.columns
                                  if CANONICAL_NAMES.get(c, c.lower()) != c})


def tag_ticker(df: DataFrame, ticker: str) -> DataFrame:
    """Adds the ticker of a single-ticker table as a constant column."""
    return df.withColumn("ticker", F.lit(ticker))


def stack_tables(tables: list[DataFrame]) -> DataFrame:
    """Stacks tables by column name, keeping duplicates; missing columns become NULL.

    For per-ticker files on disk, reading them in one multi-path scan
    (``spark.read.parquet(*paths)``) is cheaper than a union of scans.
    """
    if not tables:
        raise ValueError("nothing to stack")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
