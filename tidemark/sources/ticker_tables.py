"""Price tables kept one per ticker, as a feed's download scripts leave them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.reshape import canonical_names
from tidemark.schemas import HISTORY_COLUMNS

#: Columns of one ticker's table; the date is text and no column names the ticker.
TICKER_TABLE = (
    "date STRING, Dividends DOUBLE, `Stock Splits` DOUBLE, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, "
    "`Adj Close` DOUBLE, Volume BIGINT, real DOUBLE"
)


def history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """All tickers' tables under ``root`` stacked into the long history.

    Each ticker's Parquet files lie in a folder ``ticker=<name>``, which alone tells whose rows they are;
    names are taken verbatim: ``007`` stays text and ``Ab`` is not ``ab``. Columns match by name, and one
    that a table lacks is NULL there. No row is merged or dropped.

    One scan reads all folders, so the plan is the same for ten tickers and ten thousand.
    """
    stacked = spark.read.schema(f"{TICKER_TABLE}, ticker STRING").parquet(root)
    return canonical_names(stacked).withColumn("date", F.to_date("date", "yyyy-MM-dd")).select(*HISTORY_COLUMNS)
