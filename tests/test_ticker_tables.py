"""One table per ticker: names verbatim, columns by name, nothing merged or dropped."""

from tests.helpers import day
from tidemark.schemas import HISTORY_COLUMNS
from tidemark.sources.ticker_tables import history_from_tables


def test_tables_stack_by_column_name(spark, tmp_path):
    """Made-up tables with columns in different orders, one of which has no volume."""
    full = "date string, Dividends double, `Stock Splits` double, Open double, High double, Low double, Close double, `Adj Close` double, Volume long, real double"
    row = ("2024-01-02", 0.5, 2.0, 1.0, 4.0, 0.5, 3.0, 2.5, 100, None)
    for ticker in ("Ab", "ab", "007", "BRK.B", " pad "):
        spark.createDataFrame([row, row], full).write.parquet(f"{tmp_path}/tables/ticker={ticker}")
    short = spark.createDataFrame([(9.0, "2024-01-03", 8.0)], "Close double, date string, `Adj Close` double")
    short.write.parquet(f"{tmp_path}/tables/ticker=short")
    found = history_from_tables(spark, f"{tmp_path}/tables")
    assert found.columns == HISTORY_COLUMNS
    rows = {}
    for r in found.collect():
        rows.setdefault(r.ticker, []).append(tuple(r)[:-1])
    expected = (day("2024-01-02"), 0.5, 2.0, 1.0, 4.0, 0.5, 3.0, 2.5, 100, None)
    assert rows == {t: [expected] * 2 for t in ("Ab", "ab", "007", "BRK.B", " pad ")} | {
        "short": [(day("2024-01-03"), None, None, None, None, None, 9.0, 8.0, None, None)]}
