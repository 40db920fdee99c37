"""Declared schemas of the raw feeds and of the tables the jobs publish."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


WATCHLIST = _schema(
    ("ticker", StringType()),
    ("type", StringType()),
    ("name", StringType()),
    ("added_on", DateType()),
    ("mae", DoubleType()),
    ("predict", DoubleType()),
    ("close_last", DoubleType()),
    ("predict_date", DateType()),
    ("predict_pct", DoubleType()),
)

BARS = _schema(
    ("ticker", StringType()),
    ("ts", TimestampType()),
    ("tz", StringType()),
    ("venue", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("fetched_at", TimestampType()),
)

CORP_ACTIONS = _schema(
    ("ticker", StringType()),
    ("ts", TimestampType()),
    ("tz", StringType()),
    ("dividends", DoubleType()),
    ("splits", DoubleType()),
)

FORECAST_LOG = _schema(
    ("ticker", StringType()),
    ("type", StringType()),
    ("mae", DoubleType()),
    ("predict", DoubleType()),
    ("close_last", DoubleType()),
    ("predict_date", DateType()),
    ("predict_pct", DoubleType()),
    ("logged_at", TimestampType()),
)

SERIES_OBS = _schema(
    ("series", StringType()),
    ("ticker", StringType()),
    ("freq", StringType()),
    ("obs_date", DateType()),
    ("value", DoubleType()),
    ("published_at", TimestampType()),
)

UPLOAD_LINES = _schema(
    ("uri", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

LOAD_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("table_id", StringType()),
    ("uri", StringType()),
    ("replace_flag", IntegerType()),
)

# Warehouse tables written by the loader; CSV fields map to them by position.
PREDICTIONS = _schema(
    ("ticker", StringType()),
    ("type", StringType()),
    ("name", StringType()),
    ("mae", DoubleType()),
    ("predict", DoubleType()),
    ("close_last", DoubleType()),
    ("predict_date", DateType()),
    ("predict_pct", DoubleType()),
)

PRICES = _schema(
    ("date", DateType()),
    ("dividends", DoubleType()),
    ("splits", DoubleType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("real", DoubleType()),
    ("ticker", StringType()),
)

WAREHOUSE_TABLES = {
    "analytics.predictions": PREDICTIONS,
    "analytics.prices": PRICES,
}

UPLOAD_RECORDS = _schema(
    ("uri", StringType()),
    ("line_no", IntegerType()),
    ("fields", ArrayType(StringType())),
    ("n_fields", IntegerType()),
)

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]

# Columns of the long panel, in output order.
PANEL_COLUMNS = [
    "ticker", "date", "dividends", "splits", "open", "high", "low",
    "close", "adj_close", "volume", "date_num",
]

# Columns of the long history, in the order of its CSV export.
HISTORY_COLUMNS = [
    "date", "dividends", "splits", "open", "high", "low", "close",
    "adj_close", "volume", "real", "ticker",
]

FORECAST_RESULT_COLUMNS = ["mae", "predict", "close_last", "predict_date", "predict_pct"]

__all__ = [
    "WATCHLIST", "BARS", "CORP_ACTIONS", "FORECAST_LOG", "SERIES_OBS", "UPLOAD_LINES",
    "LOAD_REQUESTS", "PREDICTIONS", "PRICES", "WAREHOUSE_TABLES",
    "UPLOAD_RECORDS", "PRICE_FIELDS", "PANEL_COLUMNS", "HISTORY_COLUMNS",
    "FORECAST_RESULT_COLUMNS",
]
