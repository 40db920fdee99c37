"""History restatement and publishing the history and forecast to warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.panel import build_history
from tidemark.schemas import HISTORY_COLUMNS, PREDICTIONS, PRICES
from tidemark.sources.csv_files import csv_export, csv_scan
from tidemark.sources.warehouse import Warehouse

PRICES_TABLE = "analytics.prices"
PREDICTIONS_TABLE = "analytics.predictions"


def _differs(a, b, rel: float = 1e-9):
    both = a.isNotNull() & b.isNotNull()
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | (both & ~close)


def restatement(watchlist: DataFrame, bars: DataFrame, actions: DataFrame,
                cutoff: str, window: int = 250) -> DataFrame:
    """History rows that differ between bars fetched before ``cutoff`` and all bars.

    A later dividend or correction restates adjusted closes of earlier days,
    and a later bar fills in the forward maximum of the bars before it.
    """
    cut = F.lit(cutoff).cast("timestamp")
    before = build_history(watchlist, bars.where(F.col("fetched_at") < cut), actions, window)
    after = build_history(watchlist, bars, actions, window)
    b = before.select("ticker", "date", F.lit(True).alias("in_before"),
                      F.col("adj_close").alias("adj_close_before"), F.col("real").alias("real_before"))
    a = after.select("ticker", "date", F.lit(True).alias("in_after"),
                     F.col("adj_close").alias("adj_close_after"), F.col("real").alias("real_after"))
    df = b.join(a, ["ticker", "date"], "full_outer").withColumns({
        "in_before": F.coalesce("in_before", F.lit(False)),
        "in_after": F.coalesce("in_after", F.lit(False)),
    })
    changed = (
        (F.col("in_before") != F.col("in_after"))
        | _differs(F.col("adj_close_before"), F.col("adj_close_after"))
        | _differs(F.col("real_before"), F.col("real_after"))
    )
    return df.where(changed).select(
        "ticker", "date", "in_before", "in_after", "adj_close_before", "adj_close_after",
        "real_before", "real_after")


def load_csv(warehouse: Warehouse, table_id: str, csv_path: str, load_id: int, replace: bool) -> int:
    """Loads a headered CSV dataset into a warehouse table by column position.

    Header names are ignored; a malformed value raises while staging, before
    the table is touched. Returns the table's total rows afterwards.
    """
    schema = warehouse.tables[table_id]
    rows = csv_scan(warehouse.spark, csv_path, schema)
    return warehouse.load(table_id, rows, load_id, replace)


def publish_history(spark: SparkSession, history: DataFrame, csv_path: str,
                    warehouse: Warehouse) -> DataFrame:
    """Writes the history as a headered CSV, loads it by replacement, returns the table.

    The warehouse's log of loads reports the table's row count.
    """
    csv_export(history.select(*[F.col(f.name).cast(f.dataType) for f in PRICES.fields]), csv_path)
    load_csv(warehouse, PRICES_TABLE, csv_path, load_id=1, replace=True)
    return warehouse.read(PRICES_TABLE).select(*HISTORY_COLUMNS)


def publish_forecast(spark: SparkSession, forecast: DataFrame, csv_path: str,
                     warehouse: Warehouse) -> DataFrame:
    """Writes the forecast as a headered CSV, appends it to predictions, returns the table."""
    csv_export(forecast.select(*[F.col(f.name).cast(f.dataType) for f in PREDICTIONS.fields]), csv_path)
    load_csv(warehouse, PREDICTIONS_TABLE, csv_path, load_id=1, replace=False)
    return warehouse.read(PREDICTIONS_TABLE)
