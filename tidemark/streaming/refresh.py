"""Incremental refresh of the clean bars, history, panel and warehouse loads.

Each job reads a stream with a declared schema and applies every micro-batch
with ``foreachBatch`` to tables under a root folder. Progress is kept in the
stream's checkpoint folder; every batch write is idempotent (the clean-bar
merge ignores rows it has already merged, loads consult their ledger), so a
batch replayed after a stop or a lost executor changes nothing, and results
are exactly once.

* Clean bars: each batch is merged into the year partitions it touches.
* History: a late bar or dividend restates every earlier row of its ticker,
  so the history of each touched ticker is rebuilt, one hash bucket of
  tickers at a time, and only those buckets are replaced.
* Panel: new days add rows, and only tickers with late bars, dividends or
  first bars are written anew (:mod:`tidemark.plans.panel_updates`).
* Loads: each batch of requests is applied in request order, skipping
  requests already in the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.plans import panel_updates
from tidemark.plans.loading import LoadReplay
from tidemark.plans.panel import build_history
from tidemark.plans.upsert import read_clean_bars, upsert_clean_bars
from tidemark.sources.parts import PartedTable
from tidemark.sources.warehouse import Warehouse

HISTORY_BUCKETS = 16


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream with a declared schema, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def _start(stream: DataFrame, apply_batch, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_table(root: str) -> str:
    return f"{root.rstrip('/')}/clean_bars"


def start_bars_upsert(bars_stream: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keeps ``<root>/clean_bars`` equal to the clean bars of every row read so far."""
    table = clean_table(root)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_clean_bars(batch.sparkSession, batch, table)

    return _start(bars_stream, apply_batch, checkpoint, available_now)


def _bucket(col: str = "ticker"):
    """Bucket of a ticker, by the hash that also deals rows to tasks, so that a task has few buckets."""
    return F.pmod(F.hash(col), F.lit(HISTORY_BUCKETS)).cast("int")


def _history_table(spark: SparkSession, root: str) -> PartedTable:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.PRICES.fields)
    return PartedTable(spark, f"{root.rstrip('/')}/history_by_ticker", "bucket", columns)


def start_history_refresh(bars_stream: DataFrame, watchlist: DataFrame, actions: DataFrame,
                          root: str, checkpoint: str, window: int = 250,
                          available_now: bool = True) -> StreamingQuery:
    """Keeps ``<root>/history_by_ticker`` equal to the long history of every bar read so far.

    The history is stored partitioned by a hash bucket of the ticker; a batch
    rebuilds the buckets of the tickers it touched, from the clean table, and
    replaces only those partitions. The first batch builds every bucket, so
    watchlist tickers with actions but no bars are present from the start.
    Rows are shuffled once, by ticker, and written where they were computed.
    """
    table = clean_table(root)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert_clean_bars(spark, batch, table)
        clean, wl, acts = read_clean_bars(spark, table), watchlist, actions
        history = _history_table(spark, root)
        if history.folders():
            # Rebuild only the touched buckets; every input is cut to them, so
            # no ticker of an untouched bucket can appear in the rebuilt rows.
            touched = F.broadcast(batch.select(_bucket().alias("bucket")).distinct())
            clean, wl, acts = (
                df.withColumn("bucket", _bucket()).join(touched, "bucket", "left_semi").drop("bucket")
                for df in (clean, wl, acts)
            )
        rebuilt = build_history(wl, clean, acts, window).withColumn("bucket", _bucket())
        history.replace(rebuilt.sortWithinPartitions("bucket", "ticker", "date"))

    return _start(bars_stream, apply_batch, checkpoint, available_now)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return _history_table(spark, root).read().select(*schemas.HISTORY_COLUMNS)


def start_panel_refresh(bars_stream: DataFrame, watchlist: DataFrame, actions: DataFrame,
                        root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps ``<root>/panel`` equal to the aligned, filled panel of every bar read so far."""
    table = clean_table(root)
    panel = f"{root.rstrip('/')}/panel"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert_clean_bars(spark, batch, table)
        panel_updates.update_panel(panel, watchlist, read_clean_bars(spark, table), actions, batch)

    return _start(bars_stream, apply_batch, checkpoint, available_now)


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel_updates.read_panel(spark, f"{root.rstrip('/')}/panel")


def start_load_requests(requests_stream: DataFrame, lines: DataFrame, warehouse: Warehouse,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Applies each arriving load request exactly once, in request order."""
    replay = LoadReplay(warehouse.spark, warehouse, lines)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        replay.apply(batch)

    return _start(requests_stream, apply_batch, checkpoint, available_now)
