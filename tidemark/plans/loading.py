"""Replaying load requests into warehouse tables, each exactly once.

All requests of a batch are checked and applied as sets. Their outcomes and
the tables' row counts follow from running totals over the requests in order:
a replace starts a table's total afresh. Only rows that the table still holds
after the whole batch are written, once per table, and the log of loads then
makes tables and outcomes visible in one step. After a stop before that step
the batch simply runs again; requests already in the log are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources import uploads
from tidemark.sources.warehouse import Warehouse

REJECT_REASONS = ("missing_table", "unknown_table", "missing_uri", "missing_flag", "no_such_file")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id with its delivery count; redeliveries are copies."""
    return requests.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.min("requested_at").alias("requested_at"),
        F.first("table_id", ignorenulls=True).alias("table_id"),
        F.first("uri", ignorenulls=True).alias("uri"),
        F.first("replace_flag", ignorenulls=True).alias("replace_flag"),
    )


def validate_requests(requests: DataFrame, lines: DataFrame,
                      file_check: DataFrame | None = None,
                      tables=tuple(uploads.WAREHOUSE_TABLES)) -> DataFrame:
    """Per distinct request: deliveries, ``valid``, the first problem, and the mode.

    Reasons in order: ``missing_table``, ``unknown_table``, ``missing_uri``,
    ``missing_flag``, ``no_such_file``, ``not_loadable``.
    """
    file_check = uploads.upload_file_check(lines) if file_check is None else file_check
    files = lines.select("uri").distinct().withColumn("file_exists", F.lit(True))
    loadable = file_check.select("uri", "table_id", "loadable", F.col("records").alias("records"))
    df = (
        distinct_requests(requests)
        .join(files, "uri", "left")
        .join(loadable, ["uri", "table_id"], "left")
    )
    reason = (
        F.when(F.col("table_id").isNull(), F.lit("missing_table"))
        .when(~F.col("table_id").isin(*tables), F.lit("unknown_table"))
        .when(F.col("uri").isNull(), F.lit("missing_uri"))
        .when(F.col("replace_flag").isNull(), F.lit("missing_flag"))
        .when(F.col("file_exists").isNull(), F.lit("no_such_file"))
        .when(~F.col("loadable"), F.lit("not_loadable"))
    )
    mode = (
        F.when(F.col("replace_flag").isNull(), F.lit(None).cast("string"))
        .when(F.col("replace_flag") == 1, F.lit("replace"))
        .otherwise(F.lit("append"))
    )
    return df.select(
        "request_id", "deliveries", "requested_at", "table_id", "uri", "replace_flag",
        "records", reason.alias("reason"), mode.alias("mode"),
    ).withColumn("valid", F.col("reason").isNull())


class LoadReplay:
    """Applies load requests to a warehouse in ``(requested_at, request_id)`` order."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, lines: DataFrame):
        self.spark = spark
        self.warehouse = warehouse
        self.lines = lines
        # Parsed once and written to the checkpoint folder: every load then
        # reads its file's typed records from this copy instead of re-parsing.
        self.records = uploads.upload_records(lines).checkpoint()
        self.file_check = uploads.upload_file_check(lines, self.records)

    def ledger(self) -> DataFrame:
        """Outcome of every request applied so far."""
        return self.warehouse.log().drop("path")

    def apply(self, requests: DataFrame) -> DataFrame:
        """Applies every request not yet in the log; returns the outcomes of all."""
        tables = tuple(self.warehouse.tables)
        checked = validate_requests(requests, self.lines, self.file_check, tables)
        pending = checked.join(self.warehouse.log().select("request_id"), "request_id", "left_anti")
        outcomes = self._outcomes(pending, tables).checkpoint()
        paths = {table: self.warehouse.stage(table, self._rows(outcomes, table)) for table in tables}
        path = F.coalesce(*[F.when(F.col("live") & (F.col("table_id") == table), F.lit(x)) for table, x in paths.items()])
        self.warehouse.commit(outcomes.withColumn("path", path), outcomes.where("era > 0").select("table_id").distinct())
        return self.ledger()

    def _outcomes(self, pending: DataFrame, tables: tuple[str, ...]) -> DataFrame:
        """Outcome and row counts of each request; ``era`` counts its table's replaces so far in the batch."""
        loaded, known = F.col("outcome") == "loaded", F.coalesce(F.col("table_id").isin(*tables), F.lit(False))
        in_order = lambda *keys: Window.partitionBy(*keys).orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, 0)
        outcome = F.when(F.col("reason").isin(*REJECT_REASONS), "rejected").when(F.col("reason").isNotNull(), "failed").otherwise("loaded")
        df = pending.join(self.warehouse.counts(), "table_id", "left").withColumn("outcome", outcome)
        df = df.withColumn("rows_loaded", F.when(loaded, F.coalesce("records", F.lit(0))).otherwise(0).cast("long"))
        df = df.withColumn("era", F.sum((loaded & (F.col("mode") == "replace")).cast("int")).over(in_order("table_id")))
        before = F.when(F.col("era") == 0, F.coalesce("table_rows", F.lit(0))).otherwise(0)
        df = df.withColumn("rows_after", F.when(known, F.sum("rows_loaded").over(in_order("table_id", "era")) + before))
        return df.withColumn("live", loaded & (F.col("era") == F.max("era").over(Window.partitionBy("table_id"))))

    def _rows(self, outcomes: DataFrame, table_id: str) -> DataFrame:
        """Records of the files that a table still holds after the batch, once per load."""
        live = outcomes.where(F.col("live") & (F.col("table_id") == table_id)).select("uri")
        return uploads.typed_records(self.records.join(live, "uri"), table_id)
