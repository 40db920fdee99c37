"""Consecutive numbers for the rows of a table in a given order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import staged


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``: 0, 1, 2 and so on by ``order``, nulls first.

    Rows are range-partitioned and sorted, so that each partition only needs to know how
    many rows lie in those before it: one figure per partition. Rows that are equal in
    ``order`` are numbered in any order.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The identifier holds the partition in its upper bits and the row's place there in the lower 33.
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = staged(placed, "numbered").withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(before), "_part").select(*rows.columns, number.alias("number"))
