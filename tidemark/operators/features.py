"""The forecast's feature matrix, label scaling and the train/score split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import safe_div
from tidemark.operators.align import forward_fill
from tidemark.operators.windows import trailing_returns, volume_ratio, with_label

FEATURES = ["date_num", "adj_close", "vrat", "drat", "splits", "adj2", "adj5", "adj10"]


def dividend_ratio(panel: DataFrame) -> DataFrame:
    """``drat = dividends / adj_close``; NULL when ``adj_close`` is NULL or 0."""
    return panel.withColumn("drat", safe_div(F.col("dividends"), F.col("adj_close")))


def feature_matrix(panel: DataFrame, window: int = 250, vrat_direction: str = "forward") -> DataFrame:
    """Eight features per ticker and day, forward-filled, incomplete rows dropped.

    Features in order: ``date_num, adj_close, vrat, drat, splits, adj2, adj5,
    adj10``. Every window is partitioned by ticker and ordered by date, so
    Spark evaluates them after a single shuffle.
    """
    df = volume_ratio(panel, direction=vrat_direction)
    df = dividend_ratio(df)
    df = trailing_returns(df, window)
    df = df.select("ticker", "date", *FEATURES)
    df = forward_fill(df, FEATURES)
    return df.dropna(how="any", subset=FEATURES)


def normalize_label(df: DataFrame) -> DataFrame:
    """Adds ``scaled``, ``label_min`` and ``label_max`` per ticker.

    Bounds span all non-NULL labels of the ticker. ``scaled`` is NULL where the
    label is, and on every row of a ticker whose bounds are equal.
    """
    w = Window.partitionBy("ticker")
    df = df.withColumns({
        "label_min": F.min("label").over(w),
        "label_max": F.max("label").over(w),
    })
    return df.withColumn(
        "scaled",
        safe_div(F.col("label") - F.col("label_min"), F.col("label_max") - F.col("label_min")),
    )


def train_score_split(df: DataFrame, window: int = 250) -> DataFrame:
    """Adds ``rows_after`` and ``role``: the last ``W - 1`` rows are scored,
    earlier rows with a label are trained on, and any other row is neither.
    """
    w_all = Window.partitionBy("ticker")
    w_ord = Window.partitionBy("ticker").orderBy("date")
    df = df.withColumn(
        "rows_after", F.count(F.lit(1)).over(w_all) - F.row_number().over(w_ord),
    )
    role = (
        F.when(F.col("rows_after") < window - 1, F.lit("score"))
        .when(F.col("label").isNotNull(), F.lit("train"))
        .otherwise(F.lit("none"))
    )
    return df.withColumn("rows_after", F.col("rows_after").cast("long")).withColumn("role", role)


def training_rows(features: DataFrame, label_kind: str = "max", window: int = 250) -> DataFrame:
    """Features with label, scaled label, bounds and role, per ticker."""
    df = with_label(features, label_kind, window)
    df = normalize_label(df)
    return train_score_split(df, window)
