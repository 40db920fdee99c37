"""Clean bars, corporate actions per day, and dividend-adjusted closes.

Every operator is lazy and keyed by ``(ticker, date)``. The feed is
hash-partitioned by ticker once (:func:`by_ticker`); the dedupe, the merge
with actions and every per-ticker window then run inside that partitioning
without another shuffle. Per-ticker groups are bounded by the length of the
trading calendar (one row per trading day, times the few fetches of a bar),
so a single ticker never grows with the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import nan_to_null, trading_date
from tidemark.schemas import PRICE_FIELDS

BAR_COLUMNS = [
    "ticker", "date", "ts", "tz", "venue", "open", "high", "low", "close",
    "adj_close", "volume", "fetched_at",
]


BAR_VALUES = [("open", "double"), ("high", "double"), ("low", "double"),
              ("close", "double"), ("volume", "bigint")]


def ticker_partitions(df: DataFrame) -> int:
    """The partition count of the ticker partitioning: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_ticker(df: DataFrame) -> DataFrame:
    """Hash-partitions rows by ticker into a fixed number of partitions.

    Every input of a per-ticker pipeline is partitioned the same way, so
    unions of them keep the partitioning and later aggregates and windows on
    ``ticker`` (or ``ticker, date``) add no shuffle.
    """
    return df.repartition(ticker_partitions(df), "ticker")


def with_trading_date(df: DataFrame, ts: str = "ts", tz: str = "tz") -> DataFrame:
    """Adds ``date``, the exchange-local trading date of ``ts`` in ``tz``."""
    return df.withColumn("date", trading_date(ts, tz))


def clean_rows(bars: DataFrame) -> DataFrame:
    """Feed rows with their trading date and NaN prices turned to NULL."""
    return with_trading_date(bars).select(
        "ticker", "date", "ts", "tz", "venue",
        *[nan_to_null(c).alias(c) for c in PRICE_FIELDS],
        "volume", "fetched_at",
    )


def clean_bars(bars: DataFrame) -> DataFrame:
    """One bar per ``(ticker, date)``: the latest fetch wins.

    Of the feed rows sharing a ticker and trading date, the one with the
    latest ``fetched_at`` wins and a remaining tie goes to the greater ``ts``
    (rows equal in ticker, ts and fetched_at are copies). NaN prices become
    NULL; zero, negative and NULL closes are kept as delivered.
    ``versions`` counts distinct fetch times of the key. Rows that have it already, as
    those of the clean bar table, are one per key and are only partitioned by ticker.

    Plan: a hash aggregation on ``(ticker, date)`` whose partial (map-side)
    step collapses copies and older fetches before the shuffle, so even a
    key or a group of copies holding a large share of the feed reaches its
    reducer as at most one row per map task. The fetch-time set is bounded
    by the distinct fetches of one bar. The result, now one row per key, is
    then hash-partitioned by ticker (:func:`by_ticker`) for the per-ticker
    steps; a ticker holds at most one row per trading day.
    """
    if "versions" in bars.columns:
        return by_ticker(bars)
    payload = F.struct(*[c for c in BAR_COLUMNS if c not in ("ticker", "date")])
    merged = clean_rows(bars).groupBy("ticker", "date").agg(
        F.max_by(payload, F.struct("fetched_at", "ts")).alias("bar"),
        F.collect_set("fetched_at").alias("fetch_times"),
    )
    out = merged.select(
        "ticker", "date", "bar.*", F.size("fetch_times").cast("int").alias("versions"),
    ).select(*BAR_COLUMNS, "versions")
    return by_ticker(out)


def merge_clean_rows(rows: DataFrame) -> DataFrame:
    """Merges clean-bar rows (each with a ``fetch_times`` array) per ticker and date."""
    payload = F.struct(*[c for c in BAR_COLUMNS if c not in ("ticker", "date")])
    merged = rows.groupBy("ticker", "date").agg(
        F.max_by(payload, F.struct("fetched_at", "ts")).alias("bar"),
        F.array_distinct(F.flatten(F.collect_set("fetch_times"))).alias("fetch_times"),
    )
    return merged.select(
        "ticker", "date", "bar.*",
        F.size("fetch_times").cast("int").alias("versions"),
        F.array_sort("fetch_times").alias("fetch_times"),
    )


def actions_by_day(actions: DataFrame) -> DataFrame:
    """Corporate actions as one row per ``(ticker, date)``, partitioned by ticker.

    Exact repeated rows count once; distinct rows on one date sum their
    dividends and keep the largest split. Rows whose values are both 0 are
    kept. The distinct set per day is tiny, so it is collected inside one
    aggregation whose map-side step collapses copies before the shuffle; the
    result is then partitioned by ticker to line up with the clean bars.
    """
    day = with_trading_date(actions).groupBy("ticker", "date").agg(
        F.collect_set(F.struct("ts", "tz", "dividends", "splits")).alias("events"),
    )
    return by_ticker(day.select(
        "ticker", "date",
        F.aggregate("events.dividends", F.lit(0.0), lambda acc, x: acc + x).alias("dividends"),
        F.array_max("events.splits").alias("splits"),
    ))


def restrict_to(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ticker is in ``tickers`` (exact string match).

    A left-semi join: Spark broadcasts the ticker list when adaptive execution
    measures it small, and falls back to a shuffled join otherwise.
    """
    return df.join(tickers.select("ticker"), "ticker", "left_semi")


def merge_daily(bars: DataFrame, day_actions: DataFrame, keep: str = "all",
                grid: DataFrame | None = None) -> DataFrame:
    """Bars and daily actions merged into one row per ``(ticker, date)``.

    ``keep="all"`` keeps every key on either side (a full outer join on the
    key); ``keep="bars"`` keeps bar dates only (a left join). With ``grid``
    (``ticker, date`` rows), its keys are kept too, with NULL values where
    neither side has a row. Columns:
    ``ticker, date, open, high, low, close, volume, dividends, splits,
    has_bar, has_action``; dividends and splits are NULL where no action
    exists. Both inputs hold at most one row per key and are partitioned by
    ticker, so the merge is a union and a per-key aggregate that runs inside
    that partitioning, instead of a join that would reshuffle both sides on
    ``(ticker, date)``.
    """
    def null(t):
        return F.lit(None).cast(t)

    b = bars.select(
        "ticker", "date", *[F.col(c).cast(t).alias(c) for c, t in BAR_VALUES],
        null("double").alias("dividends"), null("double").alias("splits"),
        F.lit(True).alias("has_bar"), null("boolean").alias("has_action"),
    )
    a = day_actions.select(
        "ticker", "date", *[null(t).alias(c) for c, t in BAR_VALUES],
        F.col("dividends").cast("double").alias("dividends"),
        F.col("splits").cast("double").alias("splits"),
        null("boolean").alias("has_bar"), F.lit(True).alias("has_action"),
    )
    cols = [c for c, _ in BAR_VALUES] + ["dividends", "splits", "has_bar", "has_action"]
    union = b.unionByName(a)
    if grid is not None:
        union = union.unionByName(grid.select(
            "ticker", "date", *[null(t).alias(c) for c, t in BAR_VALUES],
            null("double").alias("dividends"), null("double").alias("splits"),
            null("boolean").alias("has_bar"), null("boolean").alias("has_action"),
        ))
    merged = union.groupBy("ticker", "date").agg(*[F.max(c).alias(c) for c in cols])
    merged = merged.withColumns({
        "has_bar": F.coalesce("has_bar", F.lit(False)),
        "has_action": F.coalesce("has_action", F.lit(False)),
    })
    if keep == "bars":
        merged = merged.where("has_bar")
    elif keep != "all":
        raise ValueError(f"keep must be 'all' or 'bars', not {keep!r}")
    return merged


def dividend_lookup(clean: DataFrame, day_actions: DataFrame) -> DataFrame:
    """Each clean bar with the dividend of its exact date, else 0.

    A dividend on a date without a bar contributes nothing.
    """
    merged = merge_daily(clean, day_actions, keep="bars")
    return merged.withColumn("dividends", F.coalesce(F.col("dividends"), F.lit(0.0)))


def dividend_multiplier(close="close", dividends="dividends"):
    """``(close - dividend) / close`` on a dividend day with a positive close, else 1."""
    c, d = F.col(close), F.col(dividends)
    return (
        F.when((d != 0) & (c > 0), (c - d) / c).otherwise(F.lit(1.0))
    )


def with_dividend_factor(df: DataFrame) -> DataFrame:
    """Adds ``factor`` and ``adj_close`` (replacing any feed value).

    ``factor`` is the product of the dividend multiplier over this row and
    every later row of the ticker; ``adj_close = close * factor``. It is a
    running product over dates in descending order, which Spark evaluates in
    one pass per ticker (a frame ending at ``unboundedFollowing`` would be
    quadratic). Rows without a close (action-only days) have multiplier 1.
    """
    w = (
        Window.partitionBy("ticker")
        .orderBy(F.col("date").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumn("factor", F.product(dividend_multiplier()).over(w))
    return df.withColumn("adj_close", F.col("close") * F.col("factor"))


SPLIT_PRICES = ["open", "high", "low", "close", "adj_close"]


def adjust_for_splits(rows: DataFrame) -> DataFrame:
    """Adds ``split_factor`` and multiplies the prices by it.

    The factor is the product of ``1 / splits`` over the ticker's later rows with a split, the
    row's own day excluded: from the ex-date on, prices are on the new basis already. As with the
    dividend factor it is a running product over dates in descending order.
    """
    later = (
        Window.partitionBy("ticker")
        .orderBy(F.col("date").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ratio = F.when((F.col("splits") > 0) & ~F.isnan("splits"), 1 / F.col("splits")).otherwise(F.lit(1.0))
    rows = rows.withColumn("split_factor", F.coalesce(F.product(ratio).over(later), F.lit(1.0)))
    return rows.withColumns({c: F.col(c) * F.col("split_factor") for c in SPLIT_PRICES})


def adjusted_bars(clean: DataFrame, day_actions: DataFrame) -> DataFrame:
    """Clean bars with their dividend and dividend-adjusted close.

    Columns: ``ticker, date, open, high, low, close, volume, dividends,
    splits, factor, adj_close``.
    """
    return with_dividend_factor(dividend_lookup(clean, day_actions)).drop("has_bar", "has_action")
