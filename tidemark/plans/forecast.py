"""The per-ticker forecast: features, labels, tuning, refit, and the watchlist update.

Every ticker is handled in the same distributed job; there is no loop over
tickers on the driver. The universe filter is applied after the panel is
built, because excluded tickers still add calendar dates.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import staged
from tidemark.operators import modelling
from tidemark.operators.features import feature_matrix, training_rows
from tidemark.operators.prices import restrict_to
from tidemark.operators.universe import distinct_tickers, in_universe
from tidemark.plans.panel import DEFAULT_START, build_panel
from tidemark.schemas import FORECAST_RESULT_COLUMNS

STATUSES = ("ok", "excluded", "no_data", "short_history", "constant_label")


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters of a forecast run; defaults are the production settings."""

    window: int = 250
    label_kind: str = "max"
    ticker_type: str = "all"
    test_size: int = modelling.TEST_SIZE
    max_folds: int = modelling.MAX_FOLDS
    grid: dict = field(default_factory=lambda: dict(modelling.DEFAULT_GRID))
    start: str = DEFAULT_START
    vrat_direction: str = "forward"
    gap: int = 0

    def __hash__(self):
        return hash((self.window, self.label_kind, self.ticker_type, self.test_size,
                     self.max_folds, self.start, self.vrat_direction, self.gap))


class Forecast:
    """DataFrames of one forecast run, from the panel to the watchlist update.

    The panel and the training table feed many branches (eligibility,
    tuning, refit, last close), so with ``materialize`` they are written once
    as Parquet to the session's checkpoint folder: each is computed
    a single time, every branch reads only its columns, and a lost executor recovers from the shared copy instead
    of recomputing the lineage from the raw feed. Bars and actions are only read if no
    ``panel`` is given.
    """

    def __init__(self, watchlist: DataFrame, bars: DataFrame | None, actions: DataFrame | None,
                 config: ForecastConfig | None = None, panel: DataFrame | None = None,
                 materialize: bool = True):
        self.config = config or ForecastConfig()
        self.watchlist = watchlist
        self.materialize = materialize
        if panel is None:
            panel = build_panel(watchlist, bars, actions, self.config.start)
            if materialize:
                panel = staged(panel, "panel")
        self.panel = panel

    @cached_property
    def tickers(self) -> DataFrame:
        """Distinct watchlist tickers with universe membership."""
        t = distinct_tickers(self.watchlist)
        return t.withColumn("in_universe", in_universe(self.config.ticker_type))

    @cached_property
    def features(self) -> DataFrame:
        return self._features(self.panel)

    def _features(self, panel: DataFrame) -> DataFrame:
        return feature_matrix(panel, self.config.window, self.config.vrat_direction)

    @cached_property
    def training(self) -> DataFrame:
        """Every feature row with label, scaled label, bounds, role and ``rows_after``.

        Only tickers of the universe have rows; the others have given the panel their dates by now.
        """
        panel = self.panel
        if self.config.ticker_type != "all":
            panel = restrict_to(panel, self.tickers.where("in_universe"))
        if self.materialize:
            panel = modelling.dealt_by_ticker(panel)
        df = training_rows(self._features(panel), self.config.label_kind, self.config.window)
        return staged(df, "training") if self.materialize else df

    @cached_property
    def eligibility(self) -> DataFrame:
        """Row counts, fold count and status of every distinct watchlist ticker.

        Status, first match wins: ``excluded`` (outside the universe),
        ``no_data`` (no panel rows), ``short_history`` (fewer than two folds or
        an empty first training set), ``constant_label``, else ``ok``. Feature and
        training rows of excluded tickers are not made, so their counts are 0.
        """
        c = self.config
        n_panel = self.panel.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_panel"))
        stats = self.training.groupBy("ticker").agg(
            F.count(F.lit(1)).alias("n_features"),
            F.sum(F.when(F.col("role") == "train", 1).otherwise(0)).alias("n_train"),
            F.min("label").alias("label_min"),
            F.max("label").alias("label_max"),
        )
        df = (
            self.tickers.select("ticker", "in_universe")
            .join(n_panel, "ticker", "left")
            .join(stats, "ticker", "left")
            .withColumns({
                "n_panel": F.coalesce("n_panel", F.lit(0)).cast("long"),
                "n_features": F.coalesce("n_features", F.lit(0)).cast("long"),
                "n_train": F.coalesce("n_train", F.lit(0)).cast("long"),
            })
        )
        df = df.withColumn("n_folds", modelling.fold_count(F.col("n_train"), c.test_size, c.max_folds))
        status = (
            F.when(~F.col("in_universe"), F.lit("excluded"))
            .when(F.col("n_panel") == 0, F.lit("no_data"))
            .when(~modelling.has_folds(F.col("n_train"), c.test_size, c.max_folds),
                  F.lit("short_history"))
            .when(F.col("label_min") == F.col("label_max"), F.lit("constant_label"))
            .otherwise(F.lit("ok"))
        )
        return df.withColumn("status", status).select(
            "ticker", "n_panel", "n_features", "n_train", "n_folds", "status")

    @cached_property
    def eligible(self) -> DataFrame:
        return self.eligibility.where(F.col("status") == "ok").select("ticker")

    @cached_property
    def training_table(self) -> DataFrame:
        """The training table of tickers inside the universe, with their status."""
        included = self.eligibility.where(F.col("status") != "excluded").select("ticker", "status")
        return self.training.join(included, "ticker", "inner")

    @cached_property
    def folds(self) -> DataFrame:
        c = self.config
        included = self.training.join(
            self.tickers.where("in_universe").select("ticker"), "ticker", "left_semi")
        return modelling.walk_forward_folds(included, c.test_size, c.max_folds)

    @cached_property
    def cv(self) -> DataFrame:
        """Fold errors; the fits run once and their small result is written."""
        c = self.config
        df = modelling.cross_validate(self.training, self.eligible, c.grid, c.test_size, c.max_folds,
                                      gap=c.gap)
        return staged(df, "fold-errors") if self.materialize else df

    @cached_property
    def best(self) -> DataFrame:
        return modelling.select_best(self.cv)

    @cached_property
    def predictions(self) -> DataFrame:
        """Refit predictions of every score row of every ok ticker, denormalised."""
        preds = modelling.refit_and_score(self.training, self.best, self.config.grid)
        bounds = self.training.select("ticker", "label_min", "label_max").distinct()
        w_latest = F.max("date").over(Window.partitionBy("ticker"))
        return (
            preds.join(bounds, "ticker", "inner")
            .withColumn("predict_pct",
                        (F.col("label_max") - F.col("label_min")) * F.col("prediction") + F.col("label_min"))
            .withColumn("latest", F.col("date") == w_latest)
            .select("ticker", "date", "prediction", "predict_pct", "latest")
        )

    @cached_property
    def last_close(self) -> DataFrame:
        """Per distinct ticker: latest panel date and adjusted close; the panel's latest date."""
        last = self.panel.groupBy("ticker").agg(
            F.max("date").alias("last_date"),
            F.max_by("adj_close", "date").alias("close_last"),
        )
        predict_date = self.panel.select(F.max("date")).scalar()
        return (
            self.tickers.select("ticker").join(last, "ticker", "left")
            .withColumn("predict_date", predict_date)
        )

    def results(self, predict_pct: DataFrame, mae: DataFrame | None) -> DataFrame:
        """Per ticker result columns from a prediction and an error per ok ticker.

        Any status but ``ok`` gets ``mae = -1`` and ``predict_pct = -1``;
        ``predict = close_last * (1 + predict_pct)``.
        """
        df = self.eligibility.select("ticker", "status").join(self.last_close, "ticker", "left")
        df = df.join(predict_pct.select("ticker", F.col("predict_pct").alias("_pct")), "ticker", "left")
        if mae is not None:
            df = df.join(mae.select("ticker", F.col("mae").alias("_mae")), "ticker", "left")
            mae_col = F.when(F.col("status") == "ok", F.col("_mae")).otherwise(F.lit(-1.0))
        else:
            mae_col = F.when(F.col("status") == "ok", F.lit(None).cast("double")).otherwise(F.lit(-1.0))
        pct = F.when(F.col("status") == "ok", F.col("_pct")).otherwise(F.lit(-1.0))
        return df.select(
            "ticker", "status", "close_last", "last_date", "predict_date",
            mae_col.alias("mae"), pct.alias("predict_pct"),
        ).withColumn("predict", F.col("close_last") * (F.lit(1.0) + F.col("predict_pct")))

    @cached_property
    def ticker_results(self) -> DataFrame:
        """Model results per distinct ticker."""
        latest = self.predictions.where("latest").select("ticker", "predict_pct")
        mae = self.best.where("is_best").select("ticker", F.col("mean_mae").alias("mae"))
        return self.results(latest, mae)

    def output(self, results: DataFrame | None = None) -> DataFrame:
        """The watchlist with its result columns replaced and a ``status`` column."""
        res = self.ticker_results if results is None else results
        return update_watchlist(self.watchlist, res, keep_status=True)


def update_watchlist(watchlist: DataFrame, results: DataFrame, keep_status: bool = False) -> DataFrame:
    """Writes per-ticker results onto matching watchlist rows.

    One row per watchlist row, repeats kept; other columns are unchanged and
    earlier results never survive: a row without a result gets NULLs. Tickers
    match exactly. Extra watchlist columns pass through after the results.
    """
    cols = FORECAST_RESULT_COLUMNS + (["status"] if keep_status else [])
    res = results.select("ticker", *cols)
    base_cols = [c for c in watchlist.columns if c not in FORECAST_RESULT_COLUMNS]
    joined = watchlist.select(*[F.col(f"`{c}`") for c in base_cols]).join(res, "ticker", "left")
    fixed = ["ticker", "type", "name", "added_on"]
    extras = [c for c in base_cols if c not in fixed]
    return joined.select(*fixed, *cols, *[F.col(f"`{c}`") for c in extras])
