"""Runnable jobs: each takes a Spark session and a data directory.

A data directory holds the raw tables as ``<name>.parquet`` (see
:mod:`tidemark.sources.tables`). Every job returns a lazy DataFrame; jobs
that publish tables write them under a fresh folder inside the session's
checkpoint folder and return a DataFrame over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import date_serial as date_serial_expr
from tidemark.functions import next_period_keys, period_of
from tidemark.llm.staging import staged
from tidemark.operators import align, fundamentals, modelling, outcomes, prices, quality, universe, windows
from tidemark.operators import features as features_op
from tidemark.plans import forecast as forecast_plan
from tidemark.plans import history as history_plan
from tidemark.plans import backtest, loading, upsert
from tidemark.plans import panel as panel_plan
from tidemark.session import new_work_dir, publish, table_target
from tidemark.sources import uploads, wide_csv
from tidemark.sources.tables import Feeds
from tidemark.sources.warehouse import Warehouse

W = 250


def _feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(spark, data_dir)


def _clean(f: Feeds) -> DataFrame:
    return prices.clean_bars(f.bars())


def _adjusted_all(f: Feeds) -> DataFrame:
    """Clean bars of every ticker in the feed, with dividends and adjusted closes."""
    return prices.adjusted_bars(_clean(f), prices.actions_by_day(f.corp_actions()))


# ---------------------------------------------------------------- prices

def adjusted_max_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and day: dividend-adjusted close and the best return over the next 250 bars."""
    df = windows.label_max_return(_adjusted_all(_feeds(spark, data_dir)), W)
    return df.select("ticker", "date", "close", "dividends", "adj_close", "label")


def dividend_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward cumulative dividend factor and adjusted close of every clean bar."""
    return _adjusted_all(_feeds(spark, data_dir)).select(
        "ticker", "date", "close", "dividends", "factor", "adj_close")


def dividend_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean bar with the dividend paid on its exact date, else 0."""
    f = _feeds(spark, data_dir)
    df = prices.dividend_lookup(_clean(f), prices.actions_by_day(f.corp_actions()))
    return df.select("ticker", "date", "close", "dividends")


def realized_forward_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest adjusted close over each bar and the next 249 bars of its ticker."""
    df = windows.realized_forward_max(_adjusted_all(_feeds(spark, data_dir)), W)
    return df.select("ticker", "date", "adj_close", "real")


def trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange-local trading date of each distinct feed timestamp."""
    bars = _feeds(spark, data_dir).bars().select("ticker", "ts", "tz").distinct()
    df = prices.with_trading_date(bars)
    return df.withColumn("date_text", F.date_format("date", "yyyy-MM-dd"))


def date_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet serial of each distinct trading date, and whether the panel keeps it."""
    dates = prices.with_trading_date(_feeds(spark, data_dir).bars()).select("date").distinct()
    df = dates.withColumn("date_num", date_serial_expr("date"))
    return df.withColumn("keep", F.col("date_num") > 0)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with every price and volume gap filled from the ticker's previous bar."""
    cols = ["open", "high", "low", "close", "adj_close", "volume"]
    df = align.forward_fill(_clean(_feeds(spark, data_dir)), cols)
    return df.select("ticker", "date", *cols)


def consolidate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of clean bars with daily corporate actions, all tickers."""
    f = _feeds(spark, data_dir)
    bars = _clean(f).select("ticker", "date", "open", "high", "low", "close", "volume")
    df = align.consolidate_daily(bars, prices.actions_by_day(f.corp_actions()))
    return df.select("ticker", "date", "dividends", "splits", "open", "high", "low",
                     "close", "volume")


def _consolidate_series(spark, data_dir, series: str, unit: str) -> DataFrame:
    f = _feeds(spark, data_dir)
    obs = f.series_obs().where((F.col("series") == series) & F.col("ticker").isNull())
    bars = _clean(f).select("ticker", "date", "close")
    keys = prices.with_trading_date(f.bars().select("ticker", "ts", "tz")).select("ticker", "date")
    return align.consolidate_periodic(bars, obs.select("obs_date", "value"), unit, keys=keys)


def consolidate_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly jobless claims attached to every bar of the next ISO week, per ticker."""
    return _consolidate_series(spark, data_dir, "jobless_claims", "week")


def consolidate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly policy rate attached to every bar of the next month, per ticker."""
    return _consolidate_series(spark, data_dir, "policy_rate", "month")


def consolidate_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly GDP growth attached to every bar of the next quarter, per ticker."""
    return _consolidate_series(spark, data_dir, "gdp_growth", "quarter")


def period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and next-period keys of each distinct observation date, per unit."""
    dates = _feeds(spark, data_dir).series_obs().select("obs_date").distinct()
    parts = []
    for unit in ("week", "month", "quarter"):
        nxt, join_year = next_period_keys("obs_date", unit)
        parts.append(dates.select(
            "obs_date", F.lit(unit).alias("unit"),
            period_of("obs_date", unit).cast("int").alias("period"),
            F.year("obs_date").cast("int").alias("year"),
            nxt.alias("next_period"), join_year.alias("join_year"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COMPANY_SERIES = ["eps", "short_interest", "sales"]


def fundamentals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean bar with the earnings, short interest and sales published by then."""
    f = _feeds(spark, data_dir)
    bars = _clean(f).select("ticker", "date", "close")
    return fundamentals.latest_known(bars, f.series_obs(), COMPANY_SERIES)


# ------------------------------------------------------------- watchlist

def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct watchlist tickers with repeat counts and feed coverage."""
    f = _feeds(spark, data_dir)
    return universe.watchlist_scan(f.watchlist(), f.bars(), f.corp_actions())


def universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe membership of every distinct ticker for ``all`` and for ``stock``."""
    tickers = universe.distinct_tickers(_feeds(spark, data_dir).watchlist())
    return universe.universe(tickers, "all").unionByName(universe.universe(tickers, "stock"))


def price_history_scan(spark: SparkSession, data_dir: str,
                       start: str = panel_plan.DEFAULT_START) -> DataFrame:
    """Clean bars of the watchlist tickers from ``start``, inclusive."""
    f = _feeds(spark, data_dir)
    inputs = panel_plan.panel_inputs(f.watchlist(), f.bars(), f.corp_actions(), start)
    return inputs.clean.select("ticker", "date", "open", "high", "low", "close", "volume")


def corporate_actions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividends and splits of the watchlist tickers over all history."""
    f = _feeds(spark, data_dir)
    tickers = universe.distinct_tickers(f.watchlist()).select("ticker")
    return prices.actions_by_day(prices.restrict_to(f.corp_actions(), tickers))


# ----------------------------------------------------------------- panel

def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned, dividend-adjusted, forward-filled panel of the watchlist tickers, published."""
    f = _feeds(spark, data_dir)
    return publish(panel_plan.build_panel(f.watchlist(), f.bars(), f.corp_actions()), table_target(spark, "panel"))


def align_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own rows of every watchlist ticker on the union calendar, before filling."""
    f = _feeds(spark, data_dir)
    df = panel_plan.aligned_panel(f.watchlist(), f.bars(), f.corp_actions())
    return df.select("ticker", "date", "own", "dividends", "splits", "close",
                     "adj_close", "volume")


def split_adjusted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with prices adjusted for splits too, so that a split does not look like a crash."""
    f = _feeds(spark, data_dir)
    return panel_plan.split_adjusted_panel(f.watchlist(), f.bars(), f.corp_actions())


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long daily history of the watchlist tickers with the realised forward maximum, published."""
    f = _feeds(spark, data_dir)
    return publish(panel_plan.build_history(f.watchlist(), f.bars(), f.corp_actions(), W), table_target(spark, "history"))


# -------------------------------------------------------------- forecast

def _forecast(spark, data_dir, panel: DataFrame | None = None, materialize: bool = True,
              **config) -> forecast_plan.Forecast:
    """The forecast plan; ``materialize=False`` for jobs that read the panel only once."""
    f = _feeds(spark, data_dir)
    return forecast_plan.Forecast(f.watchlist(), f.bars(), f.corp_actions(),
                                  forecast_plan.ForecastConfig(**config), panel=panel,
                                  materialize=materialize)


def _panel_job(spark, data_dir) -> DataFrame:
    f = _feeds(spark, data_dir)
    return panel_plan.build_panel(f.watchlist(), f.bars(), f.corp_actions())


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-looking short over long mean volume on every panel row."""
    df = windows.volume_ratio(_panel_job(spark, data_dir), direction="forward")
    return df.select("ticker", "date", "volume", "vrat")


def volume_ratio_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing short over long mean volume on every panel row (no look-ahead)."""
    df = windows.volume_ratio(_panel_job(spark, data_dir), direction="trailing")
    return df.select("ticker", "date", "volume", "vrat")


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted-close returns over the last 125, 50 and 25 panel rows."""
    df = windows.trailing_returns(_panel_job(spark, data_dir), W)
    return df.select("ticker", "date", "adj_close", "adj2", "adj5", "adj10")


def dividend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend over adjusted close on every panel row."""
    df = features_op.dividend_ratio(_panel_job(spark, data_dir))
    return df.select("ticker", "date", "dividends", "adj_close", "drat")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model features per ticker and day, filled, incomplete rows dropped."""
    return _forecast(spark, data_dir, materialize=False).features


def label_max_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best return from each feature row over the next 250 rows, today included."""
    df = windows.label_max_return(_forecast(spark, data_dir, materialize=False).features, W)
    return df.select("ticker", "date", "adj_close", "label")


def label_point_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return from each feature row to exactly 250 rows later."""
    df = windows.label_point_return(_forecast(spark, data_dir, materialize=False).features, W)
    return df.select("ticker", "date", "adj_close", "label")


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's max-return label scaled to 0..1 by its own bounds."""
    df = _forecast(spark, data_dir, materialize=False).training
    return df.select("ticker", "date", "label", "scaled", "label_min", "label_max")


def train_score_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every feature row (train, score or none) under both labels."""
    by_max = _forecast(spark, data_dir, label_kind="max")
    by_point = _forecast(spark, data_dir, panel=by_max.panel, label_kind="point")
    parts = [
        fc.training.select("ticker", "date", F.lit(kind).alias("label_kind"),
                           "rows_after", "label", "role")
        for kind, fc in (("max", by_max), ("point", by_point))
    ]
    return parts[0].unionByName(parts[1])


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, raw and scaled label, role and status of every included ticker."""
    df = _forecast(spark, data_dir).training_table
    return df.select("ticker", "date", *features_op.FEATURES, "label", "scaled", "label_min",
                     "label_max", "role", "rows_after", "status")


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and fold counts deciding whether each watchlist ticker can be forecast."""
    return _forecast(spark, data_dir).eligibility


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window validation folds of every ticker with enough training rows."""
    return _forecast(spark, data_dir).folds


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward error of every candidate on every fold of every eligible ticker."""
    return _forecast(spark, data_dir).cv


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each candidate's fold errors per ticker, and the winner."""
    return _forecast(spark, data_dir).best


def refit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner refitted per ticker on all training rows, predicting the score rows."""
    return _forecast(spark, data_dir).predictions


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fitted ensemble per eligible ticker and candidate, as rows of tree nodes."""
    fc = _forecast(spark, data_dir)
    return modelling.fit_boosted_trees(fc.training, fc.eligible, fc.config.grid)


def last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest adjusted close and panel date per ticker, and the panel's latest date."""
    return _forecast(spark, data_dir).last_close.select(
        "ticker", "last_date", "close_last", "predict_date")


def _stand_in_targets(fc) -> DataFrame:
    """Price targets whose prediction is the scaled label of the latest labelled row."""
    labelled = fc.training.where(F.col("label").isNotNull())
    latest = labelled.groupBy("ticker").agg(
        F.max_by(F.struct("scaled", "label_min", "label_max"), "date").alias("r"))
    pct = latest.select(
        "ticker",
        ((F.col("r.label_max") - F.col("r.label_min")) * F.col("r.scaled")
         + F.col("r.label_min")).alias("predict_pct"),
    )
    return fc.results(pct, None)


def price_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalised stand-in prediction turned into a price target, with failure sentinels."""
    res = _stand_in_targets(_forecast(spark, data_dir))
    return res.select("ticker", "status", "close_last", "mae", "predict_pct", "predict")


def update_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist with price-target results written onto matching rows, published."""
    fc = _forecast(spark, data_dir)
    out = forecast_plan.update_watchlist(fc.watchlist, _stand_in_targets(fc))
    return publish(out, table_target(spark, "watchlist"))


def _publish_forecast(spark, fc, table: str = "forecast") -> DataFrame:
    return publish(fc.output(), table_target(spark, table))


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist row, a 250-bar price target from a tuned per-ticker boosted-stump model."""
    return _publish_forecast(spark, _forecast(spark, data_dir))


def forecast_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast restricted to stocks plus the benchmark; others stay as excluded."""
    return _publish_forecast(spark, _forecast(spark, data_dir, ticker_type="stock"), "forecast-by-type")


def forecast_point_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast trained on the point return 250 rows ahead."""
    return _publish_forecast(spark, _forecast(spark, data_dir, label_kind="point"), "forecast-point-label")


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earlier forecast against the best adjusted close of its 250 bars."""
    f = _feeds(spark, data_dir)
    made = outcomes.made_forecasts(f.watchlist(), f.forecast_log())
    return outcomes.outcomes(made, _adjusted_all(f), W)


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: error, bias, targets reached and rank correlation of its forecasts."""
    return outcomes.skill(forecast_outcomes(spark, data_dir))


BACKTEST_DATES = ["2022-12-31", "2023-12-31", "2024-12-31"]


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast as of past year ends, each prediction beside the return that followed."""
    f = _feeds(spark, data_dir)
    return backtest.backtest(f.watchlist(), f.bars(), f.corp_actions(), BACKTEST_DATES)


def fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each ticker's panel is its own data and how much is carried forward."""
    f = _feeds(spark, data_dir)
    aligned = panel_plan.aligned_panel(f.watchlist(), f.bars(), f.corp_actions())
    aligned = aligned.where(date_serial_expr("date") > 0)
    last_own = F.max(F.when(F.col("own"), F.col("date"))).over(Window.partitionBy("ticker"))
    df = aligned.withColumn("last_own_date", last_own)
    return df.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.sum(F.col("own").cast("long")).alias("own_rows"),
        F.min("date").alias("first_date"),
        F.max("last_own_date").alias("last_own_date"),
        F.sum((F.col("date") > F.col("last_own_date")).cast("long")).alias("tail_rows"),
    ).select("ticker", "panel_rows", "own_rows",
             (F.col("panel_rows") - F.col("own_rows")).alias("filled_rows"),
             "first_date", "last_own_date", "tail_rows")


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive panel days that a ticker only carries forward, such as suspensions."""
    f = _feeds(spark, data_dir)
    aligned = panel_plan.aligned_panel(f.watchlist(), f.bars(), f.corp_actions())
    return align.gaps(aligned.where(date_serial_expr("date") > 0))


# ----------------------------------------------------------------- loads

def upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded CSV file split into records and fields, first line skipped."""
    return uploads.upload_records(_feeds(spark, data_dir).upload_lines())


def upload_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each uploaded file would load into each target table, and where it breaks."""
    return uploads.upload_file_check(_feeds(spark, data_dir).upload_lines())


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every uploaded file that cannot load into a target table."""
    return uploads.upload_quarantine(uploads.upload_records(_feeds(spark, data_dir).upload_lines()))


def load_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arguments and file of every load request checked before any load runs."""
    f = _feeds(spark, data_dir)
    df = loading.validate_requests(f.load_requests(), f.upload_lines())
    return df.select("request_id", "deliveries", "valid", "reason", "mode")


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the load requests into a fresh warehouse; one report row per request."""
    f = _feeds(spark, data_dir)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return loading.LoadReplay(spark, wh, f.upload_lines()).apply(f.load_requests())


# --------------------------------------------------------------- quality

def bars_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker data-quality report on the bar feed."""
    return quality.bars_validation(_feeds(spark, data_dir).bars())


def corp_actions_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker data-quality report on corporate actions."""
    f = _feeds(spark, data_dir)
    return quality.corp_actions_validation(f.corp_actions(), _clean(f))


def series_obs_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series check of lower-frequency observations."""
    return quality.series_obs_validation(_feeds(spark, data_dir).series_obs())


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of each ticker's daily adjusted returns."""
    return quality.return_quantiles(_adjusted_all(_feeds(spark, data_dir)))


# ---------------------------------------------------------------- reshape

def _export_panel(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    return wide_csv.export_wide(staged(_panel_job(spark, data_dir), "panel"), target)


def panel_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned panel exported as a wide CSV; returns the line of each date."""
    lines = _export_panel(spark, data_dir, table_target(spark, "panel-wide"))
    dated = lines.where(~F.col("line").startswith("date,"))
    return dated.select(F.substring_index("line", ",", 1).cast("date").alias("date"), "line")


def panel_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide panel turned back into long rows for all tickers at once."""
    path = f"{new_work_dir(spark, 'panel-wide')}/panel.csv"
    _export_panel(spark, data_dir, path)
    return wide_csv.read_wide(spark, path)


def forecast_from_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of a job that gets the panel as a wide CSV file and reads no feed itself."""
    path = table_target(spark, "panel-wide")
    _export_panel(spark, data_dir, path)
    panel = staged(wide_csv.read_wide(spark, path), "panel")
    config = forecast_plan.ForecastConfig()
    run = forecast_plan.Forecast(_feeds(spark, data_dir).watchlist(), None, None, config, panel=panel)
    return _publish_forecast(spark, run, "forecast-from-wide-panel")


MARKET_SERIES = {"jobless_claims": "week", "policy_rate": "month", "gdp_growth": "quarter"}


def panel_with_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with weekly, monthly and quarterly market-wide series of the previous period."""
    f = _feeds(spark, data_dir)
    panel = panel_plan.build_panel(f.watchlist(), f.bars(), f.corp_actions())
    return align.attach_series(panel, f.series_obs(), MARKET_SERIES)


# ---------------------------------------------------------------- history

def history_restatement(spark: SparkSession, data_dir: str,
                        cutoff: str = "2026-09-01T00:00:00Z") -> DataFrame:
    """History rows that change when bars fetched after the cutoff arrive."""
    f = _feeds(spark, data_dir)
    return history_plan.restatement(f.watchlist(), f.bars(), f.corp_actions(), cutoff, W)


def history_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt history published as the full contents of the warehouse prices table."""
    f = _feeds(spark, data_dir)
    root = new_work_dir(spark, "history-load")
    history = panel_plan.build_history(f.watchlist(), f.bars(), f.corp_actions(), W)
    wh = Warehouse(spark, f"{root}/warehouse")
    return history_plan.publish_history(spark, history, f"{root}/history.csv", wh)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel, forecast of every watchlist row, then the forecast appended to predictions."""
    fc = _forecast(spark, data_dir)
    root = new_work_dir(spark, "daily")
    wh = Warehouse(spark, f"{root}/warehouse")
    return history_plan.publish_forecast(spark, fc.output(), f"{root}/forecast.csv", wh)


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bar table: one bar per ticker and trading date, the latest fetch winning."""
    table = f"{new_work_dir(spark, 'clean-bars')}/bars"
    upsert.upsert_clean_bars(spark, _feeds(spark, data_dir).bars(), table)
    return upsert.read_clean_bars(spark, table)
