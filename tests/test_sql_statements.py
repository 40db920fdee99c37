"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

import pytest

from tests.conftest import assert_frames_match, duck
from tidemark import jobs
from tidemark.sql import outcomes, panel, prices, quality, series, uploads

CASES = [
    ("trading_date", prices.TRADING_DATE, ["ticker", "ts", "tz"]),
    ("date_serial", prices.DATE_SERIAL, ["date"]),
    ("bars_upsert", prices.BARS_UPSERT, ["ticker", "date"]),
    ("dividend_lookup", prices.DIVIDEND_LOOKUP, ["ticker", "date"]),
    ("dividend_factor", prices.DIVIDEND_FACTOR, ["ticker", "date"]),
    ("adjusted_max_return", prices.ADJUSTED_MAX_RETURN, ["ticker", "date"]),
    ("realized_forward_max", prices.REALIZED_FORWARD_MAX, ["ticker", "date"]),
    ("forward_fill", prices.FORWARD_FILL, ["ticker", "date"]),
    ("consolidate_daily", prices.CONSOLIDATE_DAILY, ["ticker", "date"]),
    ("corporate_actions_scan", prices.CORPORATE_ACTIONS_SCAN, ["ticker", "date"]),
    ("price_history_scan", prices.PRICE_HISTORY_SCAN, ["ticker", "date"]),
    ("watchlist_scan", prices.WATCHLIST_SCAN, ["ticker"]),
    ("universe_filter", prices.UNIVERSE_FILTER, ["ticker", "ticker_type"]),
    ("period_keys", series.PERIOD_KEYS, ["obs_date", "unit"]),
    ("consolidate_weekly", series.CONSOLIDATE_WEEKLY, ["ticker", "date", "value"]),
    ("consolidate_monthly", series.CONSOLIDATE_MONTHLY, ["ticker", "date", "value"]),
    ("consolidate_quarterly", series.CONSOLIDATE_QUARTERLY, ["ticker", "date", "value"]),
    ("align_calendar", panel.ALIGN_CALENDAR, ["ticker", "date"]),
    ("build_panel", panel.BUILD_PANEL, ["ticker", "date"]),
    ("panel_to_long", panel.PANEL_TO_LONG, ["ticker", "date"]),
    ("build_history", panel.BUILD_HISTORY, ["ticker", "date"]),
    ("history_to_table", panel.HISTORY_TO_TABLE, ["ticker", "date"]),
    ("volume_ratio", panel.VOLUME_RATIO, ["ticker", "date"]),
    ("volume_ratio_trailing", panel.VOLUME_RATIO_TRAILING, ["ticker", "date"]),
    ("trailing_returns", panel.TRAILING_RETURNS, ["ticker", "date"]),
    ("dividend_ratio", panel.DIVIDEND_RATIO, ["ticker", "date"]),
    ("feature_matrix", panel.FEATURE_MATRIX, ["ticker", "date"]),
    ("label_max_return", panel.LABEL_MAX_RETURN, ["ticker", "date"]),
    ("label_point_return", panel.LABEL_POINT_RETURN, ["ticker", "date"]),
    ("normalize_label", panel.NORMALIZE_LABEL, ["ticker", "date"]),
    ("train_score_split", panel.TRAIN_SCORE_SPLIT, ["ticker", "date", "label_kind"]),
    ("forecast_eligibility", panel.FORECAST_ELIGIBILITY, ["ticker"]),
    ("walk_forward_folds", panel.WALK_FORWARD_FOLDS, ["ticker", "fold"]),
    ("last_close", panel.LAST_CLOSE, ["ticker"]),
    ("fill_coverage", panel.FILL_COVERAGE, ["ticker"]),
    ("training_table", panel.TRAINING_TABLE, ["ticker", "date"]),
    ("price_target", panel.PRICE_TARGET, ["ticker"]),
    ("update_watchlist", panel.UPDATE_WATCHLIST, ["ticker", "type", "name", "added_on"]),
    ("bars_validation", quality.BARS_VALIDATION, ["ticker"]),
    ("corp_actions_validation", quality.CORP_ACTIONS_VALIDATION, ["ticker"]),
    ("series_obs_validation", quality.SERIES_OBS_VALIDATION, ["series", "ticker"]),
    ("upload_records", uploads.UPLOAD_RECORDS, ["uri", "line_no"]),
    ("upload_file_check", uploads.UPLOAD_FILE_CHECK, ["uri", "table_id"]),
    ("upload_quarantine", uploads.UPLOAD_QUARANTINE, ["uri", "table_id", "line_no"]),
    ("load_request_validation", uploads.LOAD_REQUEST_VALIDATION, ["request_id"]),
    ("load_table", uploads.LOAD_TABLE, ["request_id"]),
    ("history_restatement", panel.HISTORY_RESTATEMENT, ["ticker", "date"]),
    ("fundamentals_history", outcomes.FUNDAMENTALS_HISTORY, ["ticker", "date"]),
    ("forecast_outcomes", outcomes.FORECAST_OUTCOMES, ["ticker", "predict_date", "predict_pct"]),
    ("forecast_skill", outcomes.FORECAST_SKILL, ["predict_date"]),
    ("split_adjusted_panel", outcomes.SPLIT_ADJUSTED_PANEL, ["ticker", "date"]),
]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, request, folder_fixture, name, sql, key):
    folder = request.getfixturevalue(folder_fixture)
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    expected.columns = list(actual.columns)
    assert_frames_match(actual, expected, key)
