"""SQL statements: the aligned panel, the long history and the panel-based features."""

from tidemark.sql.prices import CLEAN_BARS, DAY_ACTIONS, WATCHLIST_TICKERS, clean_bars_sql

_MULT = "CASE WHEN dividends <> 0 AND close > 0 THEN (close - dividends) / close ELSE 1.0 END"

# Own rows of the watchlist tickers: bars from 1980 plus action-only dates.
OWN_ROWS = f"""
SELECT ticker, date, dividends, splits, open, high, low, close, volume,
       close * product({_MULT}) OVER (PARTITION BY ticker ORDER BY date DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj_close
FROM (
  SELECT COALESCE(b.ticker, a.ticker) AS ticker, COALESCE(b.date, a.date) AS date,
         COALESCE(a.dividends, 0.0) AS dividends, COALESCE(a.splits, 0.0) AS splits,
         b.open, b.high, b.low, b.close, b.volume
  FROM (SELECT * FROM ({CLEAN_BARS}) WHERE date >= DATE '1980-01-01'
          AND ticker IN ({WATCHLIST_TICKERS})) b
  FULL OUTER JOIN (SELECT * FROM ({DAY_ACTIONS}) WHERE ticker IN ({WATCHLIST_TICKERS})) a
    ON a.ticker = b.ticker AND a.date = b.date
)
"""

ALIGN_CALENDAR = f"""
WITH own AS ({OWN_ROWS}),
firsts AS (SELECT ticker, MIN(date) AS first_date FROM own GROUP BY ticker),
cal AS (SELECT DISTINCT date FROM own)
SELECT g.ticker, g.date, o.ticker IS NOT NULL AS own, o.dividends, o.splits, o.close,
       o.adj_close, o.volume
FROM (SELECT f.ticker, c.date FROM firsts f JOIN cal c ON c.date >= f.first_date) g
LEFT JOIN own o ON o.ticker = g.ticker AND o.date = g.date
"""

BUILD_PANEL = f"""
WITH own AS ({OWN_ROWS}),
firsts AS (SELECT ticker, MIN(date) AS first_date FROM own GROUP BY ticker),
cal AS (SELECT DISTINCT date FROM own),
aligned AS (
  SELECT g.ticker, g.date, o.dividends, o.splits, o.open, o.high, o.low, o.close, o.adj_close, o.volume
  FROM (SELECT f.ticker, c.date FROM firsts f JOIN cal c ON c.date >= f.first_date) g
  LEFT JOIN own o ON o.ticker = g.ticker AND o.date = g.date
  WHERE g.date > DATE '1899-12-30'
)
SELECT ticker, date,
       last_value(dividends IGNORE NULLS) OVER w AS dividends,
       last_value(splits IGNORE NULLS) OVER w AS splits,
       last_value(open IGNORE NULLS) OVER w AS open,
       last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low,
       last_value(close IGNORE NULLS) OVER w AS close,
       last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
       last_value(volume IGNORE NULLS) OVER w AS volume,
       CAST(date - DATE '1899-12-30' AS INTEGER) AS date_num
FROM aligned
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PANEL_TO_LONG = BUILD_PANEL

def build_history_sql(source: str = "bars") -> str:
    """The long history built from the bars in ``source``."""
    return f"""
WITH b AS (
  SELECT *, CASE WHEN COUNT(adj_close) OVER f = 250 THEN MAX(adj_close) OVER f END AS real
  FROM (
    SELECT c.*, close * product(CASE WHEN COALESCE(a.dividends, 0) <> 0 AND close > 0
                                     THEN (close - a.dividends) / close ELSE 1.0 END)
             OVER (PARTITION BY c.ticker ORDER BY c.date DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj
    FROM (SELECT ticker, date, open, high, low, close, volume FROM ({clean_bars_sql(source)})
          WHERE ticker IN ({WATCHLIST_TICKERS})) c
    LEFT JOIN ({DAY_ACTIONS}) a USING (ticker, date)
  ) x(ticker, date, open, high, low, close, volume, adj_close)
  WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 249 FOLLOWING)
),
a AS (SELECT * FROM ({DAY_ACTIONS}) WHERE ticker IN ({WATCHLIST_TICKERS}))
SELECT COALESCE(b.date, a.date) AS date, COALESCE(a.dividends, 0.0) AS dividends,
       COALESCE(a.splits, 0.0) AS splits, b.open, b.high, b.low, b.close, b.adj_close, b.volume,
       b.real, COALESCE(b.ticker, a.ticker) AS ticker
FROM b FULL OUTER JOIN a ON a.ticker = b.ticker AND a.date = b.date
"""


BUILD_HISTORY = build_history_sql()

HISTORY_TO_TABLE = BUILD_HISTORY

_PANEL_WINDOWS = f"""
SELECT *,
  CASE WHEN COUNT(volume) OVER s = 14 AND COUNT(volume) OVER l = 28 AND AVG(volume) OVER l <> 0
       THEN AVG(volume) OVER s / AVG(volume) OVER l END AS vrat,
  CASE WHEN COUNT(volume) OVER ts = 14 AND COUNT(volume) OVER tl = 28 AND AVG(volume) OVER tl <> 0
       THEN AVG(volume) OVER ts / AVG(volume) OVER tl END AS vrat_trailing,
  CASE WHEN adj_close <> 0 THEN dividends / adj_close END AS drat,
  CASE WHEN LAG(adj_close, 125) OVER o <> 0 THEN adj_close / LAG(adj_close, 125) OVER o - 1 END AS adj2,
  CASE WHEN LAG(adj_close, 50) OVER o <> 0 THEN adj_close / LAG(adj_close, 50) OVER o - 1 END AS adj5,
  CASE WHEN LAG(adj_close, 25) OVER o <> 0 THEN adj_close / LAG(adj_close, 25) OVER o - 1 END AS adj10
FROM ({BUILD_PANEL})
WINDOW o AS (PARTITION BY ticker ORDER BY date),
       s AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 13 FOLLOWING),
       l AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 27 FOLLOWING),
       ts AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       tl AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
"""

VOLUME_RATIO = f"SELECT ticker, date, volume, vrat FROM ({_PANEL_WINDOWS})"
VOLUME_RATIO_TRAILING = f"SELECT ticker, date, volume, vrat_trailing AS vrat FROM ({_PANEL_WINDOWS})"
TRAILING_RETURNS = f"SELECT ticker, date, adj_close, adj2, adj5, adj10 FROM ({_PANEL_WINDOWS})"
DIVIDEND_RATIO = f"SELECT ticker, date, dividends, adj_close, drat FROM ({_PANEL_WINDOWS})"

_FEATURE_COLS = ["date_num", "adj_close", "vrat", "drat", "splits", "adj2", "adj5", "adj10"]

FEATURE_MATRIX = f"""
SELECT * FROM (
  SELECT ticker, date,
         {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _FEATURE_COLS)}
  FROM ({_PANEL_WINDOWS})
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _FEATURE_COLS)}
"""

LABEL_MAX_RETURN = f"""
SELECT ticker, date, adj_close,
       CASE WHEN COUNT(*) OVER f = 250 AND adj_close <> 0
            THEN (MAX(adj_close) OVER f - adj_close) / adj_close END AS label
FROM ({FEATURE_MATRIX})
WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 249 FOLLOWING)
"""

LABEL_POINT_RETURN = f"""
SELECT ticker, date, adj_close,
       CASE WHEN adj_close <> 0 THEN (LEAD(adj_close, 250) OVER o - adj_close) / adj_close END AS label
FROM ({FEATURE_MATRIX})
WINDOW o AS (PARTITION BY ticker ORDER BY date)
"""

NORMALIZE_LABEL = f"""
SELECT ticker, date, label,
       CASE WHEN mx > mn THEN (label - mn) / (mx - mn) END AS scaled, mn AS label_min, mx AS label_max
FROM (SELECT *, MIN(label) OVER (PARTITION BY ticker) AS mn, MAX(label) OVER (PARTITION BY ticker) AS mx
      FROM ({LABEL_MAX_RETURN}))
"""


def _split(label_sql: str, kind: str) -> str:
    return f"""
SELECT ticker, date, '{kind}' AS label_kind, rows_after, label,
       CASE WHEN rows_after < 249 THEN 'score' WHEN label IS NOT NULL THEN 'train' ELSE 'none' END AS role
FROM (SELECT *, COUNT(*) OVER (PARTITION BY ticker ORDER BY date
                               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rows_after
      FROM ({label_sql}))
"""


TRAIN_SCORE_SPLIT = _split(LABEL_MAX_RETURN, "max") + " UNION ALL " + _split(LABEL_POINT_RETURN, "point")

FORECAST_ELIGIBILITY = f"""
WITH t AS (SELECT DISTINCT ticker FROM watchlist),
p AS (SELECT ticker, COUNT(*) AS n_panel FROM ({BUILD_PANEL}) GROUP BY ticker),
s AS (SELECT ticker, COUNT(*) AS n_features, SUM(CASE WHEN role = 'train' THEN 1 ELSE 0 END) AS n_train,
             MIN(label) AS lo, MAX(label) AS hi
      FROM ({_split(LABEL_MAX_RETURN, "max")}) GROUP BY ticker)
SELECT ticker, n_panel, n_features, n_train, n_folds,
       CASE WHEN n_panel = 0 THEN 'no_data'
            WHEN n_folds < 2 OR n_train <= n_folds * 750 THEN 'short_history'
            WHEN lo = hi THEN 'constant_label' ELSE 'ok' END AS status
FROM (SELECT t.ticker, COALESCE(p.n_panel, 0) AS n_panel, COALESCE(s.n_features, 0) AS n_features,
             COALESCE(s.n_train, 0) AS n_train,
             CAST(LEAST(FLOOR(COALESCE(s.n_train, 0) / 750), 3) AS INTEGER) AS n_folds, s.lo, s.hi
      FROM t LEFT JOIN p USING (ticker) LEFT JOIN s USING (ticker))
"""

WALK_FORWARD_FOLDS = f"""
WITH tr AS (SELECT ticker, date, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i,
                   COUNT(*) OVER (PARTITION BY ticker) AS n
            FROM ({_split(LABEL_MAX_RETURN, "max")}) WHERE role = 'train'),
k AS (SELECT DISTINCT ticker, n, CAST(LEAST(FLOOR(n / 750), 3) AS INTEGER) AS k FROM tr),
f AS (SELECT ticker, n, k, j AS fold, n - (k - j) * 750 AS test_start, n - (k - j - 1) * 750 AS test_end
      FROM k, range(0, 3) r(j) WHERE j < k AND k >= 2 AND n > k * 750)
SELECT f.ticker, CAST(f.fold AS INTEGER) AS fold, f.test_start AS train_rows, f.test_start, f.test_end,
       (SELECT date FROM tr WHERE tr.ticker = f.ticker AND tr.i = f.test_start - 1) AS train_last_date,
       (SELECT date FROM tr WHERE tr.ticker = f.ticker AND tr.i = f.test_start) AS test_first_date,
       (SELECT date FROM tr WHERE tr.ticker = f.ticker AND tr.i = f.test_end - 1) AS test_last_date
FROM f
"""

LAST_CLOSE = f"""
WITH p AS ({BUILD_PANEL})
SELECT t.ticker, l.last_date, l.close_last, (SELECT MAX(date) FROM p) AS predict_date
FROM (SELECT DISTINCT ticker FROM watchlist) t
LEFT JOIN (SELECT ticker, MAX(date) AS last_date, arg_max(adj_close, date) AS close_last
           FROM p GROUP BY ticker) l USING (ticker)
"""

FILL_COVERAGE = f"""
SELECT ticker, COUNT(*) AS panel_rows, SUM(CASE WHEN own THEN 1 ELSE 0 END) AS own_rows,
       COUNT(*) - SUM(CASE WHEN own THEN 1 ELSE 0 END) AS filled_rows,
       MIN(date) AS first_date, MAX(CASE WHEN own THEN date END) AS last_own_date,
       SUM(CASE WHEN date > lo THEN 1 ELSE 0 END) AS tail_rows
FROM (SELECT *, MAX(CASE WHEN own THEN date END) OVER (PARTITION BY ticker) AS lo FROM ({ALIGN_CALENDAR}))
GROUP BY ticker
"""

_MAX_SPLIT = _split(LABEL_MAX_RETURN, "max")

TRAINING_TABLE = f"""
WITH e AS ({FORECAST_ELIGIBILITY}),
n AS ({NORMALIZE_LABEL}),
s AS ({_MAX_SPLIT}),
f AS ({FEATURE_MATRIX})
SELECT f.ticker, f.date, f.date_num, f.adj_close, f.vrat, f.drat, f.splits, f.adj2, f.adj5, f.adj10,
       n.label, n.scaled, n.label_min, n.label_max, s.role, s.rows_after, e.status
FROM f JOIN n USING (ticker, date) JOIN s USING (ticker, date) JOIN e USING (ticker)
WHERE e.status <> 'excluded'
"""

PRICE_TARGET = f"""
WITH e AS ({FORECAST_ELIGIBILITY}),
l AS ({LAST_CLOSE}),
n AS (SELECT ticker, arg_max((label_max - label_min) * scaled + label_min, date) AS pct
      FROM ({NORMALIZE_LABEL}) WHERE label IS NOT NULL GROUP BY ticker)
SELECT e.ticker, e.status, l.close_last,
       CASE WHEN e.status = 'ok' THEN NULL ELSE -1.0 END AS mae,
       CASE WHEN e.status = 'ok' THEN n.pct ELSE -1.0 END AS predict_pct,
       l.close_last * (1 + CASE WHEN e.status = 'ok' THEN n.pct ELSE -1.0 END) AS predict
FROM e JOIN l USING (ticker) LEFT JOIN n USING (ticker)
"""

UPDATE_WATCHLIST = f"""
WITH p AS ({PRICE_TARGET}), l AS ({LAST_CLOSE})
SELECT w.ticker, w.type, w.name, w.added_on, p.mae, p.predict, p.close_last, l.predict_date,
       p.predict_pct
FROM watchlist w LEFT JOIN p USING (ticker) LEFT JOIN l USING (ticker)
"""

_CUTOFF = "TIMESTAMPTZ '2026-09-01 00:00:00+00'"

HISTORY_RESTATEMENT = f"""
WITH b AS ({build_history_sql(f"(SELECT * FROM bars WHERE fetched_at < {_CUTOFF})")}),
a AS ({BUILD_HISTORY}),
j AS (SELECT COALESCE(b.ticker, a.ticker) AS ticker, COALESCE(b.date, a.date) AS date,
             b.ticker IS NOT NULL AS in_before, a.ticker IS NOT NULL AS in_after,
             b.adj_close AS adj_close_before, a.adj_close AS adj_close_after,
             b.real AS real_before, a.real AS real_after
      FROM b FULL OUTER JOIN a ON a.ticker = b.ticker AND a.date = b.date)
SELECT * FROM j
WHERE in_before <> in_after
   OR (adj_close_before IS NULL) <> (adj_close_after IS NULL)
   OR abs(adj_close_before - adj_close_after) > 1e-9 * greatest(abs(adj_close_before), abs(adj_close_after))
   OR (real_before IS NULL) <> (real_after IS NULL)
   OR abs(real_before - real_after) > 1e-9 * greatest(abs(real_before), abs(real_after))
"""
