"""SQL statements: figures known on each day, forecasts against what followed, split-adjusted prices."""

from tidemark.sql.panel import OWN_ROWS
from tidemark.sql.prices import CLEAN_BARS, DAY_ACTIONS, DIVIDEND_FACTOR, WATCHLIST_TICKERS

_KNOWN = """
LEFT JOIN (
  SELECT b.ticker, b.date, o.value,
         ROW_NUMBER() OVER (PARTITION BY b.ticker, b.date
                            ORDER BY o.obs_date DESC, o.published_at DESC, o.value DESC) AS rn
  FROM b JOIN series_obs o ON o.ticker = b.ticker AND o.series = '{series}'
    AND o.value IS NOT NULL AND NOT isnan(o.value) AND CAST(timezone('UTC', o.published_at) AS DATE) < b.date
) {series} ON {series}.ticker = b.ticker AND {series}.date = b.date AND {series}.rn = 1
"""

FUNDAMENTALS_HISTORY = f"""
WITH b AS (SELECT ticker, date, close FROM ({CLEAN_BARS}))
SELECT b.ticker, b.date, b.close, eps.value AS eps, short_interest.value AS short_interest, sales.value AS sales
FROM b {"".join(_KNOWN.format(series=s) for s in ("eps", "short_interest", "sales"))}
"""

FORECAST_OUTCOMES = f"""
WITH made AS (
  SELECT DISTINCT ticker, predict_date, predict_pct
  FROM (SELECT ticker, predict_date, predict_pct, mae FROM watchlist
        UNION ALL SELECT ticker, predict_date, predict_pct, mae FROM forecast_log)
  WHERE predict_date IS NOT NULL AND predict_pct IS NOT NULL AND NOT isnan(predict_pct) AND mae IS DISTINCT FROM -1
),
priced AS (
  SELECT ticker, date, adj_close, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY date) AS n
  FROM ({DIVIDEND_FACTOR}) WHERE adj_close > 0
),
based AS (
  SELECT m.*, (SELECT MAX(n) FROM priced p WHERE p.ticker = m.ticker AND p.date <= m.predict_date) AS n FROM made m
),
seen AS (
  SELECT b.ticker, b.predict_date, b.predict_pct, MIN(p.date) AS base_date,
         MIN(CASE WHEN p.n = b.n THEN p.adj_close END) AS base_close,
         COUNT(p.n) AS bars_seen, MAX(p.adj_close) AS best_close
  FROM based b LEFT JOIN priced p ON p.ticker = b.ticker AND p.n BETWEEN b.n AND b.n + 249
  GROUP BY 1, 2, 3
)
SELECT ticker, predict_date, predict_pct, base_date, base_close, CAST(bars_seen AS INTEGER) AS bars_seen,
       bars_seen = 250 AS complete, best_close, base_close * (1 + predict_pct) AS target,
       CASE WHEN best_close >= base_close * (1 + predict_pct) THEN TRUE WHEN bars_seen = 250 THEN FALSE END AS reached,
       CASE WHEN bars_seen = 250 THEN best_close / base_close - 1 END AS realized_pct
FROM seen
"""

FORECAST_SKILL = f"""
WITH o AS ({FORECAST_OUTCOMES}),
ranks AS (
  SELECT a.predict_date, a.predict_pct, a.realized_pct, a.reached,
         (SELECT COUNT(*) FILTER (b.predict_pct < a.predict_pct) + COUNT(*) FILTER (b.predict_pct = a.predict_pct) / 2.0
          FROM o b WHERE b.predict_date = a.predict_date AND b.complete) AS p,
         (SELECT COUNT(*) FILTER (b.realized_pct < a.realized_pct) + COUNT(*) FILTER (b.realized_pct = a.realized_pct) / 2.0
          FROM o b WHERE b.predict_date = a.predict_date AND b.complete) AS r
  FROM o a WHERE a.complete
)
SELECT o.predict_date, COUNT(*) AS forecasts, COUNT(*) FILTER (o.complete) AS complete, any_value(s.e) AS mean_abs_error,
       any_value(s.bias) AS bias, any_value(s.share) AS reached_share, any_value(s.rank_corr) AS rank_corr
FROM o LEFT JOIN (
  SELECT predict_date, AVG(ABS(predict_pct - realized_pct)) AS e, AVG(predict_pct - realized_pct) AS bias,
         AVG(CASE WHEN reached THEN 1.0 ELSE 0.0 END) AS share,
         CASE WHEN COUNT(DISTINCT p) > 1 AND COUNT(DISTINCT r) > 1 THEN corr(p, r) END AS rank_corr
  FROM ranks GROUP BY predict_date
) s ON s.predict_date = o.predict_date
GROUP BY o.predict_date
"""

# Prices are multiplied by the later splits of their ticker one by one, not by a running product.
SPLIT_ADJUSTED_PANEL = f"""
WITH raw AS ({OWN_ROWS}),
events AS (SELECT ticker, date, splits FROM ({DAY_ACTIONS})
           WHERE splits > 0 AND NOT isnan(splits) AND ticker IN ({WATCHLIST_TICKERS})),
firsts AS (SELECT ticker, MIN(date) AS first_date FROM raw GROUP BY ticker),
grid AS (SELECT f.ticker, c.date FROM firsts f JOIN (SELECT DISTINCT date FROM raw) c ON c.date >= f.first_date
         WHERE c.date > DATE '1899-12-30'),
factors AS (
  SELECT g.ticker, g.date, COALESCE(product(1 / e.splits), 1.0) AS split_factor
  FROM grid g LEFT JOIN events e ON e.ticker = g.ticker AND e.date > g.date GROUP BY 1, 2
)
SELECT f.ticker, f.date,
       {", ".join(f"last_value(o.{c} IGNORE NULLS) OVER w AS {c}" for c in ("dividends", "splits"))},
       {", ".join(f"last_value(o.{c} * f.split_factor IGNORE NULLS) OVER w AS {c}" for c in ("open", "high", "low", "close", "adj_close"))},
       last_value(o.volume IGNORE NULLS) OVER w AS volume,
       CAST(f.date - DATE '1899-12-30' AS INTEGER) AS date_num, f.split_factor
FROM factors f LEFT JOIN raw o ON o.ticker = f.ticker AND o.date = f.date
WINDOW w AS (PARTITION BY f.ticker ORDER BY f.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
