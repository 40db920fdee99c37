"""SQL statements: clean bars, actions, dividend factor, labels and forward maxima."""

NAN_TO_NULL = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

def clean_bars_sql(source: str = "bars") -> str:
    """One bar per (ticker, trading date) of ``source``: the latest fetch, then the greater ts."""
    return f"""
SELECT r.ticker, r.date, r.ts, r.tz, r.venue, r.open, r.high, r.low, r.close, r.adj_close,
       r.volume, r.fetched_at, CAST(v.versions AS INTEGER) AS versions
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, ts DESC) AS rn
  FROM (
    SELECT ticker, CAST(timezone(tz, ts) AS DATE) AS date, ts, tz, venue,
           {NAN_TO_NULL.format(c='open')} AS open, {NAN_TO_NULL.format(c='high')} AS high,
           {NAN_TO_NULL.format(c='low')} AS low, {NAN_TO_NULL.format(c='close')} AS close,
           {NAN_TO_NULL.format(c='adj_close')} AS adj_close, volume, fetched_at
    FROM {source}
  )
) r
JOIN (
  SELECT ticker, CAST(timezone(tz, ts) AS DATE) AS date, COUNT(DISTINCT fetched_at) AS versions
  FROM {source} GROUP BY 1, 2
) v USING (ticker, date)
WHERE r.rn = 1
"""


CLEAN_BARS = clean_bars_sql()

# Corporate actions per (ticker, trading date): distinct rows, dividends summed.
DAY_ACTIONS = """
SELECT ticker, date, SUM(dividends) AS dividends, MAX(splits) AS splits
FROM (SELECT DISTINCT ticker, ts, tz, dividends, splits, CAST(timezone(tz, ts) AS DATE) AS date
      FROM corp_actions)
GROUP BY ticker, date
"""

WATCHLIST_TICKERS = "SELECT DISTINCT ticker FROM watchlist"

TRADING_DATE = """
SELECT DISTINCT ticker, ts, tz, CAST(timezone(tz, ts) AS DATE) AS date,
       strftime(CAST(timezone(tz, ts) AS DATE), '%Y-%m-%d') AS date_text
FROM bars
"""

DATE_SERIAL = """
SELECT date, CAST(date - DATE '1899-12-30' AS INTEGER) AS date_num, (date - DATE '1899-12-30') > 0 AS keep
FROM (SELECT DISTINCT CAST(timezone(tz, ts) AS DATE) AS date FROM bars)
"""

DIVIDEND_LOOKUP = f"""
SELECT c.ticker, c.date, c.close, COALESCE(a.dividends, 0.0) AS dividends
FROM ({CLEAN_BARS}) c LEFT JOIN ({DAY_ACTIONS}) a USING (ticker, date)
"""

DIVIDEND_FACTOR = f"""
SELECT ticker, date, close, dividends, factor, close * factor AS adj_close
FROM (
  SELECT *, product(CASE WHEN dividends <> 0 AND close > 0 THEN (close - dividends) / close ELSE 1.0 END)
            OVER (PARTITION BY ticker ORDER BY date DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS factor
  FROM ({DIVIDEND_LOOKUP})
)
"""

ADJUSTED_MAX_RETURN = f"""
SELECT ticker, date, close, dividends, adj_close,
       CASE WHEN n = 250 AND adj_close <> 0 THEN (mx - adj_close) / adj_close END AS label
FROM (
  SELECT *, COUNT(adj_close) OVER w AS n, MAX(adj_close) OVER w AS mx
  FROM ({DIVIDEND_FACTOR})
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 249 FOLLOWING)
)
"""

REALIZED_FORWARD_MAX = f"""
SELECT ticker, date, adj_close, CASE WHEN n = 250 THEN mx END AS real
FROM (
  SELECT *, COUNT(adj_close) OVER w AS n, MAX(adj_close) OVER w AS mx
  FROM ({DIVIDEND_FACTOR})
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 249 FOLLOWING)
)
"""

FORWARD_FILL = f"""
SELECT ticker, date,
       last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
       last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
       last_value(volume IGNORE NULLS) OVER w AS volume
FROM ({CLEAN_BARS})
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CONSOLIDATE_DAILY = f"""
SELECT COALESCE(b.ticker, a.ticker) AS ticker, COALESCE(b.date, a.date) AS date,
       COALESCE(a.dividends, 0.0) AS dividends, COALESCE(a.splits, 0.0) AS splits,
       b.open, b.high, b.low, b.close, b.volume
FROM ({CLEAN_BARS}) b FULL OUTER JOIN ({DAY_ACTIONS}) a
  ON a.ticker = b.ticker AND a.date = b.date
"""

CORPORATE_ACTIONS_SCAN = f"""
SELECT a.* FROM ({DAY_ACTIONS}) a WHERE a.ticker IN ({WATCHLIST_TICKERS})
"""

PRICE_HISTORY_SCAN = f"""
SELECT ticker, date, open, high, low, close, volume FROM ({CLEAN_BARS})
WHERE ticker IN ({WATCHLIST_TICKERS}) AND date >= DATE '1980-01-01'
"""

WATCHLIST_SCAN = """
SELECT w.ticker, MIN(w.type) AS type, MIN(w.name) AS name, COUNT(*) AS rows,
       EXISTS (SELECT 1 FROM bars b WHERE b.ticker = w.ticker) AS has_bars,
       EXISTS (SELECT 1 FROM corp_actions a WHERE a.ticker = w.ticker) AS has_actions
FROM watchlist w GROUP BY w.ticker
"""

UNIVERSE_FILTER = """
SELECT ticker, 'all' AS ticker_type, MIN(type) AS type, TRUE AS in_universe FROM watchlist GROUP BY ticker
UNION ALL
SELECT ticker, 'stock', MIN(type), COALESCE(MIN(type) = 'stock', FALSE) OR ticker = 'SPY'
FROM watchlist GROUP BY ticker
"""

BARS_UPSERT = CLEAN_BARS
