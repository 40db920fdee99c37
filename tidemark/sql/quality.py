"""SQL statements: data-quality reports on the feeds."""

from tidemark.sql.prices import CLEAN_BARS

BARS_VALIDATION = f"""
WITH raw AS (SELECT *, CAST(timezone(tz, ts) AS DATE) AS date FROM bars),
dist AS (SELECT ticker, COUNT(*) AS n FROM (SELECT DISTINCT * FROM bars) GROUP BY ticker),
corr AS (SELECT ticker, COUNT(*) AS corrected_days FROM (
           SELECT ticker, date FROM raw GROUP BY 1, 2 HAVING COUNT(DISTINCT fetched_at) > 1)
         GROUP BY ticker),
late AS (SELECT r.ticker, COUNT(*) AS late_rows FROM raw r
         WHERE EXISTS (SELECT 1 FROM raw s WHERE s.ticker = r.ticker AND s.date > r.date
                       AND s.fetched_at < r.fetched_at)
         GROUP BY r.ticker),
clean AS (SELECT ticker, SUM(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS null_close,
                 SUM(CASE WHEN close <= 0 THEN 1 ELSE 0 END) AS nonpositive_close,
                 SUM(CASE WHEN volume IS NULL THEN 1 ELSE 0 END) AS null_volume
          FROM ({CLEAN_BARS}) GROUP BY ticker)
SELECT r.ticker, MIN(r.venue) AS venue, COUNT(*) AS rows, COUNT(DISTINCT r.date) AS days,
       COUNT(*) - ANY_VALUE(d.n) AS repeated_rows, COALESCE(ANY_VALUE(c.corrected_days), 0) AS corrected_days,
       ANY_VALUE(k.null_close) AS null_close, ANY_VALUE(k.nonpositive_close) AS nonpositive_close,
       ANY_VALUE(k.null_volume) AS null_volume, COALESCE(ANY_VALUE(l.late_rows), 0) AS late_rows,
       MIN(r.date) AS first_date, MAX(r.date) AS last_date
FROM raw r JOIN dist d USING (ticker) LEFT JOIN corr c USING (ticker)
LEFT JOIN late l USING (ticker) LEFT JOIN clean k USING (ticker)
GROUP BY r.ticker
"""

CORP_ACTIONS_VALIDATION = f"""
WITH d AS (SELECT DISTINCT *, CAST(timezone(tz, ts) AS DATE) AS date FROM corp_actions),
c AS ({CLEAN_BARS})
SELECT d.ticker, ANY_VALUE(r.n) AS rows, ANY_VALUE(r.n) - COUNT(*) AS repeated_rows,
       SUM(CASE WHEN dividends = 0 AND splits = 0 THEN 1 ELSE 0 END) AS empty_rows,
       SUM(CASE WHEN dividends <> 0 THEN 1 ELSE 0 END) AS dividend_days,
       SUM(CASE WHEN splits <> 0 THEN 1 ELSE 0 END) AS split_days,
       SUM(CASE WHEN c.ticker IS NULL THEN 1 ELSE 0 END) AS no_bar_days,
       SUM(CASE WHEN dividends <> 0 AND c.close > 0 AND dividends >= c.close THEN 1 ELSE 0 END)
         AS dividend_ge_close
FROM d JOIN (SELECT ticker, COUNT(*) AS n FROM corp_actions GROUP BY ticker) r USING (ticker)
LEFT JOIN c ON c.ticker = d.ticker AND c.date = d.date
GROUP BY d.ticker
"""

SERIES_OBS_VALIDATION = """
WITH g AS (SELECT *, MIN(freq) OVER (PARTITION BY series, ticker) AS gf FROM series_obs),
k AS (SELECT *, CASE gf WHEN 'week' THEN weekofyear(obs_date) WHEN 'month' THEN month(obs_date)
                 ELSE quarter(obs_date) END AS period, year(obs_date) AS year,
             NOT COALESCE(CASE gf WHEN 'week' THEN isodow(obs_date) = 5
                          WHEN 'month' THEN obs_date = last_day(obs_date)
                          WHEN 'quarter' THEN obs_date = last_day(obs_date) AND month(obs_date) % 3 = 0
                          END, FALSE) AS off_end
      FROM g)
SELECT series, ticker, MIN(gf) AS freq, COUNT(*) AS rows,
       SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_values,
       MIN(obs_date) AS first_obs, MAX(obs_date) AS last_obs,
       (SELECT COUNT(*) FROM (SELECT 1 FROM k k2
          WHERE k2.series = k.series AND k2.ticker IS NOT DISTINCT FROM k.ticker
          GROUP BY period, year HAVING COUNT(*) > 1)) AS repeated_periods,
       SUM(CASE WHEN off_end THEN 1 ELSE 0 END) AS off_end
FROM k GROUP BY series, ticker
"""
