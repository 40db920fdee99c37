"""SQL statements: next-period keys and per-ticker attachment of market-wide series."""

from tidemark.sql.prices import CLEAN_BARS

_PERIOD = {"week": "weekofyear({d})", "month": "month({d})", "quarter": "quarter({d})"}
_N = {"week": 52, "month": 12, "quarter": 4}

PERIOD_KEYS = """
SELECT obs_date, unit, period, year, period % n + 1 AS next_period,
       CASE WHEN period % n + 1 = 1 THEN year + 1 ELSE year END AS join_year
FROM (
  SELECT obs_date, u.unit, u.n, CAST(year(obs_date) AS INTEGER) AS year,
         CAST(CASE u.unit WHEN 'week' THEN weekofyear(obs_date) WHEN 'month' THEN month(obs_date)
              ELSE quarter(obs_date) END AS INTEGER) AS period
  FROM (SELECT DISTINCT obs_date FROM series_obs),
       (VALUES ('week', 52), ('month', 12), ('quarter', 4)) u(unit, n)
)
"""


def _consolidate(series: str, unit: str) -> str:
    per_bar = _PERIOD[unit].format(d="date")
    per_obs = _PERIOD[unit].format(d="obs_date")
    n = _N[unit]
    return f"""
WITH b AS (SELECT ticker, date, close, {per_bar} AS period, year(date) AS year FROM ({CLEAN_BARS})),
o AS (SELECT value, {per_obs} % {n} + 1 AS period,
             CASE WHEN {per_obs} % {n} + 1 = 1 THEN year(obs_date) + 1 ELSE year(obs_date) END AS year
      FROM series_obs WHERE series = '{series}' AND ticker IS NULL),
t AS (SELECT DISTINCT ticker FROM b)
SELECT b.ticker, b.date, b.close, o.value FROM b LEFT JOIN o ON o.period = b.period AND o.year = b.year
UNION ALL
SELECT t.ticker, NULL, NULL, o.value FROM t, o
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ticker = t.ticker AND b.period = o.period AND b.year = o.year)
"""


CONSOLIDATE_WEEKLY = _consolidate("jobless_claims", "week")
CONSOLIDATE_MONTHLY = _consolidate("policy_rate", "month")
CONSOLIDATE_QUARTERLY = _consolidate("gdp_growth", "quarter")
