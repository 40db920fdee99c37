"""tidemark: daily equity price analytics on Spark.

Dividend-adjusted prices, calendar alignment, rolling features, forward-return
labels, per-ticker boosted-stump forecasts with walk-forward validation, and
CSV/warehouse loading, all as lazy DataFrame transformations keyed by
``(ticker, date)``.
"""

__version__ = "0.1.0"
