"""The calendar grid, and which tickers a forecast by type makes training rows for."""

from pyspark.sql import functions as F

from tests.helpers import actions_df, bars_df, day, watchlist_df
from tidemark.operators.align import calendar_grid
from tidemark.plans.forecast import Forecast, ForecastConfig


def test_grid_computes_the_calendar_once(spark):
    own = spark.createDataFrame(
        [("A", day("2024-01-31")), ("B", day("2024-03-01")), ("B", day("2024-02-29"))], "ticker string, date date")
    counted = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            counted.add(1)
            yield row

    calendar = spark.createDataFrame(own.select("date").rdd.mapPartitions(count), "date date")
    grid = sorted((x.ticker, str(x.date)) for x in calendar_grid(own, calendar).collect())
    assert grid == [("A", "2024-01-31"), ("A", "2024-02-29"), ("A", "2024-03-01"), ("B", "2024-02-29"), ("B", "2024-03-01")]
    assert counted.value == 3


def test_excluded_tickers_give_dates_but_no_training_rows(spark):
    """Made-up feed: the fund trades every day, the stock every other day; the panel has all days for both."""
    days = [str(x.d) for x in spark.range(400).select(F.date_add(F.lit("2020-01-01"), F.col("id").cast("int")).alias("d")).collect()]
    bars = [("FUND", d, 10 + i % 7) for i, d in enumerate(days)] + [("STOCK", d, 20 + i % 5) for i, d in enumerate(days[::2])]
    watchlist = watchlist_df(spark, [("FUND", "etf"), ("STOCK", "stock")])
    run = Forecast(watchlist, bars_df(spark, bars), actions_df(spark, []), ForecastConfig(ticker_type="stock"))
    assert run.panel.groupBy("ticker").count().orderBy("ticker").collect() == [("FUND", 400), ("STOCK", 400)]
    assert [x.ticker for x in run.training.select("ticker").distinct().collect()] == ["STOCK"]
    status = {x.ticker: (x.status, x.close_last is None) for x in run.output(run.results(
        spark.createDataFrame([], "ticker string, predict_pct double"), None)).collect()}
    assert status == {"FUND": ("excluded", False), "STOCK": ("short_history", False)}
