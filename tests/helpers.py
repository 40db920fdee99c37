"""Builders of small made-up feed tables for unit tests."""

import datetime as dt

from tidemark import schemas

FETCH = dt.datetime(2026, 6, 1, 2, 0, 0)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def utc_midnight(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s + "T00:00:00")


def bars_df(spark, rows):
    """rows: (ticker, 'YYYY-MM-DD', close[, volume[, fetched_at]]) on a UTC venue."""
    out = []
    for r in rows:
        ticker, d = r[0], r[1]
        close = None if r[2] is None else float(r[2])
        volume = r[3] if len(r) > 3 else 1000
        fetched = r[4] if len(r) > 4 else FETCH
        out.append((ticker, utc_midnight(d), "UTC", "XTST", close, close, close, close, close,
                    volume, fetched))
    return spark.createDataFrame(out, schemas.BARS)


def actions_df(spark, rows):
    """rows: (ticker, 'YYYY-MM-DD', dividends, splits)."""
    out = [(t, utc_midnight(d), "UTC", float(dv), float(sp)) for t, d, dv, sp in rows]
    return spark.createDataFrame(out, schemas.CORP_ACTIONS)


def watchlist_df(spark, rows):
    """rows: (ticker, type)."""
    out = [(t, ty, f"{t} Holdings", None, None, None, None, None, None) for t, ty in rows]
    return spark.createDataFrame(out, schemas.WATCHLIST)
