"""Calendar expressions: exchange-local trading dates, date serials, period keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Day zero of the spreadsheet date serial.
SERIAL_EPOCH = "1899-12-30"

# Number of periods in a year for each unit of the next-period keys.
PERIODS_PER_YEAR = {"week": 52, "month": 12, "quarter": 4}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trading_date(ts="ts", tz="tz") -> Column:
    """Calendar date of the instant ``ts`` in the IANA zone ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (historical offsets and daylight saving included); the day number
    is then taken from the shifted epoch microseconds, so the result does not
    depend on the session time zone.
    """
    local = F.from_utc_timestamp(_col(ts), _col(tz))
    days = F.floor(F.unix_micros(local) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_serial(date="date") -> Column:
    """Days since 1899-12-30, the spreadsheet date serial."""
    return F.datediff(_col(date), F.lit(SERIAL_EPOCH).cast("date")).cast("int")


def period_of(date, unit: str) -> Column:
    """ISO week number, month or quarter of a date."""
    d = _col(date)
    if unit == "week":
        return F.weekofyear(d)
    if unit == "month":
        return F.month(d)
    if unit == "quarter":
        return F.quarter(d)
    raise ValueError(f"unknown period unit {unit!r}")


def next_period_keys(date, unit: str):
    """Key of the period after the one holding ``date``.

    Returns ``(next_period, join_year)``: the period number wraps with
    ``period % n + 1`` and the calendar year (never the ISO year) moves on by
    one when the next period is the first. ISO week 53 thus maps to week 2 of
    the same year, and a January day still in ISO week 52 maps a year ahead.
    """
    n = PERIODS_PER_YEAR[unit]
    nxt = (period_of(date, unit) % F.lit(n) + F.lit(1)).cast("int")
    year = F.year(_col(date))
    join_year = F.when(nxt == 1, year + 1).otherwise(year).cast("int")
    return nxt, join_year


def period_start(date, unit: str) -> Column:
    """First day of the week (Monday), month or quarter holding ``date``."""
    return F.trunc(_col(date), unit)


def next_period_start(date, unit: str) -> Column:
    """First day of the period after the one holding ``date``.

    An alternative to :func:`next_period_keys` that keys periods by their
    start date, so ISO week 53 and New-Year weeks attach to the right week.
    """
    start = period_start(date, unit)
    if unit == "week":
        return F.date_add(start, 7)
    return F.add_months(start, 1 if unit == "month" else 3)
