"""The two stored forms of a snapshot day.

Bronze folders use yyyyMMdd; the clean and summary tables store yyyy-MM-dd.
The run date is always the day being processed, passed in by the caller, never
the clock, so backfills and runs that cross midnight keep their day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_date_of(bronze_day: Column | str) -> Column:
    """yyyyMMdd text to yyyy-MM-dd text (null when it is not such a day)."""
    c = F.col(bronze_day) if isinstance(bronze_day, str) else bronze_day
    return F.date_format(F.try_to_date(c, "yyyyMMdd"), "yyyy-MM-dd")


def bronze_day_of(run_date: Column | str) -> Column:
    """yyyy-MM-dd text to yyyyMMdd text."""
    c = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.date_format(F.try_to_date(c, "yyyy-MM-dd"), "yyyyMMdd")


def parse_day(day: str | _dt.date) -> _dt.date:
    """Accept a date, 'yyyyMMdd' or 'yyyy-MM-dd'; anything else raises."""
    if isinstance(day, _dt.date):
        return day
    text = str(day).strip()
    for fmt in ("%Y%m%d", "%Y-%m-%d"):
        try:
            return _dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    raise ValueError(f"not a day: {day!r}")


def as_bronze_day(day: str | _dt.date) -> str:
    return parse_day(day).strftime("%Y%m%d")


def as_run_date(day: str | _dt.date) -> str:
    return parse_day(day).strftime("%Y-%m-%d")


def today_utc() -> _dt.date:
    """Today's date in UTC, resolved once by the caller of a run."""
    return _dt.datetime.now(_dt.timezone.utc).date()


def utc_day(ts: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, fmt)
