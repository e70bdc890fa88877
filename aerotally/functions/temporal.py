"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Moment = datetime | date | str

# Default "now" for every job: the time at which the carrier's extract was taken.
SNAPSHOT_TIME = datetime(2024, 6, 1, 12)
SNAPSHOT_DATE = SNAPSHOT_TIME.date()
# Lower date bound when computing a plane's all-time distance.
MIN_RECORD_DATE = date(1800, 1, 1)

MINUTES_PER_DAY = 24 * 60


def moment(value: Moment | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or the current time at query execution for ``None``."""
    return F.expr(timestamp_sql(value))


def timestamp_sql(value: Moment | None) -> str:
    """Return the SQL expression string for ``moment(value)``."""
    if value is None:
        return "localtimestamp()"
    return f"TIMESTAMP_NTZ '{datetime.fromisoformat(str(value))}'"


def minute_interval(minutes: int) -> Column:
    """Return a day-time interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def year_before(time: Column) -> Column:
    """Subtract one calendar year; 29 February maps to 28 February."""
    return time - F.make_ym_interval(F.lit(1))


def clamp_to_now(time: Column, now: Column) -> Column:
    """Return the earlier of ``time`` and ``now``, or ``now`` if ``time`` is null."""
    return F.least(time, now)


def reporting_window(
    start: Moment | None, end: Moment | None, now: Moment | None
) -> tuple[Column, Column]:
    """Return a report's bounds. ``start`` defaults to a year before ``now``, regardless of ``end``."""
    window_start = year_before(moment(now)) if start is None else moment(start)
    return window_start, moment(now if end is None else end)


def epoch_minutes(time: Column | str) -> Column:
    """Return the number of whole minutes since 1970-01-01 00:00."""
    epoch_days = F.unix_date(F.to_date(time)).cast("bigint")
    return epoch_days * MINUTES_PER_DAY + F.hour(time) * 60 + F.minute(time)


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries between two timestamps: 10:00:59 to 10:01:00 is 1."""
    return epoch_minutes(end) - epoch_minutes(start)


def month_index(time: Column | str) -> Column:
    """Return the number of whole months since January of year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates or timestamps: 31 January to 1 February is 1."""
    return month_index(end) - month_index(start)


def completed_years(born: Column | str, on: Column | str) -> Column:
    """Return the age in whole years on a given date, negative before birth.

    In non-leap years, a 29 February birthday falls on 1 March.
    """

    def month_day_key(date_col: Column | str) -> Column:
        return F.month(date_col) * 100 + F.dayofmonth(date_col)

    return (
        F.year(on)
        - F.year(born)
        - (month_day_key(on) < month_day_key(born)).cast("int")
    )


def month_start(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time), "month")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(time) + F.make_dt_interval(hours=F.hour(time))


def start_of_day(day: Column | str) -> Column:
    """Truncate a date or timestamp to midnight, as a ``timestamp_ntz``."""
    return F.to_date(day).cast("timestamp_ntz")
