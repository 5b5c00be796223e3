"""Time expressions that are UTC by construction, whatever the session zone.

Days and hours come from integer arithmetic on epoch values, and date-time
texts are parsed with an explicit ``+00:00`` offset, so a job gives the same
answer on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896

# Layout of date-time texts in the change stream and of plain dates.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def utc_date_from_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value; null outside the years 1 to 9999."""
    days = F.floor(ms / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(F.when(days.between(FIRST_DAY, LAST_DAY), days).try_cast("int"))


def utc_hour_from_ms(ms: Column) -> Column:
    """Two-digit UTC hour of an epoch-millisecond value."""
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def parse_utc_datetime(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` UTC text as a timestamp; null when unparseable."""
    return F.try_to_timestamp(
        F.concat(text, F.lit(" +00:00")), F.lit(DATETIME_FORMAT + " XXX")
    )


def parse_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null when absent or not a valid date."""
    return F.try_to_date(text, DATE_FORMAT)


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def utc_hour_of(ts: Column) -> Column:
    """Two-digit UTC hour of a timestamp."""
    hour = F.floor(F.pmod(F.unix_seconds(ts), F.lit(86_400)) / F.lit(3_600)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def completed_years(birthday: Column, as_of: Column) -> Column:
    """Age in completed years: year difference, minus one before the birthday.

    Someone born on 29 February turns a year older on 1 March in non-leap
    years.  A null birthday gives null; a birthday after ``as_of`` is negative.
    """
    before_birthday = (F.month(as_of) * 100 + F.dayofmonth(as_of)) < (
        F.month(birthday) * 100 + F.dayofmonth(birthday)
    )
    return (F.year(as_of) - F.year(birthday) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def report_window(as_of, days):
    """Inclusive date window ``[as_of - days, as_of - 1]`` of the dashboard reports.

    ``days`` is 1, 7 or 30 on the dashboard; missing or below 1 means 7.
    Returns (start, end, days) with ``datetime.date`` bounds.
    """
    import datetime as _dt

    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    if days is None or int(days) < 1:
        days = 7
    days = int(days)
    return as_of - _dt.timedelta(days=days), as_of - _dt.timedelta(days=1), days
