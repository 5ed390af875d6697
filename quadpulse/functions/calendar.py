"""UTC calendar arithmetic on epoch seconds.

Day numbers are epoch days (days since 1970-01-01) computed with plain arithmetic, so results do
not depend on the session or system time zone.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
WEEK = 7 * DAY

# Reports are due on Fridays (Monday is 0) and on the first day of a month.
WEEKLY_REPORT_WEEKDAY = 4
MONTHLY_REPORT_DAY = 1


def period_number(period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the action's timestamp."""
    return F.floor(F.col("server_timestamp") / period_seconds)


def period_start(period: Column, period_seconds: int) -> Column:
    """Return the start of a numbered period in epoch seconds, or null on 64-bit overflow."""
    return F.try_multiply(period, F.lit(period_seconds))


def day_number() -> Column:
    return period_number(DAY)


def day_to_date(epoch_day: Column) -> Column:
    """Convert an epoch day to a date, or null if it is out of range."""
    return F.date_from_unix_date(epoch_day.try_cast("int"))


def week_start_day(epoch_day: Column) -> Column:
    """Truncate an epoch day to the start of its ISO week. Day 0 was a Thursday."""
    return epoch_day - F.pmod(epoch_day + 3, F.lit(7))


def week_key(epoch_day: Column) -> Column:
    """Return the ISO week key for an epoch day, e.g. 2026_w53."""
    date_col = day_to_date(epoch_day)
    year = F.extract(F.lit("YEAROFWEEK"), date_col).cast("string")
    return F.concat(
        year, F.lit("_w"), F.lpad(F.weekofyear(date_col).cast("string"), 2, "0")
    )


def is_weekly_report_due(epoch_day: Column) -> Column:
    return F.weekday(day_to_date(epoch_day)) == WEEKLY_REPORT_WEEKDAY


def is_monthly_report_due(epoch_day: Column) -> Column:
    return F.dayofmonth(day_to_date(epoch_day)) == MONTHLY_REPORT_DAY


def to_utc_datetime(epoch_seconds: int) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def run_week_key(run_date: date) -> str:
    """Return the ISO week key under which a run on `run_date` stores its summaries."""
    return run_date.strftime("%G_w%V")


def date_to_day_number(run_date: date) -> int:
    """Convert a date to an epoch day."""
    return (run_date - date(1970, 1, 1)).days
