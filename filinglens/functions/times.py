"""Day arithmetic in UTC, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_midnight(day: Column) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def report_day(as_of: Column) -> Column:
    """The day a run reports on: the day before its run date."""
    return F.date_sub(as_of, 1)


def as_date(value) -> dt.date:
    """A run-date parameter given as a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
