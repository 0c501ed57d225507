"""Date arithmetic on timezone-naive timestamps.

``date_trunc`` and ``unix_timestamp`` use the session time zone and shift timestamps that fall
in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column

DAYS_PER_WEEK = 7


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000."""
    return F.lit(day.isoformat()).cast("date")


def event_date(timestamp: ColumnOrName = "time") -> Column:
    return as_column(timestamp).cast("date")


def days_before(day: date, days: int) -> Column:
    return F.date_sub(date_literal(day), days)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``."""
    return as_column(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)


def interval_to_seconds(interval: ColumnOrName) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    return F.floor(as_column(interval).cast("decimal(20,6)")).cast("long")
