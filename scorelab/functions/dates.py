"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    unix_seconds,
    year,
)

from scorelab.functions.numeric import ColumnOrNumber, column

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: ColumnOrNumber) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(column(timestamp)) / SECONDS_PER_DAY).cast("int")
    )


def completed_years(start: ColumnOrNumber, end: ColumnOrNumber) -> Column:
    """Return the number of full years from ``start`` to ``end``; negative when ``start`` is the later date."""

    def to_month_day(date: Column) -> Column:
        return month(date) * 100 + dayofmonth(date)

    start, end = column(start), column(end)
    return (
        year(end) - year(start) - (to_month_day(end) < to_month_day(start)).cast("int")
    )
