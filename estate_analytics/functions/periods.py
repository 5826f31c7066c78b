"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    hour,
    lit,
    to_date,
    trunc,
    unix_date,
)

SECONDS_PER_DAY = 86_400


def month_start(date_or_timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_or_timestamp), "month")


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date to an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def from_month_index(month_index: Column) -> Column:
    """Convert an index from :func:`to_month_index` to the first day of that month."""
    return add_months(
        lit(date(2000, 1, 1)), (month_index - (2000 * 12 + 1)).cast("int")
    )


def to_hour_index(timestamp: Column | str) -> Column:
    """Convert a timestamp to an index that increases by one per hour."""
    return unix_date(to_date(timestamp)).cast("bigint") * 24 + hour(timestamp)


def is_before(timestamp: Column | str, cutoff_date: date) -> Column:
    """Check whether a timestamp is before the start of ``cutoff_date``. Returns false for null input."""
    return coalesce(to_date(timestamp) < lit(cutoff_date), lit(False))


def shift_months(start_date: date, months: int) -> date:
    """Add ``months`` to ``start_date`` and return the first day of the resulting month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, 1)
