"""Exact monetary arithmetic. Amounts stay decimal; only ratios are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, zeroifnull

from estate_analytics.model import TOTAL_TYPE


def as_total(amount: Column | str) -> Column:
    """Cast an amount to the type used for report totals, replacing null with 0."""
    return zeroifnull(amount).cast(TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, ignoring nulls and returning 0 for empty input."""
    return as_total(F.sum(amount))


def share(amount: Column, total: Column) -> Column:
    """Return ``amount / total``, or null if the total is 0."""
    return try_divide(amount.cast("double"), total.cast("double"))
