r"""Strict parsers for string columns.

Spark's casts are lenient: they trim whitespace and accept ``2023-02`` as a date. Each parser here first validates
the entire string against its format and returns null on a mismatch. The patterns end in ``\z`` because
``$`` would allow a trailing newline.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from estate_analytics.model import PRICE_TYPE, Table, TextFormat

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
TIME_PATTERN = rf"{HOUR_MINUTE_PATTERN}(:[0-5][0-9])?"
# A phone number is ddd-ddd-dddd in ASCII digits, and does not start with 0.
PHONE_PATTERN = r"[1-9][0-9]{2}-[0-9]{3}-[0-9]{4}"
# Required format for each declared type. A cast alone would also silently lose a fifth decimal place.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    PRICE_TYPE: r"[+-]?[0-9]+(\.[0-9]{1,4})?",
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{DATE_PATTERN}[ T]{HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]{{1,6}})?",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Returns null for null input."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, type_name: str) -> Column:
    """Parse a string as the given type, returning null if it is invalid."""
    if type_name == "string":
        return text
    return when(is_full_match(text, TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return parse_as(text, "date")


def parse_time(text: Column) -> Column:
    """Parse ``HH:mm`` or ``HH:mm:ss`` into seconds since midnight."""
    hours, minutes, seconds = (
        substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(
        is_full_match(text, TIME_PATTERN),
        hours * 3600 + minutes * 60 + coalesce(seconds, lit(0)),
    )


def parse_bit(text: Column) -> Column:
    """Parse ``1``/``true`` or ``0``/``false`` as a boolean, ignoring case."""
    return when(is_full_match(text, "(?i)1|true"), True).when(
        is_full_match(text, "(?i)0|false"), False
    )


def is_valid_phone(phone: Column) -> Column:
    """Check whether a phone number is well formed. Null is treated as invalid."""
    return coalesce(is_full_match(phone, PHONE_PATTERN), lit(False))


PARSERS: dict[TextFormat, Callable[[Column], Column]] = {
    TextFormat.DATE: parse_date,
    TextFormat.TIME: parse_time,
    TextFormat.BIT: parse_bit,
}


def parse_text_columns(df: DataFrame, table: Table) -> DataFrame:
    """Parse the table's date, time and bit columns that are still strings. Invalid values become null."""
    dtypes = dict(df.dtypes)
    fields_to_parse = [
        field
        for field in table.fields
        if field.text_format and dtypes.get(field.name) == "string"
    ]
    return df.withColumns(
        {
            field.name: PARSERS[field.text_format](col(field.name))
            for field in fields_to_parse
        }
    )
