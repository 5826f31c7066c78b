"""Normalize string join keys so that comparisons ignore case and trailing spaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lower, rtrim

KEY_NAMES = {
    "apartment_no": "apartment_key",
    "contractor_id": "contractor_key",
    "event_id": "event_key",
    "parking_id": "parking_key",
    "room_no": "room_key",
    "service_id": "service_key",
}


def match_key(text: Column | str) -> Column:
    """Normalize a string key by lowercasing it and trimming trailing spaces.

    Leading spaces, other whitespace and accents remain significant. A plain string is used instead of a
    collation so that joins and aggregates on it remain hash-based.
    """
    return lower(rtrim(text))


def significant_length(text: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return length(rtrim(text))


def with_join_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Add a normalized join key for each column, for example ``service_key`` for ``service_id``."""
    return df.withColumns({KEY_NAMES[column]: match_key(column) for column in columns})


def replace_with_join_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each column with its normalized join key, so a join takes the original column from the parent table."""
    return with_join_keys(df, *columns).drop(*columns)
