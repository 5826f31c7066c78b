"""Generic key constraint checks. Parquet does not enforce constraints, so each check scans the full table.

All checks aggregate by key before shuffling, so even a hot key covering a third of the rows shuffles only one row
per input partition. Strings are compared by their match key.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftright,
    when,
)

from estate_analytics.functions.bitsets import bitset_agg
from estate_analytics.functions.keys import match_key
from estate_analytics.operators.joins import lookup_join
from estate_analytics.sources.workspace import materialize


def normalise_for_comparison(df: DataFrame, column: str) -> Column:
    """Return a string column's match key under the same name. Columns of other types are returned unchanged."""
    return (
        match_key(column).alias(column)
        if dict(df.dtypes)[column] == "string"
        else col(column)
    )


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null, and false if no columns are given."""
    return expr(" OR ".join(f"`{column}` IS NULL" for column in columns) or "false")


def find_key_violations(
    batch: DataFrame, key_cols: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Return one row per key in ``batch`` that cannot be inserted, with the first ``rule`` it violates.

    The rules are ``null_key``, ``already_stored`` and ``repeated_in_batch``. ``batch_rows`` and ``stored_rows``
    count the rows with that key on each side. A key containing a null never matches an existing row.
    """
    key_exprs = [normalise_for_comparison(batch, column) for column in key_cols]
    tagged_keys = batch.select(*key_exprs, lit(True).alias("_in_batch"))
    if existing is not None:
        tagged_keys = tagged_keys.union(
            existing.dropna(subset=list(key_cols)).select(*key_exprs, lit(False))
        )
    in_batch = col("_in_batch")
    key_counts = tagged_keys.groupBy(*key_cols).agg(
        count_if(in_batch).alias("batch_rows"), count_if(~in_batch).alias("stored_rows")
    )
    violated_rule = (
        when(any_null(key_cols), "null_key")
        .when(col("stored_rows") > 0, "already_stored")
        .when(col("batch_rows") > 1, "repeated_in_batch")
    )
    checked_keys = key_counts.select(
        *key_cols, violated_rule.alias("rule"), "batch_rows", "stored_rows"
    )
    return checked_keys.filter("batch_rows > 0 AND rule IS NOT NULL")


def has_unique_integers(df: DataFrame, column: str) -> bool:
    """Return whether an integer column contains no nulls or duplicates.

    Each block of 64 consecutive values shares a bitset, so sequential ids shuffle far fewer rows than per-value counts.
    """
    blocks = df.groupBy(shiftright(column, 6)).agg(
        count("*").alias("rows"),
        bit_count(bitset_agg(col(column).bitwiseAND(63))).alias("numbers"),
    )
    return not blocks.filter("rows IS DISTINCT FROM numbers").count()


def drop_duplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Drop exact duplicate rows. Only rows that share a value of the integer ``id_col`` need a full comparison."""
    if has_unique_integers(df, id_col):
        return df
    duplicate_ids = materialize(
        df.groupBy(id_col)
        .count()
        .filter("count > 1")
        .select(col(id_col).alias("_repeated"))
    )
    has_duplicate_id = col(id_col).eqNullSafe(col("_repeated"))
    deduplicated = materialize(
        df.join(duplicate_ids, has_duplicate_id, "left_semi").distinct()
    )
    return df.join(duplicate_ids, has_duplicate_id, "left_anti").union(deduplicated)


def find_duplicate_values(df: DataFrame, column: str, id_col: str) -> DataFrame:
    """Return the value, id, ``first_id`` and count (``holders``) for each row with a duplicated non-null value."""
    values = df.select(id_col, normalise_for_comparison(df, column)).dropna(
        subset=column
    )
    value_stats = values.groupBy(column).agg(
        F.min(id_col).alias("first_id"), count("*").alias("holders")
    )
    return lookup_join(values, value_stats.filter("holders > 1"), column)


def missing_parents(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key with no parent row, as a string ``missing_key`` with its ``row_count``."""
    key_counts = (
        child.dropna(subset=column)
        .groupBy(normalise_for_comparison(child, column))
        .agg(count("*").alias("row_count"))
    )
    parent_keys = parent.select(normalise_for_comparison(parent, parent_key)).toDF(
        column
    )
    return key_counts.join(parent_keys, column, "left_anti").select(
        col(column).cast("string").alias("missing_key"), "row_count"
    )


def count_referencing_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> int:
    """Count the child rows that reference a row in ``parent``."""
    key_counts = child.groupBy(normalise_for_comparison(child, column)).count()
    parent_keys = parent.select(normalise_for_comparison(parent, parent_key)).toDF(
        column
    )
    return (
        key_counts.join(parent_keys, column, "left_semi").agg(F.sum("count")).first()[0]
        or 0
    )


def respelled_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each ``given_key`` that matches a ``parent_key`` only after normalisation, with its ``row_count``."""
    key_counts = child.groupBy(col(column).alias("given_key")).agg(
        count("*").alias("row_count")
    )
    parent_keys = parent.select(col(parent_key).alias("parent_key"))
    matched = key_counts.join(
        parent_keys, match_key("given_key") == match_key("parent_key")
    )
    return matched.filter("given_key != parent_key").select(
        "given_key", "parent_key", "row_count"
    )
