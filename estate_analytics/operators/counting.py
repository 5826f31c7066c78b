"""Counts and joins on high-cardinality keys, with bounded partition sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from estate_analytics.operators.joins import (
    hint_hash_join,
    is_broadcastable,
    lookup_join,
    spread,
)

NUM_BUCKETS = 4096
CROWDED_ROWS = 100_000


def count_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ``count`` for each value of ``keys``. Nulls are grouped together."""
    return (
        repartition_with_counts(rows, keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )


def repartition_with_counts(
    rows: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Repartition by ``keys``, returning ``keys``, ``extra_cols`` and the ``count`` of input rows each row represents.

    A regular partial aggregate holds every distinct value of an input partition, with no benefit when duplicates are
    rare. Instead, rows are shuffled unaggregated into fixed-size partitions. A first pass finds the hash buckets with
    hot keys, and only those buckets are pre-aggregated, so no task receives all rows of a hot key.
    """
    columns, (total_rows, is_skewed) = [*keys, *extra_cols], _detect_skew(rows, keys)
    counted_df = rows.select(*columns, lit(1).cast("bigint").alias("count"))
    if is_skewed is not None:
        counted_df = counted_df.filter(~is_skewed).union(
            rows.filter(is_skewed).groupBy(*columns).count()
        )
    return spread(counted_df, *keys, size=total_rows)


def sorted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, counts_df: DataFrame | None = None
) -> DataFrame:
    """Inner-join on ``key`` using a sort-merge join over fixed-size partitions, unless ``table`` can be broadcast.

    Sorted output takes about half the space in a later shuffle. Rows with hot keys use :func:`lookup_join` instead.
    Detecting hot keys requires a pass over ``rows``, unless ``counts_df`` provides the row ``count`` per key.
    """
    if is_broadcastable(table):
        return lookup_join(rows, table, key)
    total_rows, is_skewed = (
        _detect_skew(rows, [key])
        if counts_df is None
        else _detect_skew(counts_df, [key], weight="count")
    )
    non_skewed_df = rows if is_skewed is None else rows.filter(~is_skewed)
    joined_df = spread(non_skewed_df, key, size=total_rows).join(
        table.hint("merge"), key
    )
    return (
        joined_df
        if is_skewed is None
        else joined_df.unionByName(
            lookup_join(rows.filter(is_skewed), hint_hash_join(table), key)
        )
    )


def _detect_skew(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> tuple[int, Column | None]:
    """Return the row count and a predicate matching rows in skewed hash buckets (``None`` if there are none).

    ``weight`` names a column holding the number of rows that each row represents.
    """
    bucket = pmod(xxhash64(*keys), lit(NUM_BUCKETS))
    bucket_sizes = dict(
        rows.groupBy(bucket).agg(F.sum(weight) if weight else count("*")).collect()
    )
    total_rows = sum(bucket_sizes.values())
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > CROWDED_ROWS + 2 * total_rows / NUM_BUCKETS
    ]
    return total_rows, bucket.isin(skewed_buckets) if skewed_buckets else None
