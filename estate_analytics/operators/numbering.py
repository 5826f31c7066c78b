"""Gapless row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from estate_analytics.sources.workspace import materialize

OFFSET_SCHEMA = pa.schema({"_slice": pa.int32(), "_shift": pa.int64()})


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    *,
    drop: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers from ``start`` in the given sort order, regardless of input order or partitioning.

    Rows are sorted globally, numbered within each partition, and materialized so that the partition assignments
    cannot change. Each partition is then offset by the row count of the preceding partitions. Ties in
    ``order_by`` are broken arbitrarily. Columns in ``drop`` are used only for sorting and are omitted from the output.
    """
    sorted_df = df.orderBy(*order_by).drop(*drop)
    numbered = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # Safe to collect: there is at most one row per shuffle partition, regardless of input size.
    partition_stats = sorted(
        numbered.groupBy("_slice").agg(count("*"), F.min(output_col)).collect()
    )
    starts = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=start
    )
    offsets = [
        {"_slice": partition_id, "_shift": start_id - min_id}
        for (partition_id, _, min_id), start_id in zip(partition_stats, starts)
    ]
    offsets_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, OFFSET_SCHEMA)
    )
    with_offsets = numbered.join(broadcast(offsets_df), "_slice")
    return with_offsets.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_slice", "_shift"
    )


def next_sequence_value(df: DataFrame, column: str) -> int:
    """Return the column's maximum value plus one, or 1 for an empty table."""
    return (df.agg(F.max(column)).first()[0] or 0) + 1
