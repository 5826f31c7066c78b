"""Join helpers that keep tasks balanced when join keys are heavily skewed."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)

from estate_analytics.sources.workspace import materialize, materialize_and_count

TASK_ROWS = 1_000_000
TILE_ROWS = 500
TILES_PER_PARTITION = 8
# Maximum stored bytes per task on the build side of a hash join, since the hash table cannot spill to disk.
HASHED_BYTES = 16 * 2**20


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame, ``rows``, to a lookup ``table`` with few rows per key.

    No join hint is applied: Spark broadcasts a side if it is small enough and shuffles otherwise. In a
    shuffle join, adaptive query execution (AQE) splits a hot key across tasks, but only if neither side
    shares its partitioning with an aggregation before or after the join. Adding the key's hash to the
    join keys gives the join its own partitioning, so skew handling always applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Equal numbers of different widths hash differently, so cast both sides to the lookup table's types first.
    dtypes = dict(table.dtypes)
    key_hash = expr(
        f"hash({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    joined = rows.withColumn("_hash", key_hash).join(
        table.withColumn("_hash", key_hash), [*keys, "_hash"], how
    )
    return joined.drop("_hash")


def hint_hash_join(table: DataFrame) -> DataFrame:
    """Hint a :func:`lookup_join` table as the build side of a shuffle hash join, to avoid sorting the large side.

    The hint is skipped if Spark would broadcast the table, or if its partitions might not fit in task memory.
    """
    fits_in_memory = _estimated_bytes(table) <= HASHED_BYTES * _get_shuffle_partitions(
        table
    )
    return (
        table.hint("shuffle_hash")
        if fits_in_memory and not is_broadcastable(table)
        else table
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast threshold."""
    return (
        _estimated_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimated_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, on: Sequence[str], *, exact: bool = True
) -> DataFrame:
    """Filter a large ``history`` table to the rows whose key appears in ``batch``.

    An anti or outer join from the batch would shuffle the entire history. Pre-filtering with a semi join lets Spark
    broadcast a small batch's keys and scan the history without shuffling it.

    With ``exact=False``, the history is returned unfiltered if the keys are estimated to be too large to broadcast.
    Filtering would then cost an extra pass over the batch, plus the shuffle it is meant to avoid.
    """
    batch_keys = batch.select(*on)
    if not exact and not is_broadcastable(batch_keys):
        return history
    return history.join(materialize(batch_keys.distinct()), list(on), "left_semi")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute their output across tasks.

    AQE detects skew by input size, so it misses a key whose few megabytes of input produce billions of output rows.
    A key is hot if it produces more than ``tile_rows`` squared rows. Its output is split into a grid of near-square
    tiles, at most a few per partition: each left row is replicated across one grid row and each right row across one
    grid column. The explicit partition count stops AQE from coalescing the tiles. Other keys are joined unsalted.
    """
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    left_count, right_count = (
        count_if(col("_is_left") == is_left).cast("double") for is_left in (True, False)
    )
    tile_count = least(
        ceil(left_count * right_count / tile_rows**2),
        lit(TILES_PER_PARTITION * _get_shuffle_partitions(left)),
    )
    height = least(
        tile_count, ceil(sqrt(try_divide(tile_count * left_count, right_count)))
    )
    grids = tagged_keys.groupBy(*on).agg(
        height.alias("_rows"), ceil(try_divide(tile_count, height)).alias("_columns")
    )
    hot_keys, hot_key_count = materialize_and_count(
        grids.filter("_rows * _columns > 1")
    )
    if not hot_key_count:
        return lookup_join(left, right, on)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = lookup_join(df, hot_keys, on).withColumn(
            salt_col, pmod(xxhash64(*df.columns), col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return spread(replicated, *tile_keys)

    tile_keys = [*on, "_rows", "_columns"]
    tiled = salt_and_replicate(left, "_rows", "_columns").join(
        salt_and_replicate(right, "_columns", "_rows").hint("merge"), tile_keys
    )
    unsalted = lookup_join(
        *(lookup_join(side, hot_keys, on, "left_anti") for side in (left, right)), on
    )
    return unsalted.unionByName(tiled.drop("_rows", "_columns"))


def spread(rows: DataFrame, *keys: str, size: int = 0) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that is expensive relative to its input size.

    ``size`` is the number of rows the step will hold. The partition count is raised as needed to keep each task
    within ``TASK_ROWS``, so per-task memory does not grow with the input.
    """
    return rows.repartition(
        max(_get_shuffle_partitions(rows), math.ceil(size / TASK_ROWS)), *keys
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
