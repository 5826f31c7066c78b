"""Exact Hamming-distance search over 64-bit fingerprints, using distributed vantage-point trees.

By the triangle inequality, if two fingerprints are within r bits of each other, their distances to any vantage point
differ by at most r. Each node therefore partitions its points by that distance into branches that overlap by r, so
no cross-branch comparisons are needed. The upper levels are DataFrame transformations that produce shards of bounded
size; one task then builds the remaining subtree for each shard.

Overlap drives the search cost and grows quickly with r. To limit it, two trees are built, each using one half of the
bits and half the radius: a close pair is within r // 2 on at least one half. The leaves compare all 64 bits. For
r = 3 this reduces the work on random fingerprints from about n^1.6 to n^1.25.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from estate_analytics.operators.joins import lookup_join, spread, union_all
from estate_analytics.sources.workspace import materialize, materialize_and_count

HALF_MASKS = ((1 << 32) - 1, -(1 << 32))
SHARD_COLUMNS = ["mask", "shard"]
MAX_SHARD_POINTS = 65_536
MAX_LEAF_POINTS = 256
# A split is ineffective if a child retains more than this fraction of its parent's points.
MAX_CHILD_FRACTION = 0.9
MAX_VANTAGE_ATTEMPTS = 4
COMPARISON_BATCH_SIZE = 1 << 20


def find_hamming_edges(
    points_df: DataFrame, max_distance: int, max_shard_points: int = MAX_SHARD_POINTS
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect distinct ``fingerprint`` values within ``max_distance``.

    Every close pair is found, but each shard returns only a spanning forest, which preserves the connected components.
    A dense cluster yields about one edge per point. No task holds much more than ``max_shard_points`` fingerprints.
    """
    if not 0 <= max_distance < 64 or max_shard_points < 2:
        raise ValueError(
            "the distance must be from 0 to 63 bits, and a shard must hold at least two points"
        )
    radius = max_distance // len(HALF_MASKS)

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        values = np.unique(shard["fingerprint"].to_numpy())
        roots = np.arange(len(values))
        for left, right in _find_close_pairs(
            values, shard["mask"][0].as_py(), radius, max_distance
        ):
            _union_pairs(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"a": values[non_roots], "b": values[roots[non_roots]]})

    shards_df = spread(
        _build_shards(points_df, radius, max_shard_points), *SHARD_COLUMNS
    )
    return (
        shards_df.groupBy(*SHARD_COLUMNS)
        .applyInArrow(find_shard_edges, "a long, b long")
        .distinct()
    )


def _build_shards(
    points_df: DataFrame, radius: int, max_shard_points: int
) -> DataFrame:
    """Build both trees level by level until no node holds more than ``max_shard_points`` fingerprints."""
    frontier_df = points_df.select(
        "fingerprint",
        explode(array(*map(lit, HALF_MASKS))).alias("mask"),
        lit(0).cast("long").alias("shard"),
        lit(None).cast("long").alias("parent_size"),
    )
    finished_dfs = []
    while True:
        nodes_df = frontier_df.groupBy(*SHARD_COLUMNS).agg(
            count("*").alias("size"),
            min_by("fingerprint", xxhash64("fingerprint", "shard")).alias("vantage"),
        )
        oversized_df, num_oversized = materialize_and_count(
            nodes_df.filter(col("size") > max_shard_points)
        )
        if not num_oversized:
            return union_all([*finished_dfs, frontier_df]).select(
                *SHARD_COLUMNS, "fingerprint"
            )
        fits_shard = isnull("size")
        is_stalled = coalesce(
            col("size") > MAX_CHILD_FRACTION * col("parent_size"), lit(False)
        )
        branches = (
            when(fits_shard, array(lit(0)))
            .when(is_stalled, _block_pairs(max_shard_points))
            .otherwise(_assign_rings(radius))
        )
        routed_df = lookup_join(
            frontier_df, oversized_df, SHARD_COLUMNS, "left"
        ).withColumn("branch", explode(branches))
        level_df = materialize(
            routed_df.select(
                "fingerprint",
                "mask",
                xxhash64("shard", "branch").alias("shard"),
                col("size").alias("parent_size"),
                (fits_shard | is_stalled).alias("final"),
            )
        )
        finished_dfs.append(level_df.filter("final"))
        frontier_df = level_df.filter("NOT final")


def _assign_rings(radius: int) -> Column:
    """Return a fingerprint's distance ring around the vantage point, plus the next inner ring if within ``radius``."""
    distance = bit_count(
        col("fingerprint").bitwiseXOR(col("vantage")).bitwiseAND(col("mask"))
    )
    width = 2 * radius + 1
    return sequence(
        floor(greatest(distance - radius, lit(0)) / width), floor(distance / width)
    )


def _block_pairs(max_shard_points: int) -> Column:
    """Hash-partition a node into blocks and assign a shard per block pair, for nodes that distance cannot split."""
    num_blocks = ceil(2 * col("size") / max_shard_points)
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_blocks = array_remove(sequence(lit(0), num_blocks - 1), block)
    return transform(
        other_blocks,
        lambda other: least(block, other) * num_blocks + greatest(block, other),
    )


def _find_close_pairs(
    values: np.ndarray, mask: int, radius: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs whose values share a leaf and differ in at most ``max_distance`` bits."""
    for indices in _iter_leaves((values & mask).view(np.uint64), radius):
        leaf = values[indices].view(np.uint64)
        step = max(1, COMPARISON_BATCH_SIZE // len(leaf))
        for start in range(0, len(leaf), step):
            left, right = np.nonzero(
                np.bitwise_count(leaf[start : start + step, None] ^ leaf[start:])
                <= max_distance
            )
            yield indices[start + left], indices[start + right]


def _iter_leaves(values: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield the indices in each leaf of a binary vantage-point tree whose branches overlap by ``radius``."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(values))]
    while stack:
        indices = stack.pop()
        node = values[indices]
        for _ in range(MAX_VANTAGE_ATTEMPTS if len(node) > MAX_LEAF_POINTS else 0):
            distances = np.bitwise_count(node ^ node[rng.integers(len(node))])
            cumulative_counts = np.bincount(distances, minlength=65 + radius).cumsum()
            max_child_sizes = np.maximum(
                cumulative_counts[radius:], len(node) - cumulative_counts[:65]
            )
            threshold = int(max_child_sizes.argmin())
            if max_child_sizes[threshold] <= MAX_CHILD_FRACTION * len(node):
                stack += [
                    indices[distances <= threshold + radius],
                    indices[distances > threshold],
                ]
                break
        else:
            yield indices


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find in place, so that both elements of each pair point directly to the same root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
