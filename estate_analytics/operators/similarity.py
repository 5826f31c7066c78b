"""Exact similarity joins that avoid all-pairs comparison.

Both joins generate a few signatures per row such that every matching pair must share at least one. Pairs that share
a signature become candidates and are verified exactly, so there are no false negatives or false positives.
"""

from collections.abc import Callable, Iterable
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    levenshtein,
    row_number,
    sort_array,
    struct,
    when,
)

from estate_analytics.operators.joins import lookup_join, spread, tiled_join
from estate_analytics.sources.workspace import materialize, materialize_and_count

SMALL_GROUP_THRESHOLD = 2000
SMALL_SET_THRESHOLD = 64


class EditPattern(NamedTuple):
    """One possible distribution of edits over a string split into ``pieces`` segments.

    ``growth`` is the net increase in length, and ``intact`` holds the (index, shift) of each unedited segment.
    """

    pieces: int
    growth: int
    intact: tuple[tuple[int, int], ...]

    @property
    def is_in_place(self) -> bool:
        return not self.growth and not any(shift for _, shift in self.intact)


def find_similar_texts(
    df: DataFrame,
    group_col: str,
    text_col: str,
    max_edits: int,
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Find pairs of distinct strings in the same group with a Levenshtein distance of at most ``max_edits``.

    Returns one row per pair, with the group column, ``text_a``, ``text_b`` and ``distance``.

    A string split into ``max_edits + k`` segments has at least k unedited segments (the partition filter of Li, Deng,
    Wang and Feng, 2011). The shorter string of a pair generates a signature for each combination of k segments, and
    the longer one for every position they could have shifted to. The signature count is independent of string length.
    Groups of up to ``small_group_threshold`` strings use k = 1. Larger groups use k = 2, which generates more
    signatures but far fewer false candidates.
    """
    texts, text_count = materialize_and_count(
        df.select(group_col, col(text_col).alias("_text")).dropna().distinct()
    )
    large_groups, large_group_count = materialize_and_count(
        texts.groupBy(group_col).count().filter(col("count") > small_group_threshold)
    )
    candidates = _candidates_in_small_groups(
        lookup_join(texts, large_groups, group_col, "left_anti"),
        group_col,
        max_edits,
        text_count,
    )
    matches = _filter_by_edit_distance(candidates, group_col, max_edits)
    if large_group_count:
        candidates = _candidates_in_large_groups(
            lookup_join(texts, large_groups, group_col, "left_semi"),
            group_col,
            max_edits,
        )
        matches = matches.unionByName(
            _filter_by_edit_distance(candidates, group_col, max_edits)
        )
    return matches


def _candidates_in_small_groups(
    texts: DataFrame, group_col: str, max_edits: int, max_text_count: int
) -> DataFrame:
    """Generate candidate pairs, repartitioning by group first so that the exploded signatures need no shuffle."""
    patterns = _enumerate_edit_patterns(max_edits, 1)
    signatures = _with_signatures(
        spread(texts, group_col, size=max_text_count * len(patterns)),
        group_col,
        patterns,
    )
    texts_by_signature = signatures.groupBy(group_col, "_signature").agg(
        collect_list(when(col("_is_in_place"), col("_text"))).alias("_shorter"),
        collect_list("_text").alias("_longer"),
    )
    return (
        texts_by_signature.filter("size(_longer) > 1")
        .select(
            group_col,
            array_distinct("_longer").alias("_longer"),
            explode("_shorter").alias("text_a"),
        )
        .select(group_col, "text_a", explode("_longer").alias("text_b"))
    )


def _candidates_in_large_groups(
    texts: DataFrame, group_col: str, max_edits: int
) -> DataFrame:
    """Generate candidate pairs with a tiled join on signatures, so that no task has to hold an entire group."""
    texts = materialize(spread(texts, group_col, "_text"))
    patterns = _enumerate_edit_patterns(max_edits, 2)
    in_place_signatures = _with_signatures(
        texts, group_col, [pattern for pattern in patterns if pattern.is_in_place]
    )
    return tiled_join(
        _with_signatures(texts, group_col, patterns).selectExpr(
            group_col, "_text AS text_b", "_signature"
        ),
        in_place_signatures.selectExpr(group_col, "_text AS text_a", "_signature"),
        [group_col, "_signature"],
    )


def _with_signatures(
    texts: DataFrame, group_col: str, patterns: Iterable[EditPattern]
) -> DataFrame:
    """Return one row per string and edit pattern, with its ``_signature``."""
    return texts.select(
        group_col, "_text", inline(_edit_patterns_to_array(patterns))
    ).selectExpr(
        group_col,
        "_text",
        f"xxhash64(length(_text) - growth, {_piece('first')}, {_piece('last')}) AS _signature",
        "growth = 0 AND first_shift = 0 AND last_shift = 0 AS _is_in_place",
    )


def _filter_by_edit_distance(
    candidates: DataFrame, group_col: str, max_edits: int
) -> DataFrame:
    return (
        candidates.filter("length(text_a) < length(text_b) OR text_a < text_b")
        .select(
            group_col,
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )


def _enumerate_edit_patterns(max_edits: int, intact_count: int) -> list[EditPattern]:
    """List all edit patterns that leave ``intact_count`` segments unedited and do not shorten the string."""
    segments = range(max_edits + intact_count)
    patterns = set()
    for edited in combinations(segments, max_edits):
        for length_deltas in product(
            range(-max_edits, max_edits + 1), repeat=max_edits
        ):
            if sum(map(abs, length_deltas)) <= max_edits and sum(length_deltas) >= 0:
                delta_by_segment = dict(zip(edited, length_deltas))
                intact = tuple(
                    (i, sum(delta_by_segment.get(j, 0) for j in range(i)))
                    for i in segments
                    if i not in delta_by_segment
                )
                patterns.add(EditPattern(len(segments), sum(length_deltas), intact))
    return sorted(patterns)


def _edit_patterns_to_array(patterns: Iterable[EditPattern]) -> Column:
    """Convert edit patterns with one or two unedited segments to a literal array of structs."""
    values = ", ".join(
        f"struct{(pieces, growth, *intact[0], *intact[-1])}"
        for pieces, growth, intact in patterns
    )
    fields = "pieces int, growth int, first_piece int, first_shift int, last_piece int, last_shift int"
    return expr(f"CAST(array({values}) AS array<struct<{fields}>>)")


def _piece(prefix: str) -> str:
    """Return SQL for an unedited segment's index and substring, with boundaries based on the pre-edit length."""
    start, end = (
        f"int((length(_text) - growth) * ({prefix}_piece + {n}) DIV pieces)"
        for n in (0, 1)
    )
    return f"{prefix}_piece, substring(_text, 1 + {start} + {prefix}_shift, {end} - {start})"


def find_overlapping_sets(
    members: DataFrame,
    min_overlap: Callable[[Column], Column],
    small_set_threshold: int = SMALL_SET_THRESHOLD,
) -> DataFrame:
    """Find pairs of sets whose intersection meets the minimum overlap of both sets.

    Args:
        members: distinct (``owner``, ``item``) rows; each owner's items form one set.
        min_overlap: maps a set's size to the number of items a match must share with it; must be at least 2.
        small_set_threshold: maximum size of a set processed as an array. Affects performance only, not the result.

    Returns ``owner_a`` < ``owner_b``, their set sizes ``size_a`` and ``size_b``, and the exact overlap ``shared``.

    Candidates are generated from each set's rarest items (prefix filtering), so near-universal items produce none.
    Small and large sets use different strategies (Deng, Tao and Li, 2018); large sets are never collected into arrays.
    """
    members = materialize(members.select("owner", "item"))
    set_sizes = (
        members.groupBy("owner")
        .agg(count("*").alias("size"))
        .withColumn("needs", min_overlap(col("size")))
    )
    item_counts = (
        members.groupBy("item").agg(count("*").alias("holders")).filter("holders > 1")
    )
    eligible = lookup_join(
        lookup_join(members, item_counts, "item"),
        set_sizes.filter("size >= needs"),
        "owner",
    )
    eligible, large_set_row_count = materialize_and_count(
        eligible, f"size > {small_set_threshold}"
    )
    pairs = _pairs_of_small_sets(eligible.filter(col("size") <= small_set_threshold))
    if large_set_row_count:
        pairs = pairs.unionByName(
            _pairs_with_a_large_set(eligible, small_set_threshold)
        )
    return pairs.filter("shared >= greatest(a.needs, b.needs)").selectExpr(
        "a.owner AS owner_a",
        "b.owner AS owner_b",
        "a.size AS size_a",
        "b.size AS size_b",
        "shared",
    )


def _pairs_of_small_sets(members: DataFrame) -> DataFrame:
    """Compute overlaps between candidate small sets, using item pairs as signatures.

    Signatures exclude each set's ``needs - 2`` most frequent items. In ascending frequency order, the two rarest items
    shared by a matching pair are followed by at least ``needs - 2`` others in both sets, so both emit that signature.
    """
    items_by_frequency = sort_array(collect_list(struct("holders", "item")))["item"]
    item_arrays = members.groupBy("owner", "size", "needs").agg(
        items_by_frequency.alias("items")
    )
    sets = materialize(item_arrays.filter("size(items) >= needs"))
    signatures = (
        sets.selectExpr(
            "owner", "slice(items, 1, int(size(items) - needs + 2)) AS rare"
        )
        .selectExpr("owner", "rare", "posexplode(rare) AS (place, first)")
        .selectExpr("owner", "first", "explode(slice(rare, 1, place)) AS second")
        .selectExpr("xxhash64(first, second) AS signature", "owner")
    )
    candidates = (
        tiled_join(
            signatures.toDF("signature", "owner_a"),
            signatures.toDF("signature", "owner_b"),
            ["signature"],
        )
        .filter("owner_a < owner_b")
        .select("owner_a", "owner_b")
        .distinct()
    )
    for side in "ab":
        side_sets = sets.selectExpr(
            f"owner AS owner_{side}", f"struct(owner, size, needs) AS {side}", "items"
        )
        candidates = lookup_join(
            candidates,
            side_sets.withColumnRenamed("items", f"items_{side}"),
            f"owner_{side}",
        )
    return candidates.selectExpr(
        "a", "b", "bigint(size(array_intersect(items_a, items_b))) AS shared"
    )


def _pairs_with_a_large_set(members: DataFrame, small_set_threshold: int) -> DataFrame:
    """Compute overlaps between each large set and sets of equal or smaller size by joining on items.

    A large set's most frequent items are excluded from that join and checked afterwards, for candidate pairs only.
    Fewer items are excluded than the set's minimum overlap, so no match is missed.
    """
    set_info = struct("owner", "size", "needs")
    large_sets = members.filter(col("size") > small_set_threshold)
    frequency_rank = row_number().over(
        Window.partitionBy("owner").orderBy(desc("holders"), "item")
    )
    frequent_items = (
        large_sets.withColumn("place", frequency_rank)
        .filter(f"place <= {small_set_threshold}")
        .filter("place < needs")
    )
    prefix_items = large_sets.join(
        frequent_items.select("owner", "item"), ["owner", "item"], "left_anti"
    )
    inverted_index = members.select("item", set_info.alias("y"))
    candidates = (
        tiled_join(
            prefix_items.select("item", set_info.alias("x")), inverted_index, ["item"]
        )
        .filter("y.size >= x.needs AND (y.size, y.owner) < (x.size, x.owner)")
        .groupBy("x", "y")
        .agg(count("*").alias("shared"))
    )
    items_to_check = lookup_join(
        candidates.selectExpr("x", "y", "x.owner AS owner"),
        frequent_items.select("owner", "item"),
        "owner",
    )
    frequent_matches = lookup_join(
        items_to_check, inverted_index, ["y", "item"], "left_semi"
    ).selectExpr("x", "y", "1 AS shared")
    overlaps = (
        candidates.unionByName(frequent_matches)
        .groupBy("x", "y")
        .agg(F.sum("shared").alias("shared"))
    )
    return overlaps.selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "shared")
