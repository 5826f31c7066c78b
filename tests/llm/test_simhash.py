"""Tests for SimHash grouping and vantage-point tree search against brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from estate_analytics.llm import jobs
from estate_analytics.llm.simhash import drop_near_duplicates, group_near_duplicates
from estate_analytics.llm.vantage_trees import _build_shards, find_hamming_edges
from tests.comparison import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def connected_component_labels(nodes: list[int], edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_close_pairs(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    bits = np.array([value % 2**64 for value in values], np.uint64)
    return [
        (values[a], values[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def reference_simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(row[1]) for row in rows]
    labels = connected_component_labels(fingerprints, find_close_pairs(fingerprints, 3))
    doc_ids = {root: [] for root in labels.values()}
    for row, value in zip(rows, fingerprints):
        doc_ids[labels[value]] += [] if row[0] is None else [row[0]]
    return [
        (row[0], value, min(doc_ids[labels[value]], default=None))
        for row, value in zip(rows, fingerprints)
    ]


def generate_clustered_fingerprints() -> list[int]:
    """Generate random chains of fingerprints one to five bits apart, plus a cluster sharing the upper 32 bits."""
    rng = random.Random(1)
    points = {0, 2**64 - 1}
    for _ in range(600):
        value = rng.getrandbits(64)
        for _ in range(4):
            points.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    points |= {0xABCDEF12 << 32 | rng.getrandbits(19) for _ in range(700)}
    return [value - 2**63 for value in points]


@pytest.mark.parametrize(
    ("distance", "shard_points"), [(3, 100_000), (3, 400), (1, 400), (5, 1500)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, shard_points
):
    points = generate_clustered_fingerprints()
    edges = collect_sorted_rows(
        find_hamming_edges(
            spark.createDataFrame(pa.table({"fingerprint": points})),
            distance,
            shard_points,
        )
    )
    close_pairs = find_close_pairs(points, distance)
    assert connected_component_labels(points, edges) == connected_component_labels(
        points, close_pairs
    )
    assert 0 < len(edges) < 2 * len(points)


def test_shard_size_is_bounded_when_distance_cannot_split_points(spark):
    points_df = spark.createDataFrame(
        pa.table({"fingerprint": generate_clustered_fingerprints()})
    )
    assert (
        max(
            row["count"]
            for row in _build_shards(points_df, 1, 300)
            .groupBy("mask", "shard")
            .count()
            .collect()
        )
        < 360
    )


def test_job_matches_brute_force(spark, sample_dir):
    result_df = jobs.near_duplicate_groups(spark, sample_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_simhash_groups(
            read_sample_rows(sample_dir)
        )
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_edge_cases_match_brute_force(spark):
    actual = collect_sorted_rows(
        group_near_duplicates(
            with_conflicting_columns(
                documents(spark, edge_case_rows()), "fingerprint", "component_id"
            )
        )
    )
    assert_same_rows(
        [
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        ],
        reference_simhash_groups(edge_case_rows()),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 4000)
    rows = [(7, text), (3, text.upper()), (5, text + " more"), *edge_case_rows()]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert [
        doc_id for doc_id, in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ] == [None, -909, 3, 900, 903, 905, 905, 907, 908]


def test_join_does_not_reshuffle_texts(spark, configured):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            drop_near_duplicates(documents(spark, [(1, "one"), (2, "two")]))
        )
    assert "Exchange" not in plan[: plan.index("Aggregate")]


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
