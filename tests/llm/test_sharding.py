"""Tests for the shard lookup table and row-to-shard assignment."""

import re
from collections import Counter

import pytest
import xxhash

from estate_analytics.llm import jobs
from estate_analytics.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.comparison import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def test_distributes_slots_evenly_across_shards():
    slot_counts = Counter(build_lookup_table(100))
    assert (
        set(slot_counts) == set(range(100))
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_lookup_table({7: 1, 9: 3}, slots=1009)) == {7: 253, 9: 756}


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table({shard: 1 for shard in range(50) if shard != 17})
    assert (
        sum(old not in (17, new) for old, new in zip(before, after))
        < 0.01 * DEFAULT_SLOTS
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(4, 100), (0, 101), (102, 101), ({1: 0}, 101), (1, 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_job_assigns_shards_from_lookup_table_without_shuffle_or_python_udfs(
    spark, sample_dir
):
    result_df = jobs.document_shards(spark, sample_dir)
    lookup_table = build_lookup_table(256)
    hashed_rows = [
        (row, xxhash.xxh64_digest(str(row[0]).encode(), 42))
        for row in read_sample_rows(sample_dir)
    ]
    expected = [
        (
            *row,
            slot := int.from_bytes(digest, signed=True) % len(lookup_table),
            lookup_table[slot],
        )
        for row, digest in hashed_rows
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)
    assert not re.search(
        "Exchange hashpartitioning|Python|Arrow|ExistingRDD", physical_plan(result_df)
    )


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, edge_case_rows()), "slot", "Shard"),
        4,
        slots=101,
    )
    assert_conflicting_columns_preserved(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    )
    assert written_rows == collect_sorted_rows(
        sharded_df.select("doc_id", "shard")
    ) and len(written_rows) == len(edge_case_rows())
    assert len(set(written_rows)) == len({row[0] for row in edge_case_rows()})
    assert {shard for _, shard in written_rows} <= set(range(4))


def test_handles_empty_corpus(spark):
    assert assign_shards(documents(spark, []), 4, slots=101).count() == 0
