"""Test token chunks against the tokenizer, and sequence packing against the sum-of-squares rule and the lower bound."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from estate_analytics.llm import jobs
from estate_analytics.llm.batches import vocabulary_path
from estate_analytics.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_sum_of_squares,
)
from estate_analytics.llm.tokens import _encode, _encode_by_word, tokenize_into_pieces
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
    with_task_failures,
)

FRAGMENTS = [
    *" \n\t.,!'1\x01\x1c\x85\xa0\u0301ΣİßA",
    "the",
    "'s",
    "'LL",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


def reference_chunks(
    rows: list[tuple], vocabulary_name: str = "word_bpe_49k.json", capacity: int = 4096
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    chunks = []
    for row, encoded in zip(
        rows,
        tokenizer.encode_batch(
            [row[1] or "" for row in rows], add_special_tokens=False
        ),
    ):
        token_ids = [*encoded.ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append(
                (
                    row[0],
                    chunk_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return chunks


def validate_and_count_excess_sequences(
    packed_df: DataFrame, capacity: int = 4096
) -> int:
    """Assert that sequences are contiguous and within capacity, and return the sequence count minus its lower bound."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths) - math.ceil(sum(sequence_lengths.values()) / capacity)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(
            count**2 for gap, count in Counter(gaps).items() if gap >= min(lengths)
        )

    gaps = []
    for length, chosen_bin, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        costs = {
            i: sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]])
            for i, gap in enumerate(gaps)
        }
        feasible_costs = {i: cost for i, cost in costs.items() if gaps[i] >= length}
        assert (
            feasible_costs[chosen_bin] == min(feasible_costs.values())
            if feasible_costs
            else chosen_bin == len(gaps)
        )
        gaps += [] if feasible_costs else [20]
        assert offset == 20 - gaps[chosen_bin]
        gaps[chosen_bin] -= length


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, text):
    assert list(_encode_by_word(tokenizer, [text.encode()])) == [
        _encode(tokenizer, text)
    ]


def test_job_matches_reference_chunks_with_near_optimal_packing(spark, sample_dir):
    packed_df = jobs.packed_pieces(spark, sample_dir)
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(read_sample_rows(sample_dir))
    ]
    assert_same_rows(
        collect_sorted_rows(
            packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
        ),
        expected,
    )
    assert validate_and_count_excess_sequences(packed_df) <= 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_match_reference_token_ids(spark, name):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "length", "ids"
    )
    chunks_df = tokenize_into_pieces(docs_df, tokenizer_file=vocabulary_path(name))
    assert_same_rows(
        collect_sorted_rows(chunks_df), reference_chunks(edge_case_rows(), name)
    )


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    rows = [
        (doc_id, "the " * word_count)
        for doc_id, word_count in enumerate([0, 3, 6, 7, 8, 15, 2, 2])
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), capacity=8), capacity=8
    )
    actual = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in collect_sorted_rows(
            assemble_sequences(packed_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 8])
    ]
    assert_same_rows(
        actual, [(chunk[0], chunk[4]) for chunk in reference_chunks(rows, capacity=8)]
    )


def test_packs_efficiently_with_many_groups_and_duplicate_rows(spark):
    length_expr = "if(id % 3 = 0, 300, 1 + pmod(hash(id), 2500)) AS length"
    packed_df = pack_pieces(
        spark.range(9000).selectExpr(
            length_expr, "1 AS row", "2 AS lot", "3 AS offset"
        ),
        lot_sequences=500,
    )
    assert packed_df.filter("row = 1 AND lot = 2").count() == 9000
    assert validate_and_count_excess_sequences(packed_df) <= 12


def test_task_retries_do_not_drop_or_duplicate_chunks(spark):
    packed_df = pack_pieces(
        with_task_failures(spark.range(1, 100, 1, 3).toDF("length")), capacity=100
    )
    assert collect_sorted_rows(packed_df.select("length")) == [
        (length,) for length in range(1, 100)
    ]
    assert validate_and_count_excess_sequences(packed_df, capacity=100) == 0


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(spark.range(4090, 4100).toDF("length"))


def test_handles_empty_corpus(spark):
    assert jobs.build_packing_plan(documents(spark, [])).count() == 0
