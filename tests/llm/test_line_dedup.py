"""Test deduplication of three-line windows against a reference implementation that scans in document order."""

import random

import pytest

from estate_analytics.llm import jobs
from estate_analytics.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "text", "n_lines_removed"]


def reference_line_dedup(rows: list[tuple], window_size: int = 3) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text, *_ in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(window_size))
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        result.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return result


def test_removes_later_duplicates_and_merges_overlapping_windows(spark):
    rows = [
        (2, "own\na\nb\n\n c \nd\nend"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nother"),
        (4, "a\nb\nc\nd"),
    ]
    actual = collect_sorted_rows(
        remove_repeated_lines(documents(spark, rows)).select(*RESULT_COLUMNS)
    )
    assert actual == [
        (1, "a\nb\nc\nd", 0),
        (2, "own\nend", 5),
        (3, "a\nb\nother", 0),
        (4, "", 4),
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_random_repetitive_texts_match_reference(spark, size):
    rng = random.Random(size)
    lines = ["a", "b", " b\r", "c", "ab", "d", "e", "f", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(150)
    ]
    result_df = remove_repeated_lines(
        documents(spark, rows).repartition(5), size
    ).select(*RESULT_COLUMNS)
    assert_same_rows(collect_sorted_rows(result_df), reference_line_dedup(rows, size))


def test_job_matches_reference(spark, sample_dir):
    assert_same_rows(
        collect_sorted_rows(jobs.deduplicated_lines(spark, sample_dir)),
        reference_line_dedup(read_sample_rows(sample_dir)),
    )


def test_edge_case_rows_are_unchanged(spark):
    result_df = remove_repeated_lines(
        with_conflicting_columns(
            documents(spark, edge_case_rows()), "n_lines_removed", "spans"
        )
    )
    assert_conflicting_columns_preserved(result_df)
    assert_same_rows(
        collect_sorted_rows(result_df.select(*RESULT_COLUMNS)),
        [(doc_id, text, 0) for doc_id, text, *_ in edge_case_rows()],
    )


def test_breaks_ties_on_duplicate_ids_and_orders_null_ids_last(spark):
    rows = [(None, "a\nb\nc\nx"), (1, "a\nb\nc\ny"), (1, "a\nb\nc\nz")]
    actual = collect_sorted_rows(
        remove_repeated_lines(documents(spark, rows)).select(
            "doc_id", "n_lines_removed"
        )
    )
    assert actual == [(None, 3), (1, 0), (1, 3)]


def test_handles_empty_corpus(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
