"""Integration tests for the five-stage corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from estate_analytics.llm.jobs import read_corpus
from estate_analytics.sources.workspace import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_table,
    assert_conflicting_columns_preserved,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(50, 20, per_line=20)
SHARED_TEXT = generate_text(51, 60)
SINGLE_LINE_TEXT = generate_text(52, 4000, per_line=4000)
ROWS = [
    (1, f"{generate_text(1, 50)}\n{SHARED_TEXT}"),
    (2, f"{SHARED_TEXT}\n{generate_text(2, 50)}"),
    (3, SHARED_TEXT),
    (4, SINGLE_LINE_TEXT),
    (5, f"{SINGLE_LINE_TEXT} more"),
    (6, f"{generate_text(6, 50)} {BENCHMARK_ITEM}"),
    *edge_case_rows(),
]


def write_corpus(data_dir, rows: list[tuple]) -> str:
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, ROWS)
    docs_df = with_conflicting_columns(
        read_corpus(spark, data_dir),
        "score",
        "n_lines_removed",
        "fingerprint",
        "contaminated",
    )
    schema, doc_ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == schema
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))
        ]
    assert doc_ids_by_stage == {
        "language_id": [None, -909, 1, 2, 3, 4, 5, 6, 905, 905, 905, 907, 908],
        "line_dedup": [None, -909, 1, 2, 4, 5, 6, 905, 905, 905, 907, 908],
        "simhash_near_dedup": [None, -909, 1, 2, 4, 6, 905, 905, 907, 908],
        "benchmark_decontamination": [None, -909, 1, 2, 4, 905, 905, 907, 908],
    }
    assert_conflicting_columns_preserved(docs_df)
    assert collect_sorted_rows(
        docs_df.filter("doc_id = 2").select("text", "n_chars")
    ) == [(generate_text(2, 50), len(generate_text(2, 50)))]
    packed_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert collect_sorted_rows(
        packed_df.filter("piece = 0").select("doc_id")
    ) == collect_sorted_rows(docs_df.select("doc_id"))


@pytest.mark.parametrize(("rows", "packed"), [([], []), (ROWS[:3], [(1,), (2,)])])
def test_run_applies_all_stages(spark, tmp_path, rows, packed):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).select("doc_id")
        )
        == packed
    )


def test_language_stage_drops_documents_in_unseen_script(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        [
            *ROWS[:4],
            (10, generate_text(10, 40), None),
            (11, "Η παλιά πόλη κοιμάται.", None),
        ],
    )
    filtered_df = corpus_pipeline.filter_by_language(
        spark, read_corpus(spark, data_dir), data_dir
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (10,),
    ]


def test_line_dedup_stage_preserves_already_empty_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, edge_case_rows())
    docs_df = read_corpus(spark, data_dir)
    assert collect_sorted_rows(
        corpus_pipeline.deduplicate_lines(spark, docs_df, data_dir)
    ) == collect_sorted_rows(docs_df)
