"""Test text quality metrics and per-host boilerplate removal against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict

from estate_analytics.llm import jobs
from estate_analytics.llm.quality import QualityThresholds, apply_quality_rules
from tests.comparison import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_results(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> tuple:
        return tuple(WORD_PATTERN.findall(re.sub("[0-9]+", "0", line.lower())))

    docs_by_host_line = defaultdict(set)
    docs_by_host = defaultdict(set)
    for doc_id, text, _, host, *_ in rows:
        for line in filter(WORD_PATTERN.search, (text or "").split("\n")):
            docs_by_host_line[host, normalize_line(line)].add((doc_id, text))
            docs_by_host[host].add((doc_id, text))
    result = []
    for doc_id, text, _, host, *_ in rows:
        words, lines = WORD_PATTERN.findall(text or ""), list(
            filter(WORD_PATTERN.search, (text or "").split("\n"))
        )
        ngrams = list(zip(*(words[offset:] for offset in range(8))))
        ngram_counts = Counter(ngrams)
        n_repeat_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        )
        base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        max_doc_frequency = max(2, min(20, 0.3 * len(docs_by_host[host])))
        n_remaining_words = sum(
            len(normalize_line(line))
            for line in lines
            if len(docs_by_host_line[host, normalize_line(line)]) <= max_doc_frequency
        )
        insufficient_content = n_remaining_words < len(
            words
        ) and n_remaining_words < max(10, len(words) / 4)
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
        )
        result.append(
            (
                doc_id,
                *metrics,
                base_failed,
                not base_failed and not insufficient_content,
            )
        )
    return result


def test_job_matches_reference_without_python_udfs(spark, sample_dir):
    result_df = jobs.quality_verdicts(spark, sample_dir)
    assert result_df.dtypes[:8] == list(
        zip(RESULT_COLUMNS, ["bigint"] * 6 + ["boolean"] * 2)
    )
    assert_same_rows(
        collect_sorted_rows(result_df.select(*RESULT_COLUMNS)),
        reference_quality_results(read_sample_rows(sample_dir)),
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_edge_case_rows_match_reference(spark):
    rows = [
        *edge_case_rows(),
        (1, "la " * 9, "en", "a"),
        (2, "x #\nx #\n \n \nx # ", "en", "a"),
        (3, "a " * 9000, "en", "c"),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "n_words", "KEPT", "host")
    )
    assert_conflicting_columns_preserved(result_df)
    assert_same_rows(
        collect_sorted_rows(result_df.select(*RESULT_COLUMNS)),
        reference_quality_results(rows),
    )


def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(spark):
    footer = generate_text(0, 30, per_line=30)
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)}\n{footer}  Page {doc_id}", "en", "shop")
        for doc_id in range(1, 5)
    ]
    rows += [(5, f"only this\n{footer.upper()} page 55", "en", "shop")]
    rows += [(6, f"only this\n{footer} page 6", "en", "blog")]
    result_df = apply_quality_rules(documents(spark, rows))
    expected = [
        (doc_id, generate_text(doc_id, 40), 1, True) for doc_id in range(1, 5)
    ] + [(5, "only this", 1, False)]
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "n_boilerplate_lines", "kept")
    ) == [
        *expected,
        (6, rows[5][1], 0, True),
    ]


def test_keeps_line_at_threshold_and_counts_duplicates_once(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)}\nmenu\nmenu")
        for doc_id in (1, 2, 3, 3, 3)
    ]
    thresholds = QualityThresholds(max_line_documents=3, max_line_share=1.0)
    assert (
        apply_quality_rules(documents(spark, rows), limits=thresholds)
        .where("n_boilerplate_lines > 0")
        .count()
        == 0
    )


def test_handles_empty_corpus(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
