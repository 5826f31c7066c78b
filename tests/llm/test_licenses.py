"""Test license detection against a reference implementation that compares every passage with every template."""

import random
import re
import textwrap

import pytest

from estate_analytics.llm import jobs
from estate_analytics.llm.license_templates import TEMPLATES
from estate_analytics.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "license", "license_dice", "licenses"]


def bigrams(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


def reference_license_matches(
    text: str, templates: list[tuple], min_dice: float
) -> list[tuple]:
    sentences = [
        segment
        for segment in re.split(r"[.!?]\s|\n", text)
        if re.search(r"[^\W_]", segment)
    ]
    vocabulary = set().union(*(template_bigrams for _, template_bigrams in templates))
    candidates = []
    max_bigrams = (
        2 * max(len(template_bigrams) for _, template_bigrams in templates) / min_dice
    )
    sentence_pair_bigrams = [
        bigrams(" ".join(sentences[max(i - 1, 0) : i + 1]))
        for i in range(len(sentences))
    ]
    for first in range(len(sentences)):
        span_bigrams = set()
        for last in range(first, len(sentences)):
            span_bigrams |= (
                sentence_pair_bigrams[last]
                if last > first
                else bigrams(sentences[first])
            )
            if len(span_bigrams) > max_bigrams:
                break
            if 2 * len(span_bigrams & vocabulary) < min_dice * len(span_bigrams):
                continue
            counts = [
                (
                    len(span_bigrams & template_bigrams),
                    len(span_bigrams) + len(template_bigrams),
                    name,
                )
                for name, template_bigrams in templates
            ]
            if overlap_scores := [
                3 * shared - total
                for shared, total, _ in counts
                if 2 * shared / total >= min_dice
            ]:
                best_match = min(
                    (-2 * shared / total, name) for shared, total, name in counts
                )
                candidates.append(
                    (-max(overlap_scores), last - first, first, last, best_match)
                )
    matched_indices, matches = set(), []
    for *_, first, last, best_match in sorted(candidates):
        if matched_indices.isdisjoint(range(first, last + 1)):
            matched_indices.update(range(first, last + 1))
            matches.append(best_match)
    return matches


def reference_license_scan(rows: list[tuple], min_dice: float = 0.8) -> list[tuple]:
    templates = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]
    result = []
    for doc_id, text, *_ in rows:
        passages = {
            passage
            for delimiter in (r"\Z", r"\n[^\w\n]*\n", r"\n", r"[.!?]\s|\n")
            for passage in re.split(delimiter, text or "")
        }
        candidates = [
            min(
                (
                    -2
                    * len(passage_bigrams & template_bigrams)
                    / (len(passage_bigrams) + len(template_bigrams)),
                    name,
                )
                for name, template_bigrams in templates
            )
            for passage_bigrams in map(bigrams, passages)
        ]
        candidates += reference_license_matches(text or "", templates, min_dice)
        matches = sorted(match for match in candidates if -match[0] >= min_dice)
        best_match = (matches[0][1], -matches[0][0]) if matches else (None, None)
        result.append((doc_id, *best_match, sorted({name for _, name in matches})))
    return result


def test_detects_notices_headers_and_full_license_texts(spark):
    text_by_license = {name: text for name, text in reversed(TEMPLATES)}
    header = textwrap.fill(
        text_by_license["GPL-2.0"], 60, initial_indent=" * ", subsequent_indent=" * "
    )
    rows = [
        (1, f"/*\n * A tool\n *\n{header}\n *\n */\n{generate_text(1, 300)}"),
        (2, f"Copyright (c) 2020 Somebody\n\n{TEMPLATES[1][1].upper()}"),
        (
            3,
            f"{generate_text(3, 45)}. Released under the MIT licence! All rights reserved.\nLicensed under CC BY-NC 4.0",
        ),
        (
            4,
            "Her driving licence was under the seat, and the rights to the film were reserved.",
        ),
    ]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "license", "licenses")
    ) == [
        (1, "GPL-2.0", ["GPL-2.0"]),
        (2, "MIT", ["MIT"]),
        (3, "CC-BY-NC-4.0", ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]),
        (4, None, []),
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_matches_for_corrupted_templates(spark, min_dice):
    rng, rows = random.Random(1), []
    for doc_id, (_, template_text) in enumerate(TEMPLATES):
        words = [
            word if rng.random() < 0.93 else "xx" for word in template_text.split()
        ]
        rows.append(
            (
                doc_id,
                " ".join(words[rng.randint(0, len(words) // 3) :])
                + " "
                + generate_text(doc_id, rng.randint(0, 3)),
            )
        )
    result_df = scan_licenses(documents(spark, rows), min_dice=min_dice).select(
        *RESULT_COLUMNS
    )
    assert_same_rows(
        collect_sorted_rows(result_df), reference_license_scan(rows, min_dice)
    )


def test_detects_wrapped_and_multi_paragraph_licenses_in_long_texts(spark):
    def get_longest_template(name: str) -> str:
        return " ".join(
            max(
                (text for template_name, text in TEMPLATES if template_name == name),
                key=len,
            ).split()
        )

    def wrap_paragraphs(text: str) -> str:
        return "\n\n".join(
            textwrap.fill(paragraph, 78)
            for paragraph in re.split(r" (?=[123]\. |THIS SOFTWARE IS)", text)
        )

    mit = textwrap.fill(get_longest_template("MIT"), 78)
    gpl = textwrap.fill(get_longest_template("GPL-3.0"), 78)
    cases = [
        (wrap_paragraphs(get_longest_template("BSD-2-Clause")), ["BSD-2-Clause"]),
        (wrap_paragraphs(get_longest_template("BSD-3-Clause")), ["BSD-3-Clause"]),
        (mit, ["MIT"]),
        (gpl, ["GPL-3.0"]),
        (f"{mit}\n{gpl}", ["GPL-3.0", "MIT"]),
        (get_longest_template("LGPL-3.0").replace(" ", "\n"), ["LGPL-3.0"]),
        (
            f"{generate_text(1, 200, 200)}. {get_longest_template('MIT')} {generate_text(2, 200, 200)}",
            ["MIT"],
        ),
        (
            textwrap.fill(
                f"{generate_text(3, 25)}. {get_longest_template('CC-BY-4.0')}. {generate_text(4, 25)}",
                78,
            ),
            ["CC-BY-4.0"],
        ),
    ]
    rows = [
        (doc_id, f"{generate_text(5, 230)}\n{text}\n{generate_text(6, 230)}")
        for doc_id, (text, _) in enumerate(cases)
    ]
    result_df = scan_licenses(documents(spark, rows)).select(*RESULT_COLUMNS)
    assert collect_sorted_rows(result_df) == [
        (doc_id, names[0], 1.0, names) for doc_id, (_, names) in enumerate(cases)
    ]


def test_pruning_preserves_span_matches_for_corrupted_and_wrapped_templates(spark):
    rng, rows = random.Random(2), []
    for doc_id, (_, template_text) in enumerate(TEMPLATES[:40]):
        # Add synthetic noise to the template text.
        words = [
            word if rng.random() < 0.95 else "xx"
            for word in f"{template_text} {rng.choice(TEMPLATES)[1]}".split()
        ]
        rows.append(
            (
                doc_id,
                textwrap.fill(
                    f"{generate_text(doc_id, 90)} {' '.join(words)} {generate_text(99, 90)}",
                    rng.randint(20, 90),
                ),
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            scan_licenses(documents(spark, rows)).select(*RESULT_COLUMNS)
        ),
        reference_license_scan(rows),
    )


def test_job_matches_reference(spark, sample_dir):
    actual = collect_sorted_rows(jobs.document_licenses(spark, sample_dir))
    assert_same_rows(actual, reference_license_scan(read_sample_rows(sample_dir)))
    assert len({row[1] for row in actual}) > 4


def test_edge_case_rows_have_no_license(spark):
    result_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, edge_case_rows()), "license", "licenses", "bigrams"
        )
    )
    assert_conflicting_columns_preserved(result_df)
    assert_same_rows(
        collect_sorted_rows(result_df.select(*RESULT_COLUMNS)),
        [(row[0], None, None, []) for row in edge_case_rows()],
    )


def test_handles_empty_corpus_or_template_list(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        scan_licenses(documents(spark, [(1, "some text")]), []).select(*RESULT_COLUMNS)
    ) == [(1, None, None, [])]
