"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from estate_analytics.llm import jobs, pii
from estate_analytics.llm.pii_candidates import BASE_KINDS, find_candidate_spans
from estate_analytics.llm.pii_examples import generate_synthetic_examples
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a@.+- (\n😀01",
    "b.c",
    "@x.y",
    "25.",
    "0256",
    "1.2.3",
    "4111 1111",
    "+49 30 123456",
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_span_model(generate_synthetic_examples(spark))


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        doubled_sum = sum(
            2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and (sum(extract_digits(value)[::-2]) + doubled_sum) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_base_spans_match_reference(fragments):
    text = "".join(fragments)
    assert sorted(span[:3] for span in find_candidate_spans(text) if span[3]) == sorted(
        reference_base_spans(text)
    )


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "1 ", "+1", "a:", "a at "])
def test_detects_email_at_end_of_long_repetitive_line(unit):
    text = unit * 60_000 + " , x@y.z"
    assert ("email", len(text) - 5, len(text), True) in find_candidate_spans(text)


def test_model_is_accurate_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 3000, seed=1).selectExpr(
        "1 AS doc_id", "text", "spans AS marked"
    )
    rows = pii.detect_pii(examples_df, model).collect()
    expected, predicted = (
        {(r.text, s.kind, s.start, s.end) for r in rows for s in r[column]}
        for column in ("marked", "spans")
    )
    assert len(expected & predicted) > 0.97 * len(expected) and len(
        expected & predicted
    ) > 0.95 * len(predicted)
    assert all(0 < threshold < 1 for threshold in model.thresholds.values())


def test_redaction_depends_on_context_and_checksums(spark, model):
    expected = {
        "😀 write to ann@mail.example, or bob [at] mail [dot] example": "😀 write to [EMAIL], or [EMAIL]",
        "please call 415-555-0134 today": "please call [PHONE] today",
        "your order 415-555-0134 has left": "your order 415-555-0134 has left",
        "+1 (415) 555-0134 4111111111111111 at 12:30:45": "[PHONE] [CARD] at 12:30:45",
        "from 192.0.2.7 and 2001:db8::17 with password=0f3a9c11be2277d0aa": "from [IP] and [IP] with password=[SECRET]",
        "pay to DE89 3704 0044 0532 0130 00, ssn 219-09-9999": "pay to [IBAN], ssn [NATIONAL_ID]",
        "see commit 9fceb02d0ae598e95dc970b74767f19372d61af8": "see commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
        "nested 1.2.3.4@mail.example ends": "nested [EMAIL] ends",
    }
    result_df = pii.detect_pii(documents(spark, list(enumerate(expected))), model)
    assert dict(collect_sorted_rows(result_df.select("text", "redacted"))) == expected


def test_fully_redacts_secrets_of_any_length(spark, model):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    templates = ['token = "{}" ends', "password={}.", "Authorization: Bearer {} ends"]
    # Randomly generated test tokens, not real credentials.
    tokens = [
        "".join(rng.choices(alphabet + extra_chars, k=length))
        for length in (202, 400, 50_000)
        for extra_chars in ("", "-_")
    ]
    cases = [
        (template.format(token), template.format("[SECRET]"))
        for template in templates
        for token in tokens
    ]
    result_df = pii.detect_pii(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]),
        model,
    )
    assert collect_sorted_rows(result_df.select("doc_id", "redacted")) == [
        (doc_id, redacted) for doc_id, (_, redacted) in enumerate(cases)
    ]


def test_job_reports_all_base_spans_and_ignores_plain_prose(
    spark, sample_dir, model, monkeypatch
):
    monkeypatch.setattr(pii, "train_span_model", lambda annotated: model)
    result_df = jobs.personal_data_spans(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 5 + ["string"] * 2
    for (doc_id, *counts, digest, spans), row in zip(
        collect_sorted_rows(result_df),
        sorted(read_sample_rows(sample_dir)),
        strict=True,
    ):
        base_spans = reference_base_spans(row[1])
        expected_spans = [":".join(map(str, span)) for span in base_spans]
        assert (doc_id, counts) == (
            row[0],
            [sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS],
        )
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
        assert "secret" in spans or not re.search('AKIA|password=|token = "', row[1])
        assert not spans or re.search("[0-9]|AKIA", row[1])


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), (None, "a@b.c"), (905, "a@b.c"), (905, "a@b.c")]
    result_df = pii.detect_pii(
        with_conflicting_columns(documents(spark, rows), "spans", "features", "kind"),
        model,
    )
    assert_conflicting_columns_preserved(result_df)
    expected = [
        (doc_id, "[EMAIL]", 1) if text == "a@b.c" else (doc_id, text, 0)
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        collect_sorted_rows(result_df.select("doc_id", "redacted", size("spans"))),
        expected,
    )


def test_handles_empty_corpus_and_rejects_empty_training_set(spark, model):
    assert pii.detect_pii(documents(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="no candidate"):
        pii.train_span_model(generate_synthetic_examples(spark, 0))
