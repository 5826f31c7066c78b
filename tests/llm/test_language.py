"""Test segmentation sums against brute-force enumeration and language predictions against held-out labels."""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from estate_analytics.llm import jobs
from estate_analytics.llm.language import (
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from estate_analytics.llm.segmentation import Lattice, Vocabulary
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)

MULTIBYTE_TOKENS = {b"ab", b"ba", b"aba", b"abc", b"cc", b"bcab"}
TOKEN_IDS = {
    token: token_id
    for token_id, token in enumerate(
        sorted(MULTIBYTE_TOKENS | {bytes([b]) for b in range(256)})
    )
}
SENTENCES = {
    "en": "The children walked through the old town with their friends, and they thought about the weather.",
    "de": "Die Kinder gingen mit ihren Freunden durch die alte Stadt und dachten über das schöne Wetter nach.",
    "ru": "Дети гуляли по старому городу со своими друзьями и думали о погоде.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text, lang) for doc_id, (lang, text) in enumerate(SENTENCES.items())
    ]
    return train_language_model(
        documents(spark, [*rows, (8, "sans étiquette", None), (9, "123", "xx")])
    )


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in TOKEN_IDS:
            yield from (
                [TOKEN_IDS[word[:end]], *rest]
                for rest in iter_segmentations(word[end:])
            )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("abc", max_size=9).map(str.encode), min_size=1, max_size=5))
def test_lattice_sums_match_brute_force_enumeration(words):
    log_probs = np.log(np.random.default_rng(1).uniform(0.05, 0.9, (len(TOKEN_IDS), 2)))
    lattice = Lattice(words, Vocabulary.of(MULTIBYTE_TOKENS))
    likelihoods = np.array(
        [
            sum(
                np.exp(log_probs[segmentation].sum(axis=0))
                for segmentation in iter_segmentations(word)
            )
            for word in words
        ]
    )
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    expected_counts = np.zeros(len(TOKEN_IDS))
    for word, likelihood in zip(words, likelihoods[:, 0]):
        for segmentation in iter_segmentations(word):
            np.add.at(
                expected_counts,
                segmentation,
                math.exp(log_probs[segmentation, 0].sum()) / likelihood,
            )
    posteriors = lattice.edge_posteriors(log_probs[lattice.piece, 0])
    assert np.bincount(lattice.piece, posteriors, len(TOKEN_IDS)) == pytest.approx(
        expected_counts
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    result = jobs.document_languages(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "string",
        "double",
    ]
    labels = {row[0]: row[2] for row in read_sample_rows(sample_dir)}
    predictions = collect_sorted_rows(result)
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_classifies_unseen_sentences_and_ignores_labels_without_usable_text(
    spark, model
):
    rows = [
        (1, "they walk with the child"),
        (2, "DIE ALTEN FREUNDE"),
        (3, "старые друзья"),
        (4, "42 — «?» ²"),
    ]
    predictions = identify_languages(documents(spark, rows), model).select(
        "doc_id", "lang_pred"
    )
    assert collect_sorted_rows(predictions) == [
        (1, "en"),
        (2, "de"),
        (3, "ru"),
        (4, "und"),
    ]
    assert model.languages == ["de", "en", "ru"]
    assert np.exp(model.log_probabilities).sum(axis=0, dtype=float) == pytest.approx(
        1, abs=1e-4
    )


def test_familiarity_is_zero_for_unknown_languages_and_one_for_mixed_known_languages(
    spark, model
):
    texts = [
        "the children thought about their old friends",
        f"{SENTENCES['de']} {SENTENCES['ru']}",
        "Τα παιδιά περπάτησαν στην παλιά πόλη με τους φίλους τους.",
        "子供たちは友達と古い町を歩きました。",
        "Lapset kävelivät vanhan kaupungin läpi ystäviensä kanssa.",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    familiarity_scores = [
        familiarity
        for _, familiarity in collect_sorted_rows(
            identify_languages(docs, model).select("doc_id", "familiarity")
        )
    ]
    assert familiarity_scores == [1, 1, 0, 0, 0, 0]
    assert collect_sorted_rows(
        filter_identified_documents(docs, model, min_familiarity=0.1).select("doc_id")
    ) == [(0,), (1,)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "score", "lang_pred"
    )
    result = identify_languages(docs, model)
    assert_conflicting_columns_preserved(result)
    predictions = collect_sorted_rows(result.select("doc_id", "lang_pred", "score"))
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (None, 900, 901, 902, 903)
    ]
    assert len(predictions) == len(edge_case_rows()) and all(
        1 / 3 <= score <= 1 for _, lang, score in predictions if lang != "und"
    )
    filtered_docs = filter_identified_documents(docs, model)
    assert (
        filtered_docs.columns == docs.columns
        and filtered_docs.filter(col("score") == "mine").count()
        == len(edge_case_rows()) - 5
    )


def test_handles_empty_training_set(spark):
    empty_model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, "123")])
    assert (
        collect_sorted_rows(
            identify_languages(docs, empty_model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(
        filter_identified_documents(docs, empty_model).select("doc_id")
    ) == [(1,)]


def test_empty_input_returns_no_rows(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
