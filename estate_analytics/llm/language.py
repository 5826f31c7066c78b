"""Language identification with a unigram model of subword pieces for each language (based on Kudo, 2018).

A word's probability is summed over all of its segmentations, so predictions do not depend on a single tokenization.
Only lowercased runs of letters are scored, since digits and punctuation carry little language signal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from estate_analytics.llm.batches import (
    chunk_by_size,
    iter_text_chunks,
    map_words,
    vocabulary_path,
)
from estate_analytics.llm.documents import unique_column_name, with_struct_fields
from estate_analytics.llm.segmentation import Lattice, Vocabulary
from estate_analytics.operators.joins import spread
from estate_analytics.sources.workspace import materialize

UNDETERMINED = "und"
# Longer runs of letters are split into several words, because scoring a word takes one step per byte.
MAX_WORD_LETTERS = 1_000
LETTERS_PATTERN = rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{MAX_WORD_LETTERS - 1}}}"
# Keeps the broadcast model within 33 MB for a vocabulary of 32,000 pieces.
MAX_LANGUAGES = 256
# Fraction of each language's probability mass distributed uniformly over all pieces.
SMOOTHING = 1e-3
# Size limits (text bytes times languages) per lattice and per text chunk. Distinct words are scored once per chunk.
LATTICE_CELLS = 1 << 18
CHUNK_CELLS = 1 << 26

# Lowercases ASCII letters and maps all other ASCII to spaces, so that "Word," and "word" are scored only once.
_ASCII_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
).lower()


class LanguageModel(NamedTuple):
    """Language labels, their log priors, and the log-probability of each piece (row) in each language (column)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    vocabulary: Vocabulary


def train_language_model(
    labelled_docs: DataFrame,
    vocabulary_file: str | None = None,
    texts_per_language: int = 500,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities from ``text`` and ``lang`` by expectation maximisation (EM) over a fixed vocabulary.

    Rows with a null ``lang`` or no letters are ignored. Priors use all remaining rows. Piece probabilities use up to
    roughly ``texts_per_language`` rows per language, sampled by text hash and deduplicated.
    ``vocabulary_file`` is a SentencePiece model.
    """
    vocabulary = Vocabulary.read(
        vocabulary_file or vocabulary_path("piece_bpe_32k.model")
    )
    valid_docs = labelled_docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(LETTERS_PATTERN)
    )
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    language_stats = valid_docs.groupBy("lang").agg(
        count("*").alias("rows"), F.min(text_hash).alias("lowest_lot")
    )
    classes = language_stats.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(classes) > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} different language labels"
        )
    languages = [row["lang"] for row in classes]
    row_counts = np.array([row["rows"] for row in classes])
    model = LanguageModel(
        languages,
        np.log(row_counts / max(row_counts.sum(), 1)),
        _uniform_log_probs(vocabulary, len(languages)),
        vocabulary,
    )
    if not languages:
        return model

    cutoffs = [
        max(
            row["lowest_lot"], min(2**63 * texts_per_language // row["rows"], 2**63 - 1)
        )
        for row in classes
    ]
    language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample = valid_docs.select(language_index.alias("language"), "text").filter(
        text_hash <= get(lit(cutoffs), col("language"))
    )
    word = explode(regexp_extract_all(lower("text"), lit(LETTERS_PATTERN), 0)).alias(
        "word"
    )
    words = spread(sample.distinct(), "text").select("language", word)
    word_counts = materialize(words.groupBy("language", "word").count())
    for _ in range(iterations):
        model = _run_em_step(model, spread(word_counts, "word"))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the whole text, and ``score``, its posterior probability.

    The score compares only the trained languages. ``familiarity`` indicates whether the text is in any of them: it is
    the byte-weighted fraction of words that are more likely under some language than under a uniform distribution of
    pieces. It is near 0 for an unseen script and stays high for a mixture of trained languages.

    Only ``text`` is used. Texts that are null or have no letters get ``und`` and 0 for both metrics, as do all texts
    if the model has no languages. Ties are broken alphabetically.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = 0.0,
) -> DataFrame:
    """Keep documents identified by :func:`identify_languages` that meet both thresholds, preserving the input columns.

    A model with no languages cannot score documents, so it drops only texts with no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(LETTERS_PATTERN))
    prediction_col = unique_column_name(docs, "prediction")
    score = col(prediction_col)["score"]
    familiarity = col(prediction_col)["familiarity"]
    predictions = with_struct_fields(
        docs, struct(_predict_language(docs, model).alias(prediction_col))
    )
    return predictions.filter(
        (score > 0) & (score >= min_score) & (familiarity >= min_familiarity)
    ).drop(prediction_col)


def _uniform_log_probs(vocabulary: Vocabulary, num_columns: int) -> np.ndarray:
    """Return a log-probability matrix in which each column is a uniform distribution over pieces."""
    return np.full((vocabulary.size, num_columns), -np.log(vocabulary.size), np.float32)


def _normalise_word(word: str) -> bytes:
    """Return the word's lowercased runs of letters, each prefixed with a space to match the vocabulary."""
    if word.isalpha() and len(word) <= MAX_WORD_LETTERS:
        return f" {word.lower()}".encode()
    return " ".join(["", *regex.findall(LETTERS_PATTERN, word.lower())]).encode()


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration: compute expected piece counts per partition, aggregate them and update the model."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (model.log_probabilities, *model.vocabulary)
    )

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_probs, *trie = broadcast_model.value
        piece_counts = np.zeros(log_probs.size)
        for batch in batches:
            lattice = Lattice(
                [_normalise_word(word) for word in batch["word"].to_pylist()],
                Vocabulary(*trie),
            )
            flat_indices = np.ravel_multi_index(
                (lattice.piece, batch["language"].to_numpy()[lattice.word]),
                log_probs.shape,
            )
            weights = (
                lattice.edge_posteriors(log_probs.ravel()[flat_indices])
                * batch["count"].to_numpy()[lattice.word]
            )
            piece_counts += np.bincount(flat_indices, weights, log_probs.size)
        nonzero_indices = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": piece_counts[nonzero_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.destroy()
    piece_counts = np.zeros(model.log_probabilities.shape)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    probabilities = (1 - SMOOTHING) * piece_counts / np.maximum(
        piece_counts.sum(axis=0), 1e-9
    ) + SMOOTHING / len(piece_counts)
    return model._replace(log_probabilities=np.log(probabilities).astype(np.float32))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        zero = lit(0.0)
        return struct(
            lit(UNDETERMINED).alias("lang_pred"),
            zero.alias("score"),
            zero.alias("familiarity"),
        )
    log_probs_with_baseline = np.hstack(
        [model.log_probabilities, _uniform_log_probs(model.vocabulary, 1)]
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (log_probs_with_baseline, *model.vocabulary)
    )
    languages = model.languages
    log_priors = model.log_priors
    # Per word: one log-likelihood per language, byte length if it beats the uniform baseline (else 0), and byte length.
    num_columns = len(languages) + 2

    def score_chunk(words: list[bytes]) -> np.ndarray:
        log_probs, *trie = broadcast_model.value
        log_likelihoods, baseline = np.hsplit(
            Lattice(words, Vocabulary(*trie)).log_likelihoods(log_probs), [-1]
        )
        byte_lengths = np.fromiter(map(len, words), np.int64, len(words))
        return np.column_stack(
            [
                log_likelihoods,
                byte_lengths * (log_likelihoods > baseline).any(axis=1),
                byte_lengths,
            ]
        ).astype(np.float32, "C")

    def score_words(words: list[str]) -> list[bytes]:
        chunks = chunk_by_size(
            map(_normalise_word, words), LATTICE_CELLS // len(languages)
        )
        return (
            np.concatenate(list(map(score_chunk, chunks)))
            .view(f"V{4 * num_columns}")
            .ravel()
            .tolist()
        )

    def classify_text(word_scores: bytes) -> tuple[str, float, float]:
        *log_likelihoods, familiar_bytes, total_bytes = (
            np.frombuffer(word_scores, np.float32)
            .reshape(-1, num_columns)
            .sum(0, np.float64)
        )
        if not total_bytes:
            return UNDETERMINED, 0.0, 0.0
        log_joint = log_priors + log_likelihoods
        return (
            languages[log_joint.argmax()],
            1 / np.exp(log_joint - log_joint.max()).sum(),
            familiar_bytes / total_bytes,
        )

    @arrow_udf("lang_pred string, score double, familiarity double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {
                "lang_pred": pa.string(),
                "score": pa.float64(),
                "familiarity": pa.float64(),
            }
        )
        for texts in iter_text_chunks(batches, CHUNK_CELLS // len(languages)):
            word_scores = map_words(
                [text.translate(_ASCII_LETTERS) for text in texts], score_words
            )
            yield pa.array(map(classify_text, word_scores), result_type)

    return predict("text")
