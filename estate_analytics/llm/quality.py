"""Quality rules: per-document text metrics and boilerplate removal based on per-host line frequency."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from estate_analytics.llm.documents import (
    NON_WHITESPACE_PATTERN,
    join_document_results,
    document_key,
    bind_once,
    split_lines,
    text_or_empty,
    with_struct_fields,
    remove_line_spans,
    split_words,
)
from estate_analytics.operators.joins import lookup_join
from estate_analytics.sources.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and the minimum content left after removal."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # A line is boilerplate if it appears in more than this many of a host's documents...
    max_line_documents: int = 20
    # ...or in more than this fraction of them and more than chance_documents, to avoid false positives on tiny hosts.
    max_line_share: float = 0.3
    chance_documents: int = 2
    # A document with lines removed is flagged as depleted if less than this count or fraction of its words remains.
    min_words_left: int = 10
    min_share_left: float = 0.25


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Strip each host's boilerplate from ``text`` and set ``kept`` for documents that pass the quality checks.

    Adds the columns of :func:`compute_text_metrics`, computed on the original text, plus:

    - ``base_failed``: the text is too short or too repetitive. Null or empty text fails.
    - ``n_boilerplate_lines``, ``n_boilerplate_words``: the number of lines and words removed.
    - ``depleted``: too few words remain after removal. ``kept`` is true if neither flag is set.

    A value equal to its threshold passes. Documents with a null ``host`` are grouped as one host, and rows with the
    same id and text are counted once. All rows are returned.
    """
    boilerplate = materialize(_find_boilerplate(docs, host, limits))
    word_count = col("n_words")
    base_failed = (word_count < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * word_count
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed_words = coalesce(result["words"], lit(0))
        depleted = (removed_words > 0) & (
            word_count - removed_words
            < greatest(lit(limits.min_words_left), limits.min_share_left * word_count)
        )
        return {
            "text": remove_line_spans(col("text"), result["spans"]),
            "base_failed": base_failed,
            "kept": ~base_failed & ~depleted,
            "n_boilerplate_lines": coalesce(array_size(result["spans"]), lit(0)).cast(
                "long"
            ),
            "n_boilerplate_words": removed_words.cast("long"),
            "depleted": depleted,
        }

    return join_document_results(
        with_struct_fields(docs, compute_text_metrics(text_or_empty())),
        boilerplate,
        build_output_columns,
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of metrics computed from the text alone.

    - ``n_words``: the word count.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters typical of markup and spam.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by 8-grams that occur more than once, including the first occurrence.
    """
    non_blank_lines = F.filter(
        split_lines(text), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": bind_once(
                _hash_word_windows(words), _count_repeated_words
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(split_words(text), build_metrics)


def _hash_word_windows(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Hash each sliding window of ``width`` words by combining its halves' hashes; ``width`` must be a power of two."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word.cast("binary")))

    def combine_hashes(half_hashes: Column) -> Column:
        count = greatest(size(half_hashes) - width // 2, lit(0))
        left_hashes = F.slice(half_hashes, 1, count)
        right_hashes = F.slice(half_hashes, 1 + width // 2, count)
        return zip_with(
            left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
        )

    return bind_once(_hash_word_windows(words, width // 2), combine_hashes)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate hashes adjacent, which keeps the cost near linear for long texts.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind_once(
            bind_once(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    """Return each line's hash and word count, after normalising case, whitespace and numbers."""
    keyed_docs = docs.select(
        document_key().alias("document"), xxhash64(host).alias("host"), "text"
    )
    lines = keyed_docs.select(
        "document", "host", posexplode(split_lines(col("text"))).alias("number", "line")
    )
    normalised = lines.withColumn(
        "line", split_words(regexp_replace(lower("line"), "[0-9]+", "0"))
    )
    return normalised.select(
        "document", "host", "number", inline(array(_hash_and_size(col("line"))))
    )


def _hash_and_size(words: Column) -> Column:
    return struct(
        xxhash64(concat_ws(" ", words)).alias("line"), size(words).alias("words")
    )


def _find_boilerplate(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line ``spans`` and their word count (``words``) for each affected ``document``.

    Distinct documents are counted with two-stage partial aggregation to avoid skew, so neither a very large host nor
    a line shared by all of its documents is collected in a single task.
    """
    lines = materialize(_hash_lines(docs, host).filter("words > 0"))
    document_count = count_distinct("document.id", "document.text_hash")
    host_counts = lines.groupBy("host").agg(document_count.alias("host_documents"))
    line_frequencies = lines.groupBy("host", "line").agg(
        document_count.alias("documents")
    )
    candidate_lines = line_frequencies.filter(
        col("documents") > min(limits.chance_documents, limits.max_line_documents)
    )
    threshold = least(
        lit(limits.max_line_documents), limits.max_line_share * col("host_documents")
    )
    frequent_lines = materialize(
        lookup_join(candidate_lines, host_counts, "host")
        .filter(col("documents") > threshold)
        .select("host", "line")
    )
    boilerplate_lines = lookup_join(
        lines, frequent_lines, ["host", "line"], "left_semi"
    )
    boilerplate_by_document = boilerplate_lines.groupBy("document").agg(
        sort_array(collect_set(struct("number", "words"))).alias("lines")
    )
    return boilerplate_by_document.select(
        "document",
        transform(
            "lines.number",
            lambda line_number: struct(
                line_number.alias("first"), line_number.alias("last")
            ),
        ).alias("spans"),
        aggregate("lines.words", lit(0), lambda total, count: total + count).alias(
            "words"
        ),
    )
