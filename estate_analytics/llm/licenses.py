"""License detection by matching passages against templates using the Dice coefficient of their word bigrams."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from estate_analytics.llm.documents import (
    join_document_results,
    document_key,
    bind_once,
    index_range,
    text_or_empty,
)
from estate_analytics.llm.license_templates import TEMPLATES
from estate_analytics.sources.workspace import materialize

NON_WORD_PATTERN = r"[^\p{L}\p{N}]"
SENTENCE_END_PATTERN = r"[.!?]\s|\n"
# Delimiters for paragraphs (a line with no words, such as a bare comment marker), lines and sentences.
PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", SENTENCE_END_PATTERN)
# Caps the size of the broadcast templates; enough for several hundred full license texts.
MAX_TEMPLATE_CHARACTERS = 8_000_000
# Floating-point tolerance, so that a passage exactly on the threshold is not pruned by rounding error.
EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the best matching ``license``, its ``license_dice``, and all ``licenses`` found, in alphabetical order.

    ``templates`` are (license, template text) pairs. The full text and each of its paragraphs, lines and sentences
    is matched to its most similar template, provided the score reaches ``min_dice``; ties are broken alphabetically
    by license. Case, punctuation, line wrapping and the "licence"/"license" spelling are ignored. If nothing matches,
    as with null or empty text, the first two columns are null and the list is empty.

    Spans of consecutive sentences and lines are also matched, across paragraphs, to detect a license embedded in a
    longer text. With d = ``min_dice``, a span's sentence count is capped at (2 - d) / d times the word count of the
    longest template, which is enough even at one word per line. Among overlapping spans, the one with the most shared
    minus differing bigrams is kept, so part of a license is not misidentified as a shorter, similar license.

    Two filters prune candidates without losing matches. Size filter: a passage of n bigrams can only match a template
    with between n * d / (2 - d) and n * (2 - d) / d bigrams. Signature filter: a matching passage must contain one of
    the template's signature bigrams, so texts without any are dropped before being split into passages.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if (
        sum(len(template_text) for _, template_text in templates)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARACTERS} characters")
    template_table = _build_template_table(docs.sparkSession, templates, min_dice)
    banded_templates = template_table.withColumn(
        "band", explode(sequence(_band(col("least_size")), _band(col("most_size"))))
    )
    signatures = _select_signature_bigrams(template_table)
    texts = docs.select(
        document_key().alias("document"), _normalise_text(text_or_empty()).alias("text")
    )
    candidate_texts = materialize(
        texts.filter(
            bind_once(
                _tokenize(col("text")), lambda words: _has_signature(words, signatures)
            )
        )
    )
    passage_matches = _match_best_template(
        _candidate_passages(candidate_texts, signatures), banded_templates, min_dice
    ).select("document", "match")
    span_matches = _drop_overlapping_matches(
        _match_best_template(
            _candidate_sentence_spans(candidate_texts, template_table, min_dice),
            banded_templates,
            min_dice,
        )
    )
    matches_by_document = passage_matches.unionByName(span_matches).groupBy("document")
    results = matches_by_document.agg(
        F.min("match").alias("best"),
        sort_array(collect_set("match.license")).alias("all"),
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "license": result["best"]["license"],
            "license_dice": -result["best"]["minus_dice"],
            "licenses": coalesce(result["all"], array()),
        }

    return join_document_results(docs, materialize(results), build_output_columns)


def _normalise_text(text: Column) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _tokenize(text: Column) -> Column:
    return array_remove(split(text, f"{NON_WORD_PATTERN}+"), "")


def _distinct_bigrams(words: Column) -> Column:
    starts = index_range(F.size(words) - 1)
    return array_distinct(
        transform(starts, lambda i: concat_ws(" ", words[i], words[i + 1]))
    )


def _band(size: Column) -> Column:
    """Bucket sizes into power-of-two bands, turning the range join on size into an equi-join."""
    return floor(log2(size + 1))


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> DataFrame:
    """Return each template's bigrams (``template``), word count (``words``) and bigram count bounds for a match."""
    entry = explode(from_json(lit(json.dumps(list(templates))), "array<array<string>>"))
    entries = spark.range(1, numPartitions=1).select(entry.alias("entry"))
    words = _tokenize(_normalise_text(entries.entry[1]))
    bigrams = bind_once(words, _distinct_bigrams)
    table = entries.select(
        entries.entry[0].alias("license"),
        bigrams.alias("template"),
        F.size(words).alias("words"),
    )
    size = F.size("template")
    ratio = min_dice / (2 - min_dice)
    bounds = {
        "least_size": ceil(size * ratio - EPSILON),
        "most_size": floor(size / ratio + EPSILON),
    }
    return table.filter(size > 0).withColumns(bounds)


def _select_signature_bigrams(templates: DataFrame) -> list[str]:
    """Select bigrams for prefix filtering: every matching passage contains at least one of them.

    A match shares at least ``least_size`` bigrams with its template, so it must contain one of any
    ``size - least_size + 1`` template bigrams. The longest are chosen because they tend to be the rarest.
    """
    bigrams_with_length = transform(
        "template", lambda bigram: struct(length(bigram), bigram.alias("bigram"))
    )
    prefix = F.slice(
        sort_array(bigrams_with_length, asc=False),
        1,
        (F.size("template") - col("least_size") + 1).cast("int"),
    )
    return templates.agg(
        array_distinct(flatten(collect_list(prefix["bigram"])))
    ).first()[0]


def _has_signature(words: Column, signatures: list[str]) -> Column:
    first_words = sorted({signature.split(" ")[0] for signature in signatures})

    def is_signature_start(word: Column, i: Column) -> Column:
        return word.isin(first_words) & concat_ws(" ", word, get(words, i + 1)).isin(
            signatures
        )

    return F.size(F.filter(words, is_signature_start)) > 0


def _candidate_passages(texts: DataFrame, signatures: list[str]) -> DataFrame:
    """Return the ``bigrams`` of each ``document``'s distinct passages that contain a signature bigram."""
    passages = array_distinct(
        concat(
            array("text"),
            *(split("text", delimiter) for delimiter in PASSAGE_DELIMITERS),
        )
    )
    candidates = F.filter(
        transform(passages, _tokenize), lambda words: _has_signature(words, signatures)
    )
    return texts.select(
        "document",
        posexplode(transform(candidates, _distinct_bigrams)).alias(
            "passage", "bigrams"
        ),
    )


def _split_sentences(text: Column, vocabulary: list[str]) -> Column:
    """Split text into one struct per sentence.

    Each struct holds the sentence's ``bigrams``, the boundary bigram with the previous sentence (``link``), and
    whether a bigram from ``vocabulary`` starts in the sentence (``opens``).
    """

    def build_sentence_structs(sentences: Column) -> Column:
        def get_boundary_bigram(i: Column) -> Column:
            last_word = element_at(get(sentences, i - 1), -1)
            return concat(last_word, lit(" "), get(sentences, i)[0])

        def build_struct(bigrams: Column, i: Column) -> Column:
            can_start_span = exists(
                array_append(bigrams, get_boundary_bigram(i + 1)),
                lambda bigram: bigram.isin(vocabulary),
            )
            return struct(
                bigrams.alias("bigrams"),
                get_boundary_bigram(i).alias("link"),
                can_start_span.alias("opens"),
            )

        return transform(transform(sentences, _distinct_bigrams), build_struct)

    return bind_once(
        F.filter(
            transform(split(text, SENTENCE_END_PATTERN), _tokenize),
            lambda words: F.size(words) > 0,
        ),
        build_sentence_structs,
    )


def _candidate_sentence_spans(
    texts: DataFrame, templates: DataFrame, min_dice: float
) -> DataFrame:
    """Return each ``document``'s candidate spans, with their ``first`` and ``last`` sentence index and ``bigrams``.

    A span is pruned if too few of its bigrams are in the template vocabulary, or if its first or last sentence adds
    no vocabulary bigram, since the span then scores at least as well without that sentence.
    """
    vocabulary, max_words = templates.agg(
        array_distinct(flatten(collect_list("template"))), F.max("words")
    ).first()
    min_overlap_ratio = min_dice / (2 - min_dice)
    max_span_size = math.ceil((max_words or 0) / min_overlap_ratio)

    def build_state(
        last: Column, bigrams: Column, known_count: Column, spans: Column
    ) -> Column:
        return struct(
            last.alias("last"),
            bigrams.alias("bigrams"),
            known_count.alias("known"),
            spans.alias("runs"),
        )

    def extend_span(acc: Column, sentence: Column) -> Column:
        def update_state(bigrams: Column, known_count: Column) -> Column:
            may_match = (known_count > acc["known"]) & (
                known_count >= F.size(bigrams) * min_overlap_ratio - EPSILON
            )
            updated_spans = array_append(
                acc["runs"],
                struct((acc["last"] + 1).alias("last"), bigrams.alias("bigrams")),
            )
            return build_state(
                acc["last"] + 1,
                bigrams,
                known_count,
                when(may_match, updated_spans).otherwise(acc["runs"]),
            )

        def count_and_update_state(bigrams: Column) -> Column:
            known_count = F.size(
                F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
            )
            return bind_once(known_count, lambda count: update_state(bigrams, count))

        bigrams_with_boundary = array_append(sentence["bigrams"], sentence["link"])
        new_bigrams = when(acc["last"] < col("first"), sentence["bigrams"]).otherwise(
            bigrams_with_boundary
        )
        size = F.size(acc["bigrams"])
        exceeds_bounds = (size > max_span_size) | (
            size - acc["known"] > max_span_size * (1 - min_overlap_ratio) + EPSILON
        )
        return when(exceeds_bounds, acc).otherwise(
            bind_once(array_union(acc["bigrams"], new_bigrams), count_and_update_state)
        )

    segmented = texts.select(
        "document", _split_sentences(col("text"), vocabulary).alias("sentences")
    )
    span_starts = segmented.select(
        "*", posexplode_outer("sentences.opens").alias("first", "opens")
    ).filter("opens")
    lookahead = span_starts.select(
        "document",
        "first",
        F.slice("sentences", col("first") + 1, max_span_size).alias("ahead"),
    )
    empty_spans = array().cast("array<struct<last: int, bigrams: array<string>>>")
    initial_state = build_state(
        col("first") - 1, array().cast("array<string>"), lit(0), empty_spans
    )
    return lookahead.select(
        "document",
        "first",
        inline(aggregate("ahead", initial_state, extend_span, lambda acc: acc["runs"])),
    )


def _match_best_template(
    passages: DataFrame, banded_templates: DataFrame, min_dice: float
) -> DataFrame:
    """Return the passages scoring at least ``min_dice``, with their best ``match`` and highest ``agreement``.

    Agreement is the size of the intersection of the two bigram sets minus the size of their symmetric difference.
    """
    banded_passages = passages.withColumn("band", _band(F.size("bigrams")))
    candidates = banded_passages.join(broadcast(banded_templates), "band").filter(
        "size(bigrams) BETWEEN least_size AND most_size"
    )
    shared_count = F.size(array_intersect("bigrams", "template"))
    total_count = F.size("bigrams") + F.size("template")
    dice = 2 * shared_count / total_count
    matches = candidates.filter(dice >= min_dice).groupBy(
        *passages.drop("bigrams").columns
    )
    match = struct((-dice).alias("minus_dice"), "license")
    return matches.agg(
        F.min(match).alias("match"),
        F.max(3 * shared_count - total_count).alias("agreement"),
    )


def _drop_overlapping_matches(spans: DataFrame) -> DataFrame:
    """Greedily select non-overlapping spans per ``document`` by descending agreement and return their matches."""

    def append_if_disjoint(selected: Column, span: Column) -> Column:
        overlaps = exists(
            selected,
            lambda other: (other["first"] <= span["last"])
            & (span["first"] <= other["last"]),
        )
        return when(overlaps, selected).otherwise(concat(selected, array(span)))

    sortable_span = struct(
        -col("agreement"), col("last") - col("first"), "first", "last", "match"
    )
    ranked = spans.groupBy("document").agg(
        sort_array(collect_list(sortable_span)).alias("runs")
    )
    matches = aggregate(
        "runs",
        F.slice("runs", 1, 0),
        append_if_disjoint,
        lambda selected: selected["match"],
    )
    return ranked.select("document", explode(matches).alias("match"))
