"""PII detection and redaction: regexes generate candidate spans, and gradient-boosted trees classify them."""

from collections.abc import Iterator
from statistics import median
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    element_at,
    exists,
    floor,
    inline,
    length,
    lit,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from estate_analytics.llm.batches import iter_text_chunks
from estate_analytics.llm.documents import join_document_results, document_key
from estate_analytics.llm.pii_candidates import (
    KINDS,
    find_candidate_spans,
    is_valid_value,
)
from estate_analytics.sources.workspace import materialize

CONTEXT_CHARS = 28
CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "valid": pa.bool_(),
        }
        | dict.fromkeys(["value", "before", "after"], pa.string())
    )
)
# Format features: the number of matches of each pattern in the span.
FORMAT_PATTERNS = [
    "[0-9]",
    "[0-9]+",
    "[A-Z]",
    "[g-z]",
    " ",
    "-",
    "[./]",
    r"[(\[+@]",
    r"(?i)\bdot\b",
    "^(AKIA|ghp_|sk-)",
    "^[0-9]{3}-[0-9]{2}-",
]
# Context features: keywords before the span that indicate contact details, an ID or account, a secret, or non-PII.
CUE_PATTERNS = [
    r"\b(e-?mail|mail|contact|write|call|phone|tel|mobile|fax)\b",
    r"\b(ssn|social security|tax|card|visa|iban|account|ip|host)\b",
    r"(password|passwd|pwd|secret|token|key)\W{1,5}$",
    r"\b(order|invoice|serial|tracking|ref|part|id|isbn|timestamp|commit|checksum|hash|version)\b",
]
SCORE_STEPS = 100
TRAINING_PARTITIONS = 2


class SpanModel(NamedTuple):
    """A trained span classifier and the redaction score threshold for each PII kind."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]


def train_span_model(
    annotated: DataFrame,
    max_candidates: int = 200_000,
    tree_count: int = 12,
    false_negative_cost: float = 3.0,
) -> SpanModel:
    """Train the classifier and tune its thresholds on texts whose ``spans`` (kind, start, end) label all their PII.

    Up to ``max_candidates`` loose-pattern candidates are sampled by hash. Three quarters of the texts are used for
    training. The rest are held out to choose the lowest-cost threshold for each kind, where a false negative costs
    ``false_negative_cost`` times as much as a false positive. Raises ``ValueError`` if the training set is empty.
    """
    candidates = annotated.select(
        "spans", xxhash64("text").alias("lot"), inline(_extract_candidates())
    ).where("NOT base")
    label = (
        exists("spans", lambda span: _place(span) == _place(candidates))
        .eqNullSafe(True)
        .cast("double")
    )
    labeled = candidates.select(
        "kind", "lot", "start", "end", label.alias("label"), _build_features()
    )
    sample = materialize(
        labeled.orderBy("lot", "start", "end", "kind").limit(max_candidates)
    )
    training_set = sample.where("lot % 4 != 0")
    validation_set = sample.where("lot % 4 = 0")
    if training_set.isEmpty():
        raise ValueError("the annotated texts hold no candidate span to learn from")
    classifier = GBTClassifier(
        maxIter=tree_count, maxDepth=6, stepSize=0.5, minInstancesPerNode=5, seed=0
    )
    gbt_model = classifier.setCheckpointInterval(-1).fit(
        training_set.coalesce(TRAINING_PARTITIONS)
    )
    score_buckets = _score_candidates(validation_set, gbt_model).groupBy(
        "kind", "label", floor(col("score") * SCORE_STEPS).alias("step")
    )
    histogram = score_buckets.count().collect()
    return SpanModel(
        gbt_model,
        {
            kind: _select_threshold(
                [r for r in histogram if r.kind == kind], false_negative_cost
            )
            for kind in KINDS
        },
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the detected PII ``spans`` and the ``redacted`` text, with placeholders such as [EMAIL] in their place.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``score``, and a ``base`` flag. Base
    spans are strict-pattern matches and are always kept, with score 1. Any other candidate is kept if its score
    reaches the threshold for its kind and it is not contained in another kept span; for identical ranges, the higher
    score is kept. Spans are sorted by start, then kind. Null text has no spans and stays null.
    """
    keyed_docs = docs.select(document_key().alias("document"), "text")
    candidates = keyed_docs.select("document", inline(_extract_candidates()))
    predictions = _score_candidates(
        candidates.select(
            "document", "kind", "start", "end", "base", _build_features()
        ),
        model.trees,
    )
    kind_rank = array_position(lit(KINDS), col("kind")).cast("int")
    scored = predictions.withColumns(
        {"rank": kind_rank, "score": when(col("base"), 1.0).otherwise(col("score"))}
    )
    threshold = element_at(lit([model.thresholds[kind] for kind in KINDS]), col("rank"))
    accepted = scored.where(col("base") | (col("score") >= threshold))
    # Deduplicate first, so that each window partition is bounded by the number of spans in one text.
    span_window = Window.partitionBy("document").orderBy(
        "start", *map(desc, ["end", "base", "score"]), "rank"
    )
    max_previous_end = coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    selected = (
        accepted.distinct()
        .withColumn("reached", max_previous_end)
        .where("base OR end > reached")
    )
    span_struct = struct("start", "rank", "end", "kind", "score", "base")
    results = selected.groupBy("document").agg(
        sort_array(collect_list(span_struct)).alias("spans")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = transform(result["spans"], lambda span: span.dropFields("rank"))
        return {
            "spans": coalesce(spans, array()),
            "redacted": _redact_spans(col("text"), result["spans"]),
        }

    return join_document_results(docs, materialize(results), build_output_columns)


def _extract_candidates() -> Column:
    def iter_candidates(text: str) -> Iterator[tuple]:
        for kind, start, end, is_strict in find_candidate_spans(text):
            value = text[start:end]
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            yield kind, start, end, is_strict, is_valid_value(
                kind, value
            ), value, before, after

    @arrow_udf(from_arrow_type(CANDIDATES_TYPE))
    def extract_candidates_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [
                    list(iter_candidates(text.decode(errors="replace")))
                    for text in texts
                ],
                CANDIDATES_TYPE,
            )

    return extract_candidates_udf("text")


def _place(span: Column | DataFrame) -> Column:
    return concat_ws(":", span["kind"], span["start"], span["end"])


def _build_features() -> Column:
    features = [
        *(col("kind") == kind for kind in KINDS),
        col("valid"),
        length("value"),
        *(regexp_count("value", lit(pattern)) for pattern in FORMAT_PATTERNS),
        *(col("before").rlike(f"(?i){pattern}") for pattern in CUE_PATTERNS),
        col("before").rlike("[0-9][ ./-]$") | col("after").rlike("^[ ./-][0-9]"),
    ]
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")


def _score_candidates(rows: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    score = vector_to_array(col("probability"))[1].alias("score")
    return gbt_model.transform(rows).select(*rows.drop("features").columns, score)


def _select_threshold(histogram: list[Row], false_negative_cost: float) -> float:
    """Return the median of the thresholds that minimize misclassification cost, or 0.5 if there are no examples."""

    def compute_cost(step: int) -> float:
        misclassified = [
            row for row in histogram if (row.step >= step) != bool(row.label)
        ]
        return sum(
            row["count"] * (false_negative_cost if row.label else 1)
            for row in misclassified
        )

    costs = {step: compute_cost(step) for step in range(1, SCORE_STEPS)}
    return (
        median(step for step in costs if costs[step] == min(costs.values()))
        / SCORE_STEPS
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
            if span["end"] > cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
                cursor = span["end"]
        return "".join(parts) + text[cursor:]

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [redact(text, spans) if spans else text for text, spans in pairs],
            pa.string(),
        )

    return redact_udf(text, spans)
