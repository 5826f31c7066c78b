"""Detect benchmark contamination: items copied into documents verbatim or with different numbers, names and units."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    least,
    lit,
    lower,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from estate_analytics.llm import canonical
from estate_analytics.llm.batches import chunk_by_size, iter_text_chunks, map_words
from estate_analytics.llm.documents import (
    join_document_results,
    document_key,
    unique_column_name,
)
from estate_analytics.operators.joins import lookup_join
from estate_analytics.sources.workspace import materialize

# The bitmap filter that prunes most windows before the join has 2^FILTER_BITS bits (8 MB) for any benchmark size.
FILTER_BITS = 26
CHUNK_BYTES = 16 << 20
BATCH_BYTES = 512 << 10
WINDOWS_TYPE = pa.list_(
    pa.struct(
        {
            # Window position, template hash, hash of the slot values, and slot roles.
            "start": pa.int32(),
            "width": pa.int32(),
            "template": pa.int64(),
            "values": pa.int64(),
            "roles": pa.list_(pa.int32()),
            # Inclusive range of original tokens covered, regardless of which tokenization produced the window.
            "first": pa.int32(),
            "last": pa.int32(),
            # Token count and template hash (excluding slot values) of the full text.
            "text": pa.struct({"tokens": pa.int32(), "shape": pa.int64()}),
        }
    )
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Overlap thresholds for flagging a document as contaminated. Tokens are words, numbers and unit symbols."""

    window: int = 8
    # An item shorter than the window forms one window. Items below this minimum are too generic to search for.
    min_item_tokens: int = 4
    # A match must cover this many of the item's tokens, or this fraction of a shorter item.
    leak_tokens: int = 13
    leak_share: float = 0.8
    # A value of 1 requires a one-to-one mapping between item and document slot values.
    min_consistency: float = 0.75


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Annotate each document with the items it contains from ``benchmark`` (``item_id``, ``text``).

    Adds ``contaminated``; sorted ``item_ids``; ``coverage``, the largest matched fraction of any item; and
    ``reparameterised``, true if an item matched with values not in the benchmark. Items that differ only in slot
    values are grouped as one question and reported under their minimum id (see :func:`get_searchable_items`). Items
    with a null id count as contamination but are not listed. Null and empty texts never match, on either side.

    Item and document windows are joined on their template hash. Matches at the same relative offset form an
    alignment, which counts if its slots are consistent: where the item repeats a name or number, the document
    repeats its replacement. Windows with unchanged values always count. A replacement name or number may have a
    different word count, up to four.

    A window that is mostly slots is also widened until it has half a window of literal words. An item with fewer
    literal words in total resembles any table of numbers or list of names, so it matches only with its original values.
    """

    def build_result_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "item_ids": coalesce(result["item_ids"], array()),
            "coverage": coalesce(result["coverage"], lit(0.0)),
            "reparameterised": coalesce(result["reparameterised"], lit(False)),
        }

    return join_document_results(
        docs, _compute_contamination(docs, benchmark, thresholds), build_result_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag, preserving the input columns."""
    is_clean_col = unique_column_name(docs, "clean")
    return (
        join_document_results(
            docs,
            _compute_contamination(docs, benchmark, thresholds),
            lambda result: {is_clean_col: result.isNull()},
        )
        .where(is_clean_col)
        .drop(is_clean_col)
    )


def get_searchable_items(
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Return each ``item_id`` long enough to search for, with the ``listed_as`` id used to report its matches."""
    items = materialize(
        _build_item_windows(benchmark, thresholds)
        .select("item_id", "question")
        .distinct()
    )
    min_item_ids = items.groupBy("question").agg(F.min("item_id").alias("listed_as"))
    return lookup_join(items, min_item_ids, "question").drop("question")


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    positions = sequence("first", "last")
    group_keys = ["document", "question", "item_id"]
    offset = col("start") - col("item_start")
    alignments = (
        _match_windows(docs, benchmark, thresholds)
        .groupBy(*group_keys, offset)
        .agg(
            _array_union_agg(positions).alias("covered"),
            _array_union_agg(when(col("unchanged"), positions)).alias("verbatim"),
            _array_union_agg(arrays_zip("item_roles", "roles")).alias("partners"),
        )
    )
    num_pairs = size("partners")
    # On either side, each mapping of a slot value beyond its first counts as a conflict.
    num_conflicts = (
        2 * num_pairs
        - size(array_distinct("partners.item_roles"))
        - size(array_distinct("partners.roles"))
    )
    is_consistent = num_conflicts <= (1 - thresholds.min_consistency) * num_pairs
    overlaps = alignments.groupBy(*group_keys).agg(
        size(
            _array_union_agg(
                when(is_consistent, col("covered")).otherwise(col("verbatim"))
            )
        ).alias("covered"),
        size(_array_union_agg(col("verbatim"))).alias("verbatim"),
    )
    min_overlap = least(
        lit(thresholds.leak_tokens), thresholds.leak_share * col("question.tokens")
    )
    matches = overlaps.where(col("covered") >= min_overlap)
    return materialize(
        matches.groupBy("document").agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max(col("covered") / col("question.tokens")).alias("coverage"),
            bool_or(col("covered") > col("verbatim")).alias("reparameterised"),
        )
    )


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate arrays into their distinct elements. Group size is bounded by one item's and one document's length."""
    return array_distinct(flatten(collect_set(arrays)))


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Join each document window to every ``question`` window with the same template.

    Each question is indexed once however many items share it, so a generated benchmark does not cause join fan-out.
    ``unchanged`` is true if any of those items has the same slot values at that position, and null otherwise.
    """
    item_windows = materialize(_build_item_windows(benchmark, thresholds))
    min_item_ids = item_windows.groupBy("question").agg(
        F.min("item_id").alias("item_id")
    )
    index = materialize(
        lookup_join(
            item_windows.drop("item_id", "values").distinct(), min_item_ids, "question"
        )
    )
    item_values = item_windows.select(
        "question", "item_start", "width", "values"
    ).distinct()
    matches = lookup_join(
        _build_document_windows(docs, index, thresholds), index, ["template", "width"]
    )
    return lookup_join(
        matches,
        item_values.withColumn("unchanged", lit(True)),
        item_values.columns,
        "left",
    )


def _build_item_windows(
    benchmark: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Build each item's windows from both its original and lowercased text, so lowercased copies also match."""
    window_width = thresholds.window
    min_width = thresholds.min_item_tokens
    windows_udf = _make_windows_udf(
        lambda num_tokens: [max(min(num_tokens, window_width), min_width)],
        lambda hashes: np.ones(len(hashes), bool),
    )
    case_variants = benchmark.select(
        "item_id",
        windows_udf("text").alias("written"),
        windows_udf(lower("text")).alias("lowered"),
    )
    exploded = case_variants.selectExpr(
        "item_id",
        "get(written, 0).text AS question",
        "inline(concat(written, lowered))",
    )
    return exploded.drop("text").withColumnsRenamed(
        {"start": "item_start", "roles": "item_roles"}
    )


def _build_document_windows(
    docs: DataFrame, index: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Build the document windows that may be in ``index``, using a bitmap filter with no false negatives."""
    bit_index = shiftrightunsigned("template", 64 - FILTER_BITS)
    bit_positions = index.select(
        shiftright(bit_index, 6).alias("cell"),
        (bit_index % 64).cast("int").alias("bit"),
    )
    bitmap_cells = (
        bit_positions.groupBy("cell").agg(expr("bit_or(shiftleft(1L, bit))")).toArrow()
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[bitmap_cells[0].to_numpy()] = bitmap_cells[1].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)
    indexed_widths = [width for (width,) in index.select("width").distinct().collect()]
    base_width = max(thresholds.window, thresholds.min_item_tokens)
    widths = [width for width in indexed_widths if width <= base_width]
    max_width = max(indexed_widths, default=0)

    def may_be_indexed(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> (64 - FILTER_BITS)) & ((1 << FILTER_BITS) - 1)
        return (broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1

    keyed_docs = docs.select(document_key().alias("document"), "text")
    prefilter = partial(
        canonical.screen, widths=widths, wanted=may_be_indexed, widest=max_width
    )
    windows_udf = _make_windows_udf(
        lambda num_tokens: widths, may_be_indexed, prefilter, max_width
    )
    return keyed_docs.select("document", inline(windows_udf("text"))).drop(
        "first", "last", "text"
    )


def _make_windows_udf(
    widths: Callable[[int], list[int]],
    wanted: Callable[[np.ndarray], np.ndarray],
    prefilter: Callable[[list[bytes]], list[bytes]] = list,
    widest: float = math.inf,
) -> Callable[..., Column]:
    """Create a UDF that returns the windows of a text whose hashes pass the ``wanted`` predicate.

    ``widths`` maps a text's token count to window widths. ``prefilter`` runs first on each batch of encoded texts and
    may empty those with no matching window. ``widest`` is the maximum width of a widened window.
    """

    def iter_windows(tokens: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        types = canonical.slot_types(tokens)
        for width in widths(len(tokens)):
            if not (
                windows := canonical.select_windows(
                    tokens, types, width, wanted, widest
                )
            ):
                continue
            roles = bounds[canonical.slot_roles(tokens)]
            text_signature = (
                len(tokens),
                canonical.hash_template(tokens, types, roles, width),
            )
            for start, end, template_hash in windows:
                slot_indices = start + np.flatnonzero(
                    types[start:end] != canonical.WORD
                )
                match_fields = (
                    template_hash,
                    canonical.hash_arrays(tokens[slot_indices]),
                    roles[slot_indices].tolist(),
                )
                yield start, end - start, *match_fields, int(bounds[start]), int(
                    bounds[end]
                ) - 1, text_signature

    def extract_windows(encoded: bytes) -> list[tuple]:
        return [
            window
            for tokenization in canonical.iter_tokenizations(encoded)
            for window in iter_windows(*tokenization)
        ]

    @arrow_udf(from_arrow_type(WINDOWS_TYPE))
    def template_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, CHUNK_BYTES):
            for batch in chunk_by_size(
                map_words(texts, canonical.encode_words), BATCH_BYTES
            ):
                yield pa.array(
                    [
                        extract_windows(encoded) if encoded else []
                        for encoded in prefilter(batch)
                    ],
                    WINDOWS_TYPE,
                )

    return template_windows
