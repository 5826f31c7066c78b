"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"{WHITESPACE_PATTERN}+"), "")


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n")


def document_key() -> Column:
    """Build a composite key that identifies a document even if ids are null or duplicated. Keys sort by id."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64(text_or_empty()).alias("text_hash"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every element of an array."""
    return transform(array(value), func)[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove each span's lines, ``first`` to ``last`` (zero-based, inclusive), from ``text``.

    ``spans`` must be in ascending order of both fields and may overlap.
    """

    def slice_between_spans(lines: Column) -> Column:
        starts = concat(array(lit(0)), transform(spans, lambda span: span["last"] + 1))
        ends = concat(spans["first"], array(size(lines)))
        return zip_with(
            starts,
            ends,
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )

    return when(
        size(spans) > 0,
        array_join(flatten(bind_once(split_lines(text), slice_between_spans)), "\n"),
    ).otherwise(text)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is evaluated once, regardless of downstream filters."""
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_cols, fields)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns returned by ``build_columns(result)``.

    ``results`` has at most one row per ``document`` key; ``result`` is that row as a struct, or null. The join key is
    precomputed, so text is shuffled only if it is used downstream. Results grow with the corpus and are never
    broadcast; a shuffle hash join avoids sorting the texts.
    """
    join_key = unique_column_name(docs, "document")
    result_col = unique_column_name(docs, "finding")
    # Rebuild the key so it does not inherit an upstream aggregate's partitioning and AQE can split skewed partitions.
    keyed_results = results.select(
        struct("document.*").alias(join_key),
        struct("*").dropFields("document").alias(result_col),
    )
    joined = docs.withColumn(join_key, document_key()).join(
        keyed_results.hint("shuffle_hash"), join_key, "left"
    )
    return joined.withColumns(build_columns(col(result_col))).drop(join_key, result_col)
