"""Corpus-wide passage deduplication using sliding windows of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from estate_analytics.llm.documents import (
    join_document_results,
    document_key,
    bind_once,
    split_lines,
    index_range,
    text_or_empty,
    remove_line_spans,
)
from estate_analytics.operators.joins import lookup_join
from estate_analytics.sources.workspace import materialize

WHITESPACE_CHARS = " \t\v\f\r"
WINDOW_HASH_COLUMNS = ["hash_high", "hash_low"]


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, count_as: str = "n_lines_removed"
) -> DataFrame:
    """Keep only the first occurrence of each window of ``window_lines`` lines, and count the lines removed.

    Lines are trimmed before comparison. Blank lines are skipped when building windows, but are removed if they fall
    inside a duplicate window. Occurrences are ordered by document id, then text hash (for documents that share an
    id), then line number. A line is removed if any later occurrence covers it. All rows are returned: a fully
    duplicated text becomes empty, and a text that is null or shorter than one window is unchanged. Rows with the
    same id and text are not treated as duplicates of each other.

    Windows are shuffled only as 96-bit hashes. The first occurrence is found with partial aggregation to avoid skew:
    even a passage shared by a third of all documents is never collected in a single task.
    """
    if window_lines < 1:
        raise ValueError("a window has at least one line")
    hashed_docs = docs.select(
        document_key().alias("document"),
        _hash_line_windows(text_or_empty(), window_lines).alias("windows"),
    )
    windows = materialize(
        hashed_docs.select("document", inline_outer("windows")).filter(
            "first IS NOT NULL"
        )
    )
    position = struct("document", "first")
    window_stats = windows.groupBy(*WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("original"), count("*").alias("occurrences")
    )
    duplicates = lookup_join(
        windows, window_stats.filter("occurrences > 1"), WINDOW_HASH_COLUMNS
    ).filter(position != col("original"))
    duplicates_by_document = duplicates.groupBy("document").agg(
        sort_array(collect_set(struct("first", "last"))).alias("windows")
    )
    removals = duplicates_by_document.select(
        "document", _merged(col("windows")).alias("spans")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed_count = aggregate(
            result["spans"],
            lit(0),
            lambda total, span: total + span["last"] - span["first"] + 1,
        )
        return {
            "text": remove_line_spans(col("text"), result["spans"]),
            count_as: coalesce(removed_count, lit(0)).cast("long"),
        }

    return join_document_results(docs, materialize(removals), build_output_columns)


def _hash_line_windows(text: Column, size: int) -> Column:
    """Return the hash and the ``first`` and ``last`` line number of each sliding window of ``size`` non-blank lines."""
    numbered_lines = transform(
        split_lines(text),
        lambda line, line_number: struct(
            btrim(line, lit(WHITESPACE_CHARS)).alias("line"),
            line_number.alias("number"),
        ),
    )

    def hash_window(window: Column) -> Column:
        return struct(
            xxhash64(window["line"]).alias("hash_high"),
            F.hash(window["line"]).alias("hash_low"),
            window[0]["number"].alias("first"),
            window[size - 1]["number"].alias("last"),
        )

    def hash_sliding_windows(lines: Column) -> Column:
        return transform(
            index_range(F.size(lines) - size + 1),
            lambda i: bind_once(F.slice(lines, i + 1, size), hash_window),
        )

    return bind_once(
        F.filter(numbered_lines, lambda entry: entry["line"] != ""),
        hash_sliding_windows,
    )


def _merged(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. Assumes sorted windows with equal non-blank line counts."""
    start_windows = F.filter(
        windows,
        lambda window, i: (i == 0)
        | (window["first"] > get(windows, i - 1)["last"] + 1),
    )
    end_windows = F.filter(
        windows,
        lambda window, i: (i == F.size(windows) - 1)
        | (get(windows, i + 1)["first"] > window["last"] + 1),
    )
    return zip_with(
        start_windows,
        end_windows,
        lambda start, end: struct(
            start["first"].alias("first"), end["last"].alias("last")
        ),
    )
