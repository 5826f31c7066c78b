"""Sliding-window counts and sessionization over ``TIMESTAMP_NTZ`` columns, with support for skewed keys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    stack,
    struct,
    when,
)

from estate_analytics.functions.periods import to_hour_index
from estate_analytics.operators.joins import lookup_join, union_all
from estate_analytics.operators.ordering import running_totals
from estate_analytics.sources.workspace import materialize

HOT_KEY_THRESHOLD = 2000
BEFORE_PROBES, AFTER_PROBES = -1, 1


def trailing_counts(
    events: DataFrame,
    key: str,
    time_col: str,
    duration: timedelta,
    busy: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """For each key and event time t, count the events at t (``at_instant``) and in (t - duration, t] (``in_window``).

    Each event contributes +1 at its timestamp and -1 after ``duration``, so the count is a running total. This needs
    one sort, whereas a range frame would be re-aggregated for every row. Hot keys with more than ``busy`` distinct
    timestamps are further partitioned by hour.
    """
    timestamp_counts = materialize(events.groupBy(key, time_col).count())
    hot_keys = materialize(
        timestamp_counts.groupBy(key)
        .agg((count("*") > busy).alias("_busy"))
        .filter("_busy")
    )
    event_count = col("count")
    deltas = stack(
        lit(2), time_col, event_count, col(time_col) + duration, -event_count
    ).alias(time_col, "at_instant")
    window_counts = running_totals(
        lookup_join(timestamp_counts, hot_keys, key, "left").select(
            key, "_busy", deltas
        ),
        {"in_window": col("at_instant")},
        order_by=[time_col, "at_instant"],
        band=when(col("_busy"), to_hour_index(time_col)),
        within=[key],
    )
    return window_counts.filter("at_instant > 0").drop("_busy")


def count_nearby(
    probes: DataFrame, events: DataFrame, key: str, time_col: str, margin: timedelta
) -> DataFrame:
    """Add ``nearby`` to each probe row: the number of same-key events within ``margin`` of its timestamp, inclusive.

    Uses a sweep line instead of a range join, so the cost scales with the sum of the input sizes, not their product.
    Time is split into buckets of ``2 * margin``, so the interval around each event starts in one bucket and ends in
    the next. A running count of open intervals per key and bucket gives the result for every probe. Intended for
    short margins, since a single task processes all rows for a given key and bucket.
    """
    timestamp = col(time_col)
    event_count = col("count")
    start_bucket = _time_bucket(timestamp - margin, 2 * margin)

    def make_delta(
        bucket: Column, ts: Column, tiebreaker: int, delta: Column
    ) -> Column:
        return struct(
            bucket.alias("_period"),
            ts.alias(time_col),
            lit(tiebreaker).alias("_turn"),
            delta.alias("nearby"),
        )

    deltas = array(
        make_delta(start_bucket, timestamp - margin, BEFORE_PROBES, event_count),
        make_delta(start_bucket + 1, timestamp - margin, BEFORE_PROBES, event_count),
        make_delta(start_bucket + 1, timestamp + margin, AFTER_PROBES, -event_count),
    )
    bucketed_probes = probes.withColumns(
        {
            "_period": _time_bucket(timestamp, 2 * margin),
            "_turn": lit(0),
            "nearby": lit(0),
        }
    )
    sweep_window = (
        Window.partitionBy(key, "_period")
        .orderBy(time_col, "_turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all(
            [
                bucketed_probes,
                events.groupBy(key, time_col).count().select(key, inline(deltas)),
            ]
        )
        .withColumn("nearby", F.sum("nearby").over(sweep_window))
        .filter("_turn = 0")
        .drop("_period", "_turn")
    )


def merge_spans(
    spans: DataFrame, key: str, start: str, end: str, size: str, gap: timedelta
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart, summing their ``size``.

    A single event is a zero-length span. Spans that start in the same ``gap``-sized time bucket always merge, so
    they are pre-aggregated before the shuffle. The window then processes at most one row per key and bucket, even
    for hot keys.
    """
    span_aggs = (
        F.min(start).alias(start),
        F.max(end).alias(end),
        F.sum(size).alias(size),
    )
    bucketed_spans = spans.groupBy(
        key, _time_bucket(col(start), gap).alias("_step")
    ).agg(*span_aggs)
    key_window = Window.partitionBy(key).orderBy("_step")
    previous_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_spans.withColumn("_breaks", col(start) > previous_max_end + gap)
        .withColumn("_span", count_if("_breaks").over(key_window))
        .groupBy(key, "_span")
        .agg(*span_aggs)
        .drop("_span")
    )


def _time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from 0000-01-01."""
    return call_function(
        "div",
        timestamp - expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'"),
        lit(bucket_width),
    )
