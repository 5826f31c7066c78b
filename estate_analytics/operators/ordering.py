"""Running totals, ranks, quantiles and nearest values over groups of any size.

A window function sorts each group in a single task. These operators instead split the sort order into range buckets
(*bands*), apply the window within each bucket, and combine the results using one summary row per bucket. A task
processes either one bucket or one group's bucket summaries, and both stay small regardless of group size.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log2,
    signum,
    struct,
    when,
)

from estate_analytics.operators.joins import lookup_join

BUCKETS_PER_DOUBLING = 64
MAX_TIER = 128
MAX_BUCKET = 2**62


def log_bucket(value: Column) -> Column:
    """Return a log-scale bucket id that is non-decreasing in the value. Each bucket spans about 1% of its value.

    Amounts and counts span orders of magnitude, so a logarithmic scale balances the buckets without a
    sampling pass. The full range of a 38-digit decimal fits in about 16,000 buckets.
    """
    as_double = value.cast("double")
    return floor(signum(as_double) * log2(F.abs(as_double) + 1) * BUCKETS_PER_DOUBLING)


def running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    *,
    order_by: Sequence[Column | str],
    band: Column,
    within: Sequence[str],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression in ``totals``.

    Args:
        order_by: sort order within each group; must have no ties.
        band: bucket expression that is non-decreasing in that order, with nulls first.
        within: grouping columns. Nulls are grouped together.
    """
    bucket_keys = [*within, "_band"]
    bucketed = df.withColumns({"_band": band, "_is_row": lit(True), **totals})
    preceding_buckets = (
        Window.partitionBy(*within)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns(
            {
                "_is_row": lit(False),
                **{name: F.sum(name).over(preceding_buckets) for name in totals},
            }
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in totals})
        .filter("_is_row")
        .drop("_band", "_is_row")
    )


def rank_descending(
    df: DataFrame,
    measure: str,
    rank_col: str,
    *,
    within: Sequence[str] = (),
    total_name: str | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank_col``, the 1-based rank of each row within its group by descending ``measure``.

    As with SQL ``RANK``, ties share a rank and leave a gap. Nulls rank last. Only distinct values are sorted, so a
    frequent value adds just one row to the sort.

    Args:
        total_name: optional output column for the sum of the measure over all rows of equal or better rank.
        among: the same rows as ``df``, from a source that is cheaper to scan a second time.
    """
    value, tie_count = col(measure), col("_tied")
    totals = {"_reached": tie_count} | (
        {total_name: value * tie_count} if total_name else {}
    )
    value_counts = (
        (df if among is None else among)
        .groupBy(*within, measure)
        .agg(count("*").alias("_tied"))
        .withColumns(
            {"_place": coalesce(-log_bucket(value), lit(MAX_BUCKET)), **totals}
        )
    )
    cumulative = running_totals(
        (
            value_counts
            if within
            else _split_into_tiers(value_counts, "_place", list(totals))
        ),
        {name: col(name) for name in totals},
        order_by=[value.desc()],
        band=col("_place"),
        within=within or ["_tier"],
    )
    # Wrap the join key in a struct so that null fields compare equal.
    join_key = struct(*within, measure).alias("_tie")
    rank = expr("_reached - _tied + 1").alias(rank_col)
    ranks = (
        cumulative.filter("_tied > 0").select(join_key, rank, *totals).drop("_reached")
    )
    return lookup_join(df.select("*", join_key), ranks, "_tie", "left").drop("_tie")


def _split_into_tiers(df: DataFrame, band: str, total_cols: Sequence[str]) -> DataFrame:
    """Partition a global sort order into tiers, so that no window spans the whole table or even all of its buckets.

    Each ``_tier`` covers one doubling of the value. It starts with extra offset rows, which have a null bucket and
    hold the totals of the preceding tiers.
    """
    tiered = df.withColumn(
        "_tier", expr(f"least(floor({band} / {BUCKETS_PER_DOUBLING}), {MAX_TIER})")
    )
    tier_totals = tiered.groupBy("_tier").agg(
        *(F.sum(name).alias(name) for name in total_cols)
    )
    tier_offsets = tier_totals.selectExpr(
        f"explode(sequence(_tier + 1, {MAX_TIER + 1})) AS _tier", *total_cols
    )
    return tiered.unionByName(tier_offsets, allowMissingColumns=True)


def top_n_per_group(
    df: DataFrame, measure: str, rank_col: str, *, within: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's rows whose descending rank, added as ``rank_col``, is at most ``limit``, including ties.

    Spark applies the rank limit within each input partition before the shuffle, so the final task for a
    large group receives only the top rows from each partition.
    """
    rank = F.rank().over(
        Window.partitionBy(*within).orderBy(col(measure).desc_nulls_last())
    )
    return (
        df.withColumn(rank_col, rank)
        .filter(col(rank_col) <= limit)
        .withColumn(rank_col, col(rank_col).cast("bigint"))
    )


def exact_quantiles(
    histogram: DataFrame,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, Fraction],
    *,
    within: Sequence[str],
) -> DataFrame:
    """Return one row per group with the value at position ``ceil(q * n)`` in ascending order for each quantile q.

    ``histogram`` has one row per group and distinct non-null value, with its frequency in ``weight_col``.
    """
    cumulative = running_totals(
        histogram,
        {"_reached": col(weight_col)},
        order_by=[value_col],
        band=log_bucket(col(value_col)),
        within=within,
    )
    group_sizes = histogram.groupBy(*within).agg(F.sum(weight_col).alias("_size"))
    quantile_exprs = (
        F.min(
            when(
                col("_reached") * q.denominator >= col("_size") * q.numerator,
                col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    )
    return (
        lookup_join(cumulative, group_sizes, within)
        .groupBy(*within)
        .agg(*quantile_exprs)
    )


def nearest_values(
    queries: DataFrame, candidates: DataFrame, value_col: str, *, within: Sequence[str]
) -> DataFrame:
    """Find the ``nearest`` value among the group's ``candidates`` for each distinct group and value in ``queries``.

    Ties resolve to the lower value, and ``nearest`` is null if the group has no candidates. Both inputs are
    merged and sorted together, which avoids an all-pairs comparison.
    """
    value = col(value_col)
    candidate = col("_offer")
    points = (
        queries.select(*within, value_col, lit(True).alias("_probed"))
        .unionByName(
            candidates.select(*within, value_col, value.alias("_offer")),
            allowMissingColumns=True,
        )
        .dropna(subset=[*within, value_col])
        .groupBy(*within, value_col)
        .agg(F.max("_probed").alias("_probed"), F.max(candidate).alias("_offer"))
        .withColumn("_band", log_bucket(value))
    )
    bucket_keys = [*within, "_band"]
    preceding = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*within)
    bucket_window = Window.partitionBy(*bucket_keys)
    bucket_neighbours = (
        points.groupBy(*bucket_keys)
        .agg(F.min(candidate).alias("_least"), F.max(candidate).alias("_greatest"))
        .select(
            *bucket_keys,
            F.max("_greatest")
            .over(group_window.orderBy("_band").rowsBetween(*preceding))
            .alias("_below_band"),
            F.min("_least")
            .over(group_window.orderBy(desc("_band")).rowsBetween(*preceding))
            .alias("_above_band"),
        )
    )
    lower = coalesce(F.max(candidate).over(bucket_window.orderBy(value)), "_below_band")
    upper = coalesce(
        F.min(candidate).over(bucket_window.orderBy(value.desc())), "_above_band"
    )
    nearest = when(upper - value < value - lower, upper).otherwise(
        coalesce(lower, upper)
    )
    return (
        points.join(bucket_neighbours, bucket_keys)
        .withColumn("nearest", nearest)
        .filter("_probed")
        .select(*within, value_col, "nearest")
    )
