"""Service type recommendations for each apartment."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from estate_analytics.operators.joins import lookup_join, spread, tiled_join, union_all
from estate_analytics.plans import facts
from estate_analytics.plans.predictions.features import rank_service_types_by_popularity
from estate_analytics.sources.workspace import materialize, materialize_and_count

# Additive smoothing: a pseudocount added to the observed and expected number of apartments using both service types.
PRIOR_APARTMENTS = 10
# Treat two service types as independent if their co-occurrence count is within this factor of the expected count.
LIFT_THRESHOLD = 1.1
# Broadcast the model if it has at most this many service type pairs. Affects performance only, not results.
BROADCAST_PAIRS = 500_000


def suggest_services(
    bill: DataFrame,
    apartment: DataFrame,
    service: DataFrame,
    cutoff: date,
    count: int = 3,
) -> DataFrame:
    """For each apartment billed before ``cutoff``, recommend the top ``count`` service types it had not yet used.

    Types are ranked by a naive Bayes score: the type's popularity times its lift (observed over expected
    co-occurrence) with each type the apartment uses. ``taken`` indicates whether it was used on or after the cutoff.

    The model stores only correlated pairs. A type that is independent of all the apartment's types is scored on
    popularity alone, so only the most popular independent types need to be considered.
    """
    bills = facts.with_bill_month(facts.get_bills_with_service_type(bill, service))
    is_before_cutoff = col("bill_date") < cutoff
    usage_flags = bills.groupBy("apartment_key", "kind").agg(
        bool_or(is_before_cutoff).alias("used"),
        bool_or(~is_before_cutoff).alias("taken"),
    )
    usage = materialize(
        facts.join_known_apartments(usage_flags, apartment, "apartment_no").drop(
            "apartment_key"
        )
    )
    service_types, num_types = materialize_and_count(
        rank_service_types_by_popularity(usage.filter("used"))
    )
    past_usage = materialize(
        lookup_join(usage.filter("used"), service_types, "kind").select(
            "apartment_no", "place"
        )
    )
    related_types = _generate_candidates(
        past_usage,
        _compute_log_lifts(past_usage, service_types, num_types),
        service_types,
    )
    candidates = lookup_join(
        _select_top_candidates(related_types, count, num_types), service_types, "place"
    )
    score = _fixed_point_log(col("takers")) + col("lift")
    score_rank = row_number().over(
        Window.partitionBy("apartment_no").orderBy(score.desc(), "place")
    )
    top_candidates = candidates.withColumn("suggestion_no", score_rank).filter(
        col("suggestion_no") <= count
    )
    with_outcomes = top_candidates.join(
        usage.filter("NOT used"), ["apartment_no", "kind"], "left"
    )
    return with_outcomes.selectExpr(
        "apartment_no", "suggestion_no", "kind", "taken IS TRUE AS taken"
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e6 as an integer, so that sums do not depend on summation order."""
    return F.round(log(value) * 1e6).cast("bigint")


def _generate_candidates(
    past_usage: DataFrame, log_lifts: DataFrame, service_types: DataFrame
) -> DataFrame:
    """Return each apartment's types, flagged ``used``, and their correlated types, with ``lift`` and ``popularity``.

    The join output is many times larger than the usage table, so partition the usage by apartment and broadcast the
    model to avoid a shuffle after the join. Fall back to a tiled join if the model is too large to broadcast.
    """
    self_pairs = service_types.selectExpr(
        "place AS own", "place", "true AS used", "takers AS own_takers"
    )
    popularity = service_types.select(
        "place", _fixed_point_log(col("takers")).alias("popularity")
    )
    model = materialize(
        lookup_join(union_all([log_lifts, self_pairs]), popularity, "place")
    )
    num_pairs, num_joined_rows = model.agg(
        F.count("*"), zeroifnull(F.sum("own_takers"))
    ).first()
    usage = past_usage.toDF("apartment_no", "own")
    model = model.drop("own_takers")
    if num_pairs <= BROADCAST_PAIRS:
        joined = spread(usage, "apartment_no", size=num_joined_rows).join(
            broadcast(model), "own"
        )
    else:
        joined = tiled_join(usage, model, ["own"])
    return joined.groupBy("apartment_no", "place").agg(
        F.sum("lift").alias("lift"),
        F.max("popularity").alias("popularity"),
        F.max("used").alias("used"),
    )


def _select_top_candidates(
    related_types: DataFrame, count: int, num_types: int
) -> DataFrame:
    """Return ``place`` and ``lift`` of an apartment's top unused correlated and independent types, ``count`` of each."""
    sort_key = struct(
        (-col("popularity") - col("lift")).alias("order"), "place", "lift"
    )
    by_apartment = related_types.groupBy("apartment_no").agg(
        collect_list("place").alias("places"),
        F.slice(
            sort_array(collect_list(when(isnull("used"), sort_key))), 1, count
        ).alias("best"),
    )
    top_ranks = sequence(
        lit(1).cast("bigint"), least(size("places") + count, lit(num_types))
    )
    independent_ranks = F.slice(array_except(top_ranks, "places"), 1, count)
    exploded = by_apartment.select(
        "apartment_no", "best.lift", posexplode(concat("best.place", independent_ranks))
    )
    return exploded.selectExpr(
        "apartment_no", "col AS place", "zeroifnull(get(lift, pos)) AS lift"
    )


def _compute_log_lifts(
    past_usage: DataFrame, service_types: DataFrame, num_types: int
) -> DataFrame:
    """Compute the log ``lift`` of ``place`` given ``own`` for each pair of correlated service types."""
    num_usage_rows, num_apartments = past_usage.agg(
        F.count("*"), greatest(count_distinct("apartment_no"), lit(1))
    ).first()
    observed_pairs = tiled_join(
        past_usage.toDF("apartment_no", "own"), past_usage, ["apartment_no"]
    ).withColumn("together", lit(1))
    # Zero co-occurrence matters only for types popular enough to be expected to co-occur. The type at rank p is used
    # by at most num_usage_rows / p apartments, which gives an upper bound on the rank of the paired type.
    min_expected_count = PRIOR_APARTMENTS * (LIFT_THRESHOLD - 1)
    max_paired_rank = least(
        ceil(col("takers") * (num_usage_rows / num_apartments / min_expected_count)),
        lit(num_types),
    )
    expected_pairs = service_types.select(
        col("place").alias("own"),
        explode(sequence(lit(1), max_paired_rank)).alias("place"),
    )
    by_pair = (
        union_all([observed_pairs, expected_pairs])
        .filter("own != place")
        .groupBy("own", "place")
    )
    pair_counts = lookup_join(
        by_pair.agg(F.count("together").alias("together")), service_types, "place"
    )
    pair_stats = lookup_join(
        pair_counts,
        service_types.selectExpr("place AS own", "takers AS own_takers"),
        "own",
    )
    expected_count = col("takers") / num_apartments * col("own_takers")
    log_lift = _fixed_point_log(
        (col("together") + PRIOR_APARTMENTS) / (expected_count + PRIOR_APARTMENTS)
    ).alias("lift")
    return pair_stats.select("own", "own_takers", "place", log_lift).filter(
        F.abs("lift") >= _fixed_point_log(lit(LIFT_THRESHOLD))
    )
