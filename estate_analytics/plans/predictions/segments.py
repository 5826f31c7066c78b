"""Household segmentation based on the mix of services billed to each apartment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, pmod

from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.plans.predictions.features import rank_service_types_by_popularity
from estate_analytics.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_and_count,
)

SKETCH_SIZE = 128
# Treat squared distances within this tolerance as equal, so rounding errors cannot make assignments oscillate.
FLOAT_TOLERANCE = 1e-12


def segment_apartments(
    bill: DataFrame,
    apartment: DataFrame,
    service: DataFrame,
    num_segments: int = 6,
    seed: int = 0,
    tol: float = 0.01,
) -> DataFrame:
    """Cluster billed apartments with k-means on their usage profile: each service type's share of their bills.

    Returns ``apartment_no``, ``bills``, ``segment`` and the Euclidean ``distance`` to the segment's centroid.
    Profiles and centroids are sparse tables with one row per service type, so any number of types is supported.
    Iteration stops once the fraction of apartments closer to another centroid than to their own is at most ``tol``.
    """
    bill_counts = (
        facts.get_bills_with_service_type(bill, service)
        .groupBy("apartment_key", "kind")
        .count()
    )
    usage = materialize(
        facts.join_known_apartments(bill_counts, apartment, "apartment_no").drop(
            "apartment_key"
        )
    )
    assignments, num_apartments = materialize_and_count(
        _initialize_segments(usage, num_segments, seed)
    )
    workspace = IterationWorkspace(usage.sparkSession)
    while True:
        shares = lookup_join(usage, assignments, "apartment_no").withColumn(
            "share", expr("count / bills")
        )
        with workspace.next_pass():
            distances, num_to_reassign = materialize_and_count(
                _compute_centroid_distances(shares, assignments, num_segments),
                "nearest != segment",
            )
        if num_to_reassign <= tol * num_apartments:
            return distances.drop("nearest")
        assignments = distances.selectExpr(
            "apartment_no", "bills", "nearest AS segment"
        )


def _compute_centroid_distances(
    shares: DataFrame, assignments: DataFrame, num_segments: int
) -> DataFrame:
    """Compute each apartment's ``distance`` to the centroid of its ``segment`` and find its ``nearest`` segment."""
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("members"))
    share_sums = shares.groupBy("segment", "kind").agg(F.sum("share").alias("sum"))
    centroids = materialize(
        lookup_join(share_sums, segment_sizes, "segment").selectExpr(
            "segment", "kind", "sum / members AS mean"
        )
    )
    squared_norms = dict(
        centroids.groupBy("segment").agg(expr("sum(mean * mean)")).collect()
    )
    centroids_by_type = centroids.groupBy("kind").agg(
        expr("map_from_entries(collect_list((segment, mean))) AS means")
    )
    # For profile p and centroid m: |p - m|^2 = |m|^2 + sum(p * (p - 2m)) over the service types the apartment uses.
    squared_distances = (
        expr(f"sum(share * (share - 2 * zeroifnull(means[{segment}])))")
        + squared_norms.get(segment, float("inf"))
        for segment in range(num_segments)
    )
    by_apartment = lookup_join(shares, centroids_by_type, "kind").groupBy(
        "apartment_no", "bills", "segment"
    )
    return by_apartment.agg(array(*squared_distances).alias("squares")).selectExpr(
        "apartment_no",
        "bills",
        "segment",
        "sqrt(greatest(squares[segment], 0)) AS distance",
        f"""if(array_min(squares) < squares[segment] - {FLOAT_TOLERANCE},
               int(array_position(squares, array_min(squares))) - 1, segment) AS nearest""",
    )


def _initialize_segments(usage: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Assign initial segments by clustering a count sketch of each profile, which preserves distances on average.

    Iterations on low-dimensional vectors are much cheaper than exact ones, and few exact ones are needed afterwards.
    """
    service_types, num_types = materialize_and_count(
        rank_service_types_by_popularity(usage)
    )
    num_buckets = min(num_types, SKETCH_SIZE)
    if not num_buckets:
        return usage.selectExpr("apartment_no", "count AS bills", "0 AS segment")
    profiles = (
        lookup_join(usage, service_types, "kind")
        .groupBy(
            "apartment_no", (pmod(col("place") - 1, lit(num_buckets)) + 1).alias("cell")
        )
        .agg(
            F.sum("count").alias("count"),
            expr("sum(if(hash(kind) < 0, -count, count)) AS signed"),
        )
        .groupBy("apartment_no")
        .agg(
            F.sum("count").alias("bills"),
            expr("map_from_entries(collect_list((cell, signed))) AS cells"),
        )
    )
    sketch_expr = f"transform(sequence(1, {num_buckets}), cell -> coalesce(cells[cell], 0) / bills) AS sketch"
    sketches = materialize(profiles.selectExpr("apartment_no", "bills", sketch_expr))
    vectors = sketches.withColumn("features", array_to_vector("sketch"))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=2e-3, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).select("apartment_no", "bills", "segment")
