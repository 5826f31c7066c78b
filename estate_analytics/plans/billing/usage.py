"""Service adoption, retention and bundling by apartment.

Bills for hot keys are pre-aggregated by month, so window partitions do not grow with their bill count.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    floor,
    getbit,
    isnotnull,
    lit,
    pmod,
    product,
    sequence,
    spark_partition_id,
    when,
)

from estate_analytics.functions.bitsets import bitset_agg, count_members
from estate_analytics.functions.money import as_total
from estate_analytics.functions.periods import from_month_index, to_month_index
from estate_analytics.operators.counting import repartition_with_counts
from estate_analytics.operators.joins import lookup_join
from estate_analytics.operators.similarity import find_overlapping_sets
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize

SUBSCRIPTION_KEYS = ("apartment_key", "service_key")
BLOCK_MONTHS = 60
SKETCH_MERGE_BUCKETS = 256


def subscription_spells(
    bill: DataFrame, apartment: DataFrame, service: DataFrame
) -> DataFrame:
    """Find each maximal run of two or more consecutive months in which an apartment was billed for a service."""
    # Gaps and islands: the month index minus its dense rank is constant within a run of consecutive months.
    island_id = to_month_index("bill_month") - dense_rank().over(
        Window.partitionBy(*SUBSCRIPTION_KEYS).orderBy("bill_month")
    )
    spells = (
        repartition_with_counts(
            facts.with_bill_month(facts.normalize_bill_keys(bill)),
            SUBSCRIPTION_KEYS,
            "bill_month",
        )
        .withColumn("run", island_id)
        .groupBy(*SUBSCRIPTION_KEYS, "run")
        .agg(
            F.min("bill_month").alias("first_month"),
            F.max("bill_month").alias("last_month"),
            F.sum("count").alias("bills"),
        )
        .withColumn(
            "months", to_month_index("last_month") - to_month_index("first_month") + 1
        )
        .filter("months >= 2")
    )
    amount = as_total(expr("bills * cost")).alias("amount")
    return _join_dimensions(spells, apartment, service).select(
        "apartment_no",
        "service_id",
        "first_month",
        "last_month",
        "months",
        "bills",
        amount,
    )


def find_missed_charges(
    bill: DataFrame, apartment: DataFrame, service: DataFrame
) -> DataFrame:
    """Find months with no bill for a service that was billed in the two preceding months and the following month.

    Billed months are stored as one bitset per five-year block. Blocks overlap by three months, so every four-month
    window is fully contained in the block where it starts.
    """
    month_index = to_month_index("bill_date")
    start_offset = col("start")
    month_offset = month_index - col("block") * BLOCK_MONTHS
    blocks = (
        facts.with_bill_month(facts.normalize_bill_keys(bill))
        .withColumn(
            "block",
            explode(
                sequence(
                    floor((month_index - 3) / BLOCK_MONTHS),
                    floor(month_index / BLOCK_MONTHS),
                )
            ),
        )
        .groupBy(*SUBSCRIPTION_KEYS, "block")
        .agg(
            bitset_agg(month_offset).alias("months"),
            F.min(month_offset).alias("first"),
            F.max(month_offset).alias("last"),
        )
    )
    gaps = (
        blocks.filter("last - first >= 3")
        .withColumn("start", expr("explode(sequence(first, last - 3))"))
        .filter(
            (count_members("months", start_offset, (0, 1, 3)) == 3)
            & (count_members("months", start_offset, [2]) == 0)
        )
    )
    missed_month = from_month_index(col("block") * BLOCK_MONTHS + start_offset + 2)
    return _join_dimensions(gaps, apartment, service).select(
        "apartment_no",
        "service_id",
        missed_month.alias("missed_month"),
        col("cost").alias("amount"),
    )


def _join_dimensions(
    df: DataFrame, apartment: DataFrame, service: DataFrame
) -> DataFrame:
    with_apartment = facts.join_known_apartments(df, apartment, "apartment_no")
    return facts.join_known_services(with_apartment, service, "service_id", "cost")


def build_retention_cohorts(
    bill: DataFrame, apartment: DataFrame, service: DataFrame
) -> DataFrame:
    """Compute monthly apartment retention per service type, with cohorts defined by first billed month."""
    month_index = to_month_index("bill_date")
    cohort_cols = ("kind", "cohort_month")
    blocks = (
        facts.with_bill_month(facts.get_bills_with_service_type(bill, service))
        .groupBy("apartment_key", "kind", floor(month_index / BLOCK_MONTHS))
        .agg(
            bitset_agg(month_index % BLOCK_MONTHS).alias("months"),
            F.min(month_index).alias("first"),
            F.max(month_index).alias("last"),
        )
    )
    active_counts = (
        facts.join_known_apartments(blocks, apartment)
        .withColumn(
            "joined", F.min("first").over(Window.partitionBy("apartment_key", "kind"))
        )
        .withColumn("month", explode(sequence("first", "last")))
        .groupBy("kind", "joined", expr("month - joined AS months_since"))
        .agg(
            F.sum(getbit("months", col("month") % BLOCK_MONTHS)).alias(
                "active_apartments"
            )
        )
        .filter("active_apartments > 0")
        .select(
            "kind",
            from_month_index(col("joined")).alias("cohort_month"),
            "months_since",
            "active_apartments",
        )
    )
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("active_apartments").over(Window.partitionBy(*cohort_cols))
    )
    return with_cohort_size.withColumn(
        "retention", expr("active_apartments / cohort_size")
    )


def find_frequent_services(bill: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find service keys that appear on at least ``min_share`` of all bills, in one pass with bounded memory.

    The frequent-items sketch has an error below ``min_share / 4``, so a cutoff of ``0.75 * min_share`` returns every
    such key and none below ``min_share / 2``. Per-partition sketches are merged in two stages so that no single task
    has to merge them all.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = 8 * top_k
    merged_sketch = (
        facts.normalize_bill_keys(bill.filter("service_id IS NOT NULL"))
        .withColumn("lane", pmod(spark_partition_id(), lit(SKETCH_MERGE_BUCKETS)))
        .groupBy("lane")
        .agg(
            expr(
                f"approx_top_k_accumulate(service_key, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("bills"),
        )
        # Group by a constant so empty input returns no rows; a global aggregate would fail on the missing sketch.
        .groupBy(lit("all").alias("lane"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("bills").alias("total_bills"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {top_k})) AS (service_key, estimated_bills)"
    return merged_sketch.selectExpr(top_k_expr, "total_bills").filter(
        f"estimated_bills >= {0.75 * min_share} * total_bills"
    )


def find_frequent_bundles(
    bill: DataFrame,
    apartment: DataFrame,
    service: DataFrame,
    min_support: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Find all itemsets of two or more service types used by at least ``min_support`` of billed apartments.

    ``lift`` is the ratio of an itemset's observed support to its expected support under independence. Infrequent
    service types are pruned before building the baskets, which are then mined with parallel FP-growth.
    """
    apartment_service_types = (
        facts.get_bills_with_service_type(bill, service)
        .select("apartment_key", "kind")
        .distinct()
    )
    apartment_service_types = materialize(
        facts.join_known_apartments(apartment_service_types, apartment)
    )
    num_baskets = apartment_service_types.select("apartment_key").distinct().count()
    min_count = math.ceil(num_baskets * min_support)
    frequent_types = (
        apartment_service_types.groupBy("kind")
        .agg(count("*").alias("takers"))
        .filter(col("takers") >= min_count)
    )
    items = collect_list(when(isnotnull("takers"), col("kind"))).alias("items")
    baskets = (
        lookup_join(apartment_service_types, frequent_types, "kind", "left")
        .groupBy("apartment_key")
        .agg(items)
    )
    # Subtract 0.5 so that floating-point rounding cannot change the minimum count.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / num_baskets if num_baskets else 1.0)
        .fit(baskets)
        .freqItemsets
    )
    exploded_itemsets = itemsets.filter("size(items) >= 2").selectExpr(
        "sort_array(items) AS items", "freq", "explode(items) AS kind"
    )
    expected_support = product(col("takers") / num_baskets)
    return (
        lookup_join(exploded_itemsets, frequent_types, "kind")
        .groupBy("items", "freq")
        .agg((col("freq") / num_baskets / expected_support).alias("lift"))
        .selectExpr(
            "array_join(items, ' + ') AS bundle",
            "size(items) AS kinds",
            "freq AS apartments",
            "lift",
        )
    )


def find_similar_apartments(
    bill: DataFrame,
    apartment: DataFrame,
    service: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    min_services: int = 5,
) -> DataFrame:
    """Find all apartment pairs whose sets of billed services have a Jaccard similarity of at least ``threshold``."""
    if min_services * threshold <= 1:
        raise ValueError(
            "similar apartments must be required to share at least two services"
        )
    subscriptions = _join_dimensions(
        facts.normalize_bill_keys(bill).select(*SUBSCRIPTION_KEYS).distinct(),
        apartment,
        service,
    )

    def get_min_overlap(set_size: Column) -> Column:
        return when(
            set_size >= min_services,
            ceil(set_size * threshold.numerator / threshold.denominator),
        )

    candidate_pairs = find_overlapping_sets(
        subscriptions.selectExpr("apartment_no AS owner", "service_key AS item"),
        get_min_overlap,
    )
    intersection_size = col("shared")
    union_size = expr("size_a + size_b - shared")
    return candidate_pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).select(
        col("owner_a").alias("apartment_a"),
        col("owner_b").alias("apartment_b"),
        intersection_size.alias("shared_services"),
        (intersection_size / union_size).alias("similarity"),
    )
