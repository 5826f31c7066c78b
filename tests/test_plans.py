"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from estate_analytics.operators.joins import lookup_join, tiled_join
from estate_analytics.operators.ordering import log_bucket, top_n_per_group
from estate_analytics.operators.similarity import find_overlapping_sets
from estate_analytics.plans.contractors import jobs as contractors
from estate_analytics.plans.reports import jobs as reports
from tests.comparison import physical_plan

# Simulate large inputs: disable automatic broadcast joins and lower the AQE skew threshold to 20 KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark, configured):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(rand(1) < 1 / 3, 0, id) AS k", "xxhash64(id) AS v"
    )
    min_df = df.groupBy("k").agg(F.min("v").alias("least"))
    with configured(LARGE_DATA_CONF):
        assert "skew=true" not in executed_plan(
            df.join(min_df, "k").agg(expr("count_if(v > least)"))
        )
        assert "skew=true" in executed_plan(
            lookup_join(df, min_df, "k").agg(expr("count_if(v > least)"))
        )


def test_tiled_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(1000).selectExpr("id DIV 1000 AS k", "id")
    pairs_df = tiled_join(df.toDF("k", "a"), df.toDF("k", "b"), ["k"], tile_rows=20)
    rows_per_task = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 1000**2
    assert max(rows_per_task) < 1000**2 / 3


@pytest.mark.parametrize(("lefts", "rights"), [(30_000, 20), (20, 30_000), (900, 900)])
def test_tiled_join_handles_skew_on_either_side(spark, configured, lefts, rights):
    def make_skewed_df(hot_key_rows: int, col_name: str) -> DataFrame:
        return spark.range(hot_key_rows + 2000).selectExpr(
            f"greatest(id - {hot_key_rows} + 1, 0) AS k", f"id AS {col_name}"
        )

    unmatched_hot_key_df = spark.range(600).selectExpr("-1 AS k", "id")
    with configured(LARGE_DATA_CONF):
        pairs_df = tiled_join(
            make_skewed_df(lefts, "a"),
            make_skewed_df(rights, "b").union(unmatched_hot_key_df),
            ["k"],
            tile_rows=50,
        )
        rows_per_task = [
            count
            for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == lefts * rights + 2000
    assert max(rows_per_task) < sum(rows_per_task) / 10


def test_items_common_to_all_sets_generate_no_candidate_pairs(spark):
    # The common items would produce 20 billion pairs, so this test only finishes if they generate no candidates.
    members_df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(-1, -2, id DIV 2)) AS item"
    )
    assert find_overlapping_sets(members_df, lambda size: lit(3)).count() == 100_000


def test_log_bucket_bounds_bucket_count_and_size_for_typical_amounts(spark):
    amounts_df = spark.range(200_000).selectExpr("exp(8 + randn(1)) AS amount")
    bucket_sizes = [
        count
        for _, count in amounts_df.groupBy(log_bucket(col("amount"))).count().collect()
    ]
    assert len(bucket_sizes) < 1000
    assert max(bucket_sizes) < 1000


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id DIV 900 AS g", "id AS v")
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(top_n_per_group(df, "v", "r", within=["g"], limit=3)),
    )


def test_spending_report_scans_bills_once_with_column_pruning(
    spark, sample_dir, configured
):
    with configured(LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(reports.highest_spending(spark, sample_dir))
    scans = re.findall(r"monthly_bill\.parquet.*ReadSchema: (.*)", plan)
    assert scans == ["struct<apartment_no:string,service_id:string>"]


def test_year_filter_is_pushed_down_to_bill_scan(spark, sample_dir):
    plan = physical_plan(contractors.expiring_contracts(spark, sample_dir))
    assert "GreaterThanOrEqual(bill_date,2023-01-01)" in plan
