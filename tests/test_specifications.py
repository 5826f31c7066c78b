"""Tests that compare job output with SQL specifications and run jobs that have none on empty tables."""

import random
import re

import pytest
from pyspark.sql import SparkSession

from estate_analytics.catalog import Job, all_jobs
from estate_analytics.functions.periods import shift_months
from estate_analytics.specifications import load_specification
from tests.comparison import assert_meets_specification, physical_plan
from tests.tables import NOON, TODAY, make_small_portfolio, write_tables

JOBS = all_jobs()
UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    r"Sort .*\n.*Exchange SinglePartition",
)


def check_job(spark: SparkSession, job: Job, data_dir: str, expect_rows: bool) -> None:
    result_df = job(spark.newSession(), data_dir)
    row_count = assert_meets_specification(job, result_df, data_dir)
    assert row_count > 0 or not expect_rows, "an empty result proves nothing"
    assert not re.search("|".join(UNSCALABLE_PLAN_PATTERNS), physical_plan(result_df))


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not load_specification(job)]
)
def test_job_without_specification_runs_on_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    ["missed_monthly_charges", "service_retention_cohorts", "subscription_spells"],
)
def test_monthly_jobs_meet_specification_on_multi_year_history(spark, tmp_path, name):
    rng = random.Random(2)
    tables = make_small_portfolio()
    charges = [
        (shift_months(TODAY, -months_ago), apartment[0], service[0])
        for apartment in tables["apartment"]
        for service in tables["service"]
        for months_ago in range(rng.randint(1, 200))
        if rng.random() < 0.75
    ]
    data_dir = write_tables(
        tmp_path,
        tables
        | {"monthly_bill": [(n, *row, 1, NOON) for n, row in enumerate(charges)]},
    )
    check_job(spark, JOBS[name], data_dir, expect_rows=True)
