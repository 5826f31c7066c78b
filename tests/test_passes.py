"""Tests for the number of times jobs scan their large tables."""

import logging
import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from estate_analytics.operators import counting
from estate_analytics.plans.loading import bulk, publish
from estate_analytics.plans.reports import jobs as reports
from estate_analytics.plans.reports import views
from estate_analytics.sources.database import Database
from estate_analytics.sources.raw import read_dataset
from tests.comparison import physical_plan, collect_sorted_rows
from tests.tables import NOON, TODAY, make_df
from tests.test_plans import LARGE_DATA_CONF


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the executed plan of each query that is collected, counted or written as Parquet during the test."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_collect = df_class.collect
    original_write = DataFrameWriter.parquet

    def collect_and_capture_plan(df: DataFrame) -> list:
        result = original_collect(df)
        captured_plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        return result

    def write_and_capture_plan(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        collect_and_capture_plan(writer._df)

    monkeypatch.setattr(df_class, "collect", collect_and_capture_plan)
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: collect_and_capture_plan(df.groupBy().count())[0][0],
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    return captured_plans


def count_bill_scans(plans: list[str]) -> int:
    return len(re.findall(r"FileScan parquet \S+\.monthly_bill\[", "\n".join(plans)))


@pytest.mark.parametrize(
    ("dataset", "settings"),
    [("awkward_dir", {}), ("awkward_dir", LARGE_DATA_CONF), ("empty_dir", {})],
)
def test_snapshot_views_shares_bill_scans_across_views(
    spark, folder, cipher, configured, plans, caplog, request, dataset, settings
):
    data_dir = request.getfixturevalue(dataset)
    database = Database(folder, views.VIEW_TABLES).create()
    bulk.copy_tables(database, read_dataset(spark, data_dir, views.VIEW_TABLES), cipher)
    views.create_report_views(database)
    with configured(settings), caplog.at_level(logging.INFO, views.log.name):
        snapshot_df = views.snapshot_views(database)
    assert count_bill_scans(plans) <= 2
    for name in ("monthly_bill_details", "service_frequency"):
        assert (
            f"view {name} has {getattr(reports, name)(spark, data_dir).count()} rows"
            in caplog.messages
        )
    spending_df = reports.highest_spending(spark, data_dir)
    expected_df = spending_df.selectExpr(
        "'spending'", "service_id", "times_used", "total_amount", "spend_rank"
    )
    assert collect_sorted_rows(
        snapshot_df.filter("report IS DISTINCT FROM 'attendance'")
    ) == collect_sorted_rows(expected_df)


def test_view_ranks_handle_wide_amount_range_and_dirty_join_keys(spark, folder):
    costs = {
        "S1": 10**9,
        "S2": 1001,
        "S3": 1000,
        "S4": 1000,
        "S5": 1,
        "S6": 0,
        "S7": -300,
        "S8": None,
    }
    services = [
        (service_id, "Work", None if cost is None else Decimal(cost), None)
        for service_id, cost in costs.items()
    ]
    charges = [
        *(("A1", service_id) for service_id in costs),
        ("a1 ", "s5 "),
        (None, "S5"),
        ("unknown", "S6"),
        ("A1", None),
    ]
    tables = {
        "apartment": [("A1", 1, 1), ("a1", 1, 1), (None, 1, 1)],
        "service": services,
        "monthly_bill": [
            (1, TODAY, apartment_no, service_id, 1, NOON)
            for apartment_no, service_id in charges
        ],
    }
    database = Database(folder, views.VIEW_TABLES).create()
    views.create_report_views(database)
    bulk.copy_tables(
        database, {name: make_df(spark, name, rows) for name, rows in tables.items()}
    )
    spend_ranks = dict(
        views.snapshot_views(database).select("row_key", "spend_rank").collect()
    )
    assert spend_ranks == dict(zip(costs, [1, 2, 3, 3, 5, 6, 7, 8]))
    frequency_ranks = dict(
        database.read("service_frequency")
        .select("service_id", "frequency_rank")
        .collect()
    )
    assert frequency_ranks == dict.fromkeys(costs, 3) | {"S5": 1, "S6": 2}


@pytest.mark.parametrize(
    ("dataset", "settings"), [("awkward_dir", LARGE_DATA_CONF), ("empty_dir", {})]
)
def test_published_reports_scan_bills_at_most_twice_and_match_standalone_reports(
    spark, folder, cipher, configured, plans, request, dataset, settings
):
    data_dir = request.getfixturevalue(dataset)
    database = Database(folder / "tables", views.VIEW_TABLES).create()
    bulk.copy_tables(database, read_dataset(spark, data_dir, views.VIEW_TABLES), cipher)
    with configured(settings):
        published_dfs = publish.publish_reports(database, folder / "reports")
    assert count_bill_scans(plans) <= 2
    assert collect_sorted_rows(
        published_dfs.pop("apartment_totals")
    ) == collect_sorted_rows(reports.apartment_service_total(spark, data_dir))
    for name, report_df in published_dfs.items():
        standalone_df = getattr(reports, name)(spark, data_dir)
        assert report_df.dtypes == standalone_df.dtypes
        assert collect_sorted_rows(report_df) == collect_sorted_rows(standalone_df)


def test_sorted_lookup_join_detects_hot_key_from_counts(spark, configured, monkeypatch):
    monkeypatch.setattr(counting, "CROWDED_ROWS", 50)
    df = make_df(spark, "id int", [(1,)] * 200 + [(2,), (None,)])
    lookup_df = make_df(spark, "id int", [(1,), (2,), (2,)])
    counts_df = make_df(
        spark, "id int, count bigint", [(1, 40), (1, 160), (2, 1), (None, 1)]
    )
    with configured(LARGE_DATA_CONF):
        joined_df = counting.sorted_lookup_join(df, lookup_df, "id", counts_df)
        assert "Union" in physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "id")
        )
