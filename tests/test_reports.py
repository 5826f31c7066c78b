"""Tests for the standard reports and their SQL views and functions, using hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from estate_analytics.plans.loading.bulk import copy_tables
from estate_analytics.plans.reports import jobs, routines, views
from estate_analytics.plans.reports.computed import read_with_computed
from estate_analytics.settings import AS_OF_SETTING
from estate_analytics.sources.database import Database
from estate_analytics.sources.raw import read_dataset
from tests.comparison import assert_meets_specification, collect_sorted_rows
from tests.tables import NOON, TODAY, make_df, make_small_portfolio, write_tables


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path / "input", make_small_portfolio())


@pytest.fixture
def database(spark, folder, cipher, data_dir) -> Database:
    db = Database(folder / "database", views.VIEW_TABLES).create()
    copy_tables(db, read_dataset(spark, data_dir, views.VIEW_TABLES), cipher)
    return db


def test_highest_spending_ranks_services_by_total(spark, data_dir):
    totals, ranks = zip(
        *(
            (row[3], row[5])
            for row in collect_sorted_rows(jobs.highest_spending(spark, data_dir))
        )
    )
    assert totals == (250, 75, 100, 150, 200, 25, 300, 350, 45, 400)
    assert ranks == (4, 8, 7, 6, 5, 10, 3, 2, 9, 1)


def test_equally_frequent_services_share_a_rank(spark, data_dir):
    assert [
        row[3:] for row in collect_sorted_rows(jobs.service_frequency(spark, data_dir))
    ] == [(5, 1)] + [(1, 2)] * 9


def test_unbilled_apartments_total_zero(spark, data_dir):
    totals = [
        row[-1]
        for row in collect_sorted_rows(jobs.apartment_service_total(spark, data_dir))
    ]
    assert totals == [225, 0, 0, 250, 300, 25, 300, 350, 45, 400]


def test_total_so_far_is_not_a_running_total(spark, data_dir):
    details = jobs.monthly_bill_details(spark, data_dir).collect()
    assert len(details) == 14
    assert [row.total_so_far for row in details if row.apartment_no == "A101"] == [
        225
    ] * 3


def test_attendance_includes_organizer_and_omits_unattended_events(spark, data_dir):
    attendance_df = jobs.event_attendance(spark, data_dir).select(
        "person_id", "apartment_no", "event_date", "organizer"
    )
    assert collect_sorted_rows(attendance_df) == [
        (1, "A101", date(2023, 5, 1), "Resident 3"),
        (1, "A101", date(2023, 5, 2), "Resident 4"),
        (2, "A102", date(2023, 5, 1), "Resident 3"),
        (4, "A104", date(2023, 5, 2), "Resident 4"),
    ]


def test_bill_for_unknown_apartment_counts_only_towards_frequency(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        make_small_portfolio() | {"monthly_bill": [(1, None, "Z9", "s02 ", 1, NOON)]},
    )
    assert collect_sorted_rows(jobs.service_frequency(spark, data_dir)) == [
        ("S02", "Work 2", "Brushworks", 1, 1)
    ]
    assert collect_sorted_rows(jobs.highest_spending(spark, data_dir)) == []


def test_price_change_applies_to_historical_bills(spark, database):
    database.replace(
        "service",
        make_df(spark, "service", [("S01", "Work 1", Decimal(60), "Brushworks")]),
    )
    amounts_df = (
        read_with_computed(database, "monthly_bill")
        .filter("apartment_no = 'A101'")
        .select("total_amount")
    )
    assert collect_sorted_rows(amounts_df) == [(None,), (None,), (60,)]
    assert (
        read_with_computed(database, "apartment")
        .filter("apartment_no = 'A104'")
        .first()
        .service_total
        == 120
    )


def test_views_created_on_empty_tables_reflect_later_writes(
    spark, folder, cipher, awkward_dir
):
    database = Database(folder, views.VIEW_TABLES).create()
    views.create_report_views(database)
    assert all(database.read(name).isEmpty() for name in views.REPORT_VIEWS)
    copy_tables(database, read_dataset(spark, awkward_dir, views.VIEW_TABLES), cipher)
    for name in views.REPORT_VIEWS | views.COMPUTED_VIEWS:
        assert assert_meets_specification(
            getattr(jobs, name), database.read(name), awkward_dir
        )
    database.clear("monthly_bill")
    assert database.read("highest_spending").isEmpty()


def test_stored_functions_are_callable_from_sql(spark, database):
    routines.create_functions(database, TODAY)
    expected = {
        "service_is_active('s01 ')": 1,
        "service_is_active('unknown')": 0,
        "service_cost('S10')": 400,
        "service_cost(NULL)": None,
        "apartment_cost('a101')": 225,
        "apartment_cost('unknown')": 0,
        "phone_is_valid('212-555-0100')": 1,
        "phone_is_valid(NULL)": 0,
    }
    actual = spark.sql(f"SELECT {', '.join(map(database.qualified, expected))}").first()
    assert list(actual) == list(expected.values())


@pytest.mark.parametrize(("today", "active"), [("2024-12-31", 1), ("2025-01-01", 0)])
def test_contract_end_date_is_exclusive(spark, data_dir, configured, today, active):
    with configured({AS_OF_SETTING: today}):
        flags_df = (
            jobs.sql_functions(spark, data_dir)
            .filter("function_name = 'service_is_active'")
            .select("result")
        )
        assert set(collect_sorted_rows(flags_df)) == {(active,)}
