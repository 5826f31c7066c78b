"""Tests for job reruns against the same output folder and for writes to an already loaded database."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from estate_analytics.cli import main
from estate_analytics.plans.loading import bills, bulk
from estate_analytics.plans.loading import jobs as loading
from estate_analytics.plans.maintenance import erasure
from estate_analytics.plans.maintenance import jobs as maintenance
from estate_analytics.plans.reports import views
from estate_analytics.plans.reports.computed import read_apartment_bills
from estate_analytics.settings import AS_OF_SETTING
from estate_analytics.sources.database import Database
from tests.comparison import (
    assert_meets_specification,
    physical_plan,
    run_query,
    collect_sorted_rows,
)
from tests.tables import (
    NOON,
    TEST_KEY,
    TODAY,
    make_df,
    make_small_portfolio,
    stored_bytes,
    write_tables,
)

BILL_SCHEMA = "bill_date date, apartment_no string, service_id string"


def make_portfolio_dfs(spark, *table_names: str) -> dict:
    return {
        name: make_df(spark, name, make_small_portfolio()[name]) for name in table_names
    }


@pytest.fixture
def database(spark, folder, cipher) -> Database:
    source_dfs = make_portfolio_dfs(
        spark, "building", "guest_visit", *views.VIEW_TABLES
    )
    db = Database(folder / "database", source_dfs).create()
    bulk.copy_tables(db, source_dfs, cipher)
    return db


def test_incremental_summary_matches_full_rebuild_across_month_boundary(
    spark, tmp_path, configured
):
    tables = make_small_portfolio()
    arrival_times = [
        datetime(2023, 12, 5),
        datetime(2023, 12, 5),
        datetime(2024, 1, 20),
    ]
    for run, (today, arrival_time) in enumerate(
        zip(["2024-01-01", "2024-01-09", "2024-02-02"], arrival_times)
    ):
        tables["monthly_bill"] += [
            (100 + run, date(2023, 2, 1), "A101", "S01", 2, arrival_time)
        ]
        data_dir = write_tables(tmp_path / str(run), tables)
        with configured({AS_OF_SETTING: today}):
            summary_df = maintenance.refresh_late_months(
                spark, data_dir, output_dir=str(tmp_path / "output")
            )
        expected = run_query(
            data_dir,
            "SELECT service_id, bill_month, count(*), sum(price) FROM charges GROUP BY ALL",
        )
        assert collect_sorted_rows(summary_df.drop("merge_action")) == sorted(expected)


def test_resident_upsert_meets_specification_across_incremental_runs(spark, tmp_path):
    tables = make_small_portfolio()
    for run in range(3):
        tables["person"] += [
            (40 - 9 * run, "900-00-0001", f"Resident 1.{run}", "200-555-0101", "A105")
        ]
        data_dir = write_tables(tmp_path / str(run), tables)
        result_df = maintenance.upsert_residents(
            spark, data_dir, output_dir=str(tmp_path / "output"), key=TEST_KEY
        )
        assert (
            assert_meets_specification(
                maintenance.upsert_residents, result_df, data_dir
            )
            == 5
        )


def test_batches_are_stored_once_across_retries_and_corrections(
    spark, tmp_path, folder
):
    tables = make_small_portfolio()
    invalid_batch = [
        (20, TODAY, "A101", "S01", 2, NOON),
        (21, TODAY, "nowhere", "S01", 2, NOON),
    ]
    corrected_rows = [
        invalid_batch[0],
        (21, TODAY, "A102", "S01", 2, NOON),
        (1, TODAY, "A102", "S01", 3, NOON),
    ]
    for run, input_rows in enumerate(
        [tables["monthly_bill"] + invalid_batch] * 2 + [corrected_rows]
    ):
        data_dir = write_tables(
            tmp_path / str(run), tables | {"monthly_bill": input_rows}
        )
        outcomes_df = loading.insert_bill_batches(
            spark, data_dir, output_dir=(folder / "output").path
        )
    assert collect_sorted_rows(outcomes_df) == [
        (1, 14, 0, True, 1, 14),
        (2, 2, 0, True, 15, 16),
        (3, 1, 1, False, None, None),
    ]
    assert bills.get_bill_table(folder / "output").read_both().count() == 16 + 3


def test_monthly_billing_is_idempotent(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path / "input", make_small_portfolio())
    options = {"output_dir": (folder / "output").path}
    runs = [
        collect_sorted_rows(
            loading.run_monthly_billing(
                spark, data_dir, day=date(2023, 3, 1), **options
            )
        )
        for _ in range(2)
    ]
    assert [[row[2:4] for row in run] for run in runs] == [
        [("billed", 15), ("billed", 16)],
        [("already_billed", None)] * 2,
    ]
    assert Database.at(folder / "output").read("monthly_bill").count() == 16


def test_views_reflect_cli_writes(spark, database, tmp_path, capsys):
    def run_cli(*command: str, schema: str, rows: list[tuple]) -> None:
        path = str(tmp_path / f"input-{len(list(tmp_path.iterdir()))}")
        make_df(spark, schema, rows).write.parquet(path)
        main([*command, path, "--database", database.folder.path])

    views.create_report_views(database)
    valid_bill = (TODAY, "a101", "s09")
    with pytest.raises(SystemExit, match="unknown_service"):
        run_cli(
            "insert",
            "monthly_bill",
            "--rows",
            schema=BILL_SCHEMA,
            rows=[valid_bill, (TODAY, "A101", "?")],
        )
    run_cli(
        "insert",
        "monthly_bill",
        "--rows",
        schema=BILL_SCHEMA,
        rows=[valid_bill, valid_bill],
    )
    run_cli(
        "insert",
        "guest_visit",
        "--rows",
        schema="person_id bigint, visited_at timestamp_ntz",
        rows=[(3, NOON)],
    )
    run_cli(
        "set-prices",
        "--changes",
        schema="service_id string, cost decimal(19,4)",
        rows=[("s09", Decimal(200))],
    )
    top_service_df = database.read("highest_spending").filter("spend_rank = 1")
    assert collect_sorted_rows(
        top_service_df.select("service_id", "times_used", "total_amount")
    ) == [("S09", 3, 600)]
    assert collect_sorted_rows(database.read("monthly_bill"))[-1] == (
        16,
        TODAY,
        "A101",
        "S09",
        2,
        datetime(2024, 1, 1),
    )
    assert collect_sorted_rows(database.read("guest_visit"))[-1] == (
        3,
        3,
        NOON,
        datetime(2024, 1, 1),
    )
    capsys.readouterr()
    main(["obsolete", "--database", database.folder.path])
    assert (
        capsys.readouterr().out.split()
        == database.versions["service"].obsolete_folders()
        != []
    )


def test_audit_command_adds_rule_only_after_violations_are_quarantined(
    spark, folder, capsys
):
    source_dfs = make_portfolio_dfs(spark, "contractor", "service", "monthly_bill")
    database = Database(folder, source_dfs).create(rules=())
    bulk.copy_tables(
        database,
        source_dfs | {"service": source_dfs["service"].filter("service_id != 'S01'")},
    )
    command = ["audit", "--database", folder.path, "--add-rule", "contract"]
    with pytest.raises(SystemExit, match="5 rows"):
        main(command)
    assert "contract" in capsys.readouterr().out and database.rules() == set()
    main([*command, "--quarantine"])
    assert (database.rules(), database.read("monthly_bill").count()) == (
        {"contract"},
        9,
    )


def test_insert_rejects_lossy_numeric_cast(spark, database):
    def insert_apartment(building_id: float) -> int:
        apartment_df = spark.range(1).selectExpr(
            "'B1' AS apartment_no", f"double({building_id}) AS building_id"
        )
        return bulk.insert_rows(database, "apartment", apartment_df, as_of=TODAY)

    with pytest.raises(bulk.RuleViolation, match="bad_format"):
        insert_apartment(1.9)
    assert insert_apartment(1.0) == 1


def test_failed_reload_preserves_existing_data(spark, database, monkeypatch):
    source_dfs = {
        name: df.limit(1)
        for name, df in make_portfolio_dfs(
            spark, "building", "apartment", "person"
        ).items()
    }
    monkeypatch.setattr(
        bulk,
        "_freeze",
        lambda df: pytest.fail("rows with distinct keys were written twice"),
    )
    with pytest.raises(ValueError, match="cipher"):
        bulk.reload(database, source_dfs, TODAY)
    assert [
        Database.at(database.folder).read(name).count()
        for name in ("apartment", "monthly_bill")
    ] == [10, 14]


def test_bill_lookup_pushes_down_canonical_apartment_key(database):
    database.compact("monthly_bill")
    bills_df = read_apartment_bills(database, "a104 ")
    assert collect_sorted_rows(bills_df.select("receipt_no")) == [(2,), (4,), (8,)]
    assert "EqualTo(apartment_no,A104)" in physical_plan(bills_df)


def test_erasure_purges_all_copies_and_is_idempotent(spark, database, tmp_path):
    database.replace(
        "apartment", make_df(spark, "apartment", [("A101", 1, 2), ("A103", 1, 0)])
    )
    assert b"Resident 3" in stored_bytes(tmp_path)
    assert [
        erasure.erase_residents(database, erasure.find_former_residents(database))
        for _ in range(2)
    ] == [1, 0]
    raw_bytes = stored_bytes(tmp_path)
    assert (
        b"Resident 3" not in raw_bytes
        and b"Evening 1" not in raw_bytes
        and b"Resident 2" in raw_bytes
    )
    assert collect_sorted_rows(database.read("event_attendee")) == [
        (1, "E2"),
        (4, "E2"),
    ]
