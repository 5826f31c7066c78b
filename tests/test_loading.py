"""Tests for the data that loads persist, including rejected, repeated and interrupted loads."""

from datetime import date

import pytest
from pyspark import TaskContext

from estate_analytics.functions.crypto import Cipher
from estate_analytics.model import RAW_TABLES
from estate_analytics.plans.loading import bills, bulk, jobs, residents
from estate_analytics.plans.loading.identity import append_with_sequential_ids
from estate_analytics.plans.loading.text_import import import_csv
from estate_analytics.plans.quality.audit import audit_database
from estate_analytics.plans.quality.checks import find_noncanonical_keys
from estate_analytics.sources.csv_files import write_csv
from estate_analytics.sources.database import Database
from estate_analytics.sources.raw import SchemaMismatchError, read_dataset, read_table
from estate_analytics.sources.stored import IngestionTable
from tests.comparison import collect_sorted_rows
from tests.tables import (
    NOON,
    OTHER_KEY,
    TEST_KEY,
    TODAY,
    make_df,
    make_small_portfolio,
    stored_bytes,
    write_rows,
    write_tables,
)

NEW_BILLS_SCHEMA = "bill_date date, apartment_no string, service_id string, batch_id bigint, received_at timestamp_ntz"
NEW_PERSONS_SCHEMA = "ssn string, person_name string, phone string, apartment_no string"
VALID_BILL = (date(2023, 12, 1), "a101 ", "s01", 2, NOON)


@pytest.fixture
def database(spark, folder) -> Database:
    parents = ("apartment", "contractor", "service")
    seeded_db = Database(
        folder, (*parents, "monthly_bill", "person", "parking")
    ).create()
    bulk.copy_tables(
        seeded_db,
        {name: make_df(spark, name, make_small_portfolio()[name]) for name in parents},
    )
    return seeded_db


def insert_bills(database: Database, rows: list[tuple], as_of: date = TODAY) -> int:
    bills_df = make_df(database.spark, NEW_BILLS_SCHEMA, rows)
    return bulk.insert_rows(
        database, "monthly_bill", bills_df, as_of=as_of, order_by=["bill_date"]
    )


def test_invalid_row_aborts_insert_without_consuming_ids(database):
    assert insert_bills(database, [VALID_BILL, VALID_BILL]) == 2
    with pytest.raises(bulk.RuleViolation) as exc_info:
        insert_bills(
            database,
            [VALID_BILL, (TODAY, "Z9", "S01", 3, NOON), (None, "A101", "S01", 3, NOON)],
        )
    assert exc_info.value.counts == {"unknown_apartment": 1, "missing_value": 1}
    assert exc_info.value.bad_rows.count() == 2
    insert_bills(database, [VALID_BILL])
    stored_df = database.read("monthly_bill").select(
        "receipt_no", "apartment_no", "service_id"
    )
    assert collect_sorted_rows(stored_df) == [(n, "A101", "S01") for n in (1, 2, 3)]


def test_bill_is_rejected_from_contract_end_date(database):
    assert insert_bills(database, [VALID_BILL], as_of=date(2024, 12, 31)) == 1
    with pytest.raises(bulk.RuleViolation, match="inactive_contract"):
        insert_bills(database, [VALID_BILL], as_of=date(2025, 1, 1))


def test_string_values_are_cast_or_rejected(spark, database):
    def insert_bill(bill_date: str) -> int:
        schema = "bill_date string, apartment_no string, service_id string, batch_id int, received_at string"
        df = make_df(
            spark, schema, [(bill_date, "A101", "S01", 7, "2023-06-01 12:00:00")]
        )
        return bulk.insert_rows(
            database, "monthly_bill", df, as_of=TODAY, order_by=["bill_date"]
        )

    with pytest.raises(bulk.RuleViolation, match="bad_format"):
        insert_bill("2023-02-30")
    insert_bill("2023-02-28")
    assert collect_sorted_rows(database.read("monthly_bill")) == [
        (1, date(2023, 2, 28), "A101", "S01", 7, NOON)
    ]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(0, 3000, 1, 3).selectExpr(
        "id", "if(id >= 2500, 'bad', NULL) AS reason"
    )
    table = IngestionTable(folder, "id bigint, no bigint")
    append_with_sequential_ids(
        table, df.mapInArrow(fail_first_attempt, df.schema), "no", ["id"]
    )
    assert collect_sorted_rows(table.read()) == [(n, n + 1) for n in range(2500)]
    assert collect_sorted_rows(table.read_quarantine()) == [
        (n, None, "bad") for n in range(2500, 3000)
    ]


def test_duplicate_key_check_ignores_case_and_trailing_spaces(spark, database):
    bulk.insert_rows(
        database,
        "parking",
        make_df(spark, "parking", [("P1", "true", "A101", None)]),
        as_of=TODAY,
    )
    with pytest.raises(bulk.RuleViolation, match="duplicate_key"):
        bulk.insert_rows(
            database,
            "parking",
            make_df(spark, "parking", [("p1 ", "0", "A102", None)]),
            as_of=TODAY,
        )
    assert collect_sorted_rows(database.read("parking")) == [("P1", True, "A101", None)]


def test_ssn_uniqueness_is_enforced_across_inserts(spark, database, cipher):
    # Synthetic resident record.
    resident_df = make_df(
        spark, NEW_PERSONS_SCHEMA, [("900-00-0042", "Resident", "200-555-0142", "A101")]
    )
    bulk.insert_rows(
        database,
        "person",
        resident_df,
        as_of=TODAY,
        cipher=cipher,
        order_by=["person_name"],
    )
    with pytest.raises(bulk.RuleViolation, match="duplicate_ssn") as exc_info:
        bulk.insert_rows(
            database,
            "person",
            resident_df,
            as_of=TODAY,
            cipher=cipher,
            order_by=["person_name"],
        )
    assert "ssn" not in exc_info.value.bad_rows.columns
    with pytest.raises(ValueError, match="another key"):
        bulk.insert_rows(
            database,
            "person",
            resident_df,
            as_of=TODAY,
            cipher=Cipher(spark, OTHER_KEY),
            order_by=["phone"],
        )


@pytest.mark.parametrize(
    ("table", "columns", "options", "complaint"),
    [
        ("monthly_bill", NEW_BILLS_SCHEMA, {}, "order_by"),
        ("parking", "colour string", {}, "no column colour"),
        ("person", NEW_PERSONS_SCHEMA, {"order_by": ["phone"]}, "cipher"),
    ],
)
def test_invalid_insert_arguments_raise_descriptive_errors(
    spark, database, table, columns, options, complaint
):
    with pytest.raises(ValueError, match=complaint):
        bulk.insert_rows(
            database, table, make_df(spark, columns, []), as_of=TODAY, **options
        )


def test_loaded_database_passes_audit_and_has_no_plaintext_secrets(
    spark, awkward_dir, folder, tmp_path
):
    jobs.load_dataset(spark, awkward_dir, output_dir=folder.path, key=TEST_KEY)
    database = Database.at(folder)
    assert collect_sorted_rows(
        audit_database(database, TODAY).groupBy("can_add").count()
    ) == [(True, 68)]
    assert (
        collect_sorted_rows(
            find_noncanonical_keys({name: database.read(name) for name in RAW_TABLES})
        )
        == []
    )
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(
            database.quarantine("person").read().select("reason")
        )
    }
    assert reasons == {
        "missing_value",
        "too_long",
        "bad_phone",
        "unknown_apartment",
        "duplicate_ssn",
    }
    contents = stored_bytes(tmp_path)
    assert (
        b"212-555-" in contents
        and b"900-00-" not in contents
        and TEST_KEY not in contents
    )


def test_rerun_replaces_reports(spark, tmp_path):
    tables = make_small_portfolio()
    output_dir = str(tmp_path / "output")
    first_df = jobs.load_and_report(
        spark,
        write_tables(tmp_path / "first", tables),
        output_dir=output_dir,
        key=TEST_KEY,
    )
    subset_dir = write_tables(
        tmp_path / "second", tables | {"monthly_bill": tables["monthly_bill"][:2]}
    )
    second_df = jobs.load_and_report(
        spark, subset_dir, output_dir=output_dir, key=TEST_KEY
    )
    assert collect_sorted_rows(second_df) == [("S01", "Brushworks", 100, 2, 1)]
    assert first_df.count() == 10
    assert len(list((tmp_path / "output" / "reports").iterdir())) == 5


def test_schema_mismatch_fails_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "input", make_small_portfolio())
    write_rows(tmp_path / "input" / "event_attendee.parquet", "staff", [])
    with pytest.raises(SchemaMismatchError):
        jobs.load_and_report(
            spark, data_dir, output_dir=str(tmp_path / "output"), key=TEST_KEY
        )
    assert not (tmp_path / "output").exists()


def test_registration_continues_ids_and_rejects_duplicates_across_batches(
    spark, folder, cipher, tmp_path
):
    apartment_df = make_df(spark, "apartment", [("A1", 1, 1)])
    table = residents.get_resident_table(folder)
    # Synthetic registration records.
    first_batch = [
        (1, "900-00-0001", "One", "bad", "A1"),
        (2, "900-00-0001 ", "One", "200-555-0101", "a1"),
    ]
    second_batch = [
        (3, "900-00-0001", "One", "200-555-0101", "A1"),
        (4, "900-00-0002", "Two", "200-555-0102", "A1"),
    ]
    for rows in (first_batch, second_batch):
        residents.register_residents(
            table, make_df(spark, "person", rows), apartment_df, cipher
        )
    assert collect_sorted_rows(residents.get_registration_statuses(table, cipher)) == [
        (1, "bad_phone", None, None, None),
        (2, "stored", 1, "A1", "0001"),
        (3, "duplicate_ssn", None, None, None),
        (4, "stored", 2, "A1", "0002"),
    ]
    assert b"900-00-" not in stored_bytes(tmp_path)


def test_backfill_recovers_written_but_uncommitted_batch(
    spark, awkward_dir, folder, monkeypatch
):
    bills_df = read_table(spark, awkward_dir, "monthly_bill")
    parents = read_dataset(spark, awkward_dir, bills.BILL_PARENTS)
    baseline = bills.get_bill_table(folder / "undisturbed")
    interrupted = bills.get_bill_table(folder / "stopped")
    batch_labels = bills.backfill(baseline, bills_df, parents)
    original_finish = interrupted.finish

    def fail_on_second_batch(subfolder: str, label: str) -> None:
        if label == batch_labels[1]:
            raise InterruptedError
        original_finish(subfolder, label)

    monkeypatch.setattr(interrupted, "finish", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        bills.backfill(interrupted, bills_df, parents)
    restarted = bills.get_bill_table(folder / "stopped")
    assert bills.backfill(restarted, bills_df, parents) == batch_labels[1:]
    assert bills.backfill(restarted, bills_df, parents) == []
    assert collect_sorted_rows(restarted.read_both()) == collect_sorted_rows(
        baseline.read_both()
    )
    assert collect_sorted_rows(
        restarted.read_both().select("receipt_no")
    ) == collect_sorted_rows(bills_df.select("receipt_no"))
    totals_df = (
        bills.summarize_ingestion_by_month(restarted, parents["service"])
        .groupBy()
        .sum("stored_bills", "rejected_bills")
    )
    assert collect_sorted_rows(totals_df) == [
        (restarted.read().count(), restarted.read_quarantine().count())
    ]
    with pytest.raises(ValueError, match="has changed"):
        bills.backfill(restarted, bills_df, parents, instalments=4)


@pytest.mark.parametrize("name", ["service", "monthly_bill", "community_event"])
def test_csv_round_trip_preserves_values(spark, awkward_dir, folder, name):
    original_df = read_table(spark, awkward_dir, name)
    write_csv(original_df, (folder / "csv").path)
    imported_table = import_csv((folder / "csv").path, name, folder / "table")
    assert collect_sorted_rows(
        imported_table.read().select(original_df.columns)
    ) == collect_sorted_rows(original_df)


def test_csv_round_trip_preserves_special_characters(spark, folder):
    quoting_cases = ['"', '""', '"a"', 'a""b', "\\", '\\"', ",", "#x"]
    texts = [
        *quoting_cases,
        "\r",
        "\n",
        "a\r\n\nb",
        " ",
        "\t",
        "null",
        "﻿x",
        "\0",
        "",
        None,
    ]
    original_df = make_df(
        spark,
        "service",
        [(first, second, None, first) for first in texts for second in texts],
    )
    write_csv(original_df, (folder / "csv").path)
    imported_table = import_csv((folder / "csv").path, "service", folder / "table")
    assert collect_sorted_rows(
        imported_table.read().drop("line")
    ) == collect_sorted_rows(original_df)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_malformed_csv_rows_are_quarantined(folder, tmp_path, line_breaks):
    # All lines but the first are deliberately malformed.
    lines = [
        "A,,1.5,F",
        "B,x,n/a,F",
        "C,x,1.23456,F",
        'D,x,"1,5",F',
        "E,x",
        "G,x,1,F,y",
    ]
    (tmp_path / "service.csv").write_bytes(
        "\r\n".join(["service_id,service_name,cost,contractor_id", *lines]).encode()
    )
    table = import_csv(
        str(tmp_path / "service.csv"),
        "service",
        folder / "table",
        line_breaks=line_breaks,
    )
    assert collect_sorted_rows(table.read()) == [("A", None, 1.5, "F", None)]
    quarantined = {row.service_id: row for row in table.read_quarantine().collect()}
    reasons = {key: row.reason for key, row in quarantined.items()}
    assert reasons == dict.fromkeys("BCD", "bad_cost") | dict.fromkeys(
        "EG", "damaged_line"
    )
    assert "n/a" in quarantined["B"].line
