"""Tests for deletes, upserts, incremental refreshes and key rotation."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnotnull, when

from estate_analytics.functions.crypto import Cipher
from estate_analytics.model import PERSON, to_ddl
from estate_analytics.plans import facts
from estate_analytics.plans.facilities import parking
from estate_analytics.plans.loading.bulk import copy_tables, load_tables
from estate_analytics.plans.maintenance import deletes, jobs, prices, residents
from estate_analytics.plans.maintenance.summaries import MonthlySummary
from estate_analytics.sources.database import Database
from estate_analytics.sources.raw import read_table, read_tables
from estate_analytics.sources.stored import SnapshotTable
from tests.comparison import assert_meets_specification, collect_sorted_rows
from tests.tables import (
    NOON,
    OTHER_KEY,
    TEST_KEY,
    TODAY,
    make_df,
    make_small_portfolio,
    stored_bytes,
)


def make_portfolio_dfs(spark, *names: str) -> dict:
    return {name: make_df(spark, name, make_small_portfolio()[name]) for name in names}


def test_delete_is_rejected_atomically_when_child_rows_exist(spark, folder):
    database = Database(folder, ["service", "monthly_bill"]).create()
    copy_tables(database, make_portfolio_dfs(spark, "service", "monthly_bill"))
    assert (
        deletes.delete_from(database, "monthly_bill", col("service_id") == "S02") == 1
    )
    with pytest.raises(deletes.DeleteRestrictedError) as exc_info:
        deletes.delete_from(database, "service", col("service_id").isin("S01", "S02"))
    assert exc_info.value.blocking_rows == 5
    assert deletes.delete_from(database, "service", col("service_id") == "S02") == 1
    assert [
        deletes.delete_from(database, name) for name in ("monthly_bill", "service")
    ] == [13, 9]
    assert collect_sorted_rows(database.read("service").select("cost")) == []


def test_price_upsert_is_idempotent(spark, folder):
    service, bill, apartment = make_portfolio_dfs(
        spark, "service", "monthly_bill", "apartment"
    ).values()
    table = prices.get_price_table(folder)
    schema = "service_id string, cost decimal(19,4)"
    prices.initialize_prices(table, service.filter("service_id != 'S03'"))
    updates_df = make_df(
        spark, schema, [("s01 ", Decimal("52.5")), ("S03", Decimal(10))]
    )
    assert collect_sorted_rows(prices.reprice(table, updates_df, bill, apartment))[
        :2
    ] == [("A101", 125, 137.5, 2), ("A102", 0, 0, 0)]
    after_first_merge = collect_sorted_rows(table.read())
    prices.merge_prices(table, updates_df)
    assert collect_sorted_rows(table.read()) == after_first_merge
    assert after_first_merge[0] == ("s01", "S01", 52.5)
    with pytest.raises(ValueError, match="exactly once"):
        prices.merge_prices(
            table, make_df(spark, schema, [("S01", Decimal(1)), ("s01", Decimal(2))])
        )


def test_summary_merge_rewrites_only_affected_partitions(spark, folder):
    service, bill = make_portfolio_dfs(spark, "service", "monthly_bill").values()
    summary = MonthlySummary(folder)
    summary.merge(facts.normalize_bill_keys(bill), "history")
    files_before = set(summary.table.read().inputFiles())
    late_bills = [
        (20, date(2023, 2, 9), None, "s01", 9, NOON),
        (21, date(2023, 2, 9), None, "S10", 9, NOON),
    ]
    for _ in range(2):
        summary.merge(
            facts.normalize_bill_keys(make_df(spark, "monthly_bill", late_bills)),
            "late",
        )
    assert all(
        "bill_month=2023-02-01" in path
        for path in files_before ^ set(summary.table.read().inputFiles())
    )
    assert collect_sorted_rows(
        summary.report(service).filter("month(bill_month) = 2").drop("bill_month")
    ) == [
        ("S01", 3, 150, "updated"),
        ("S02", 1, 75, "kept"),
        ("S10", 1, 400, "inserted"),
    ]


def test_resident_upsert_is_independent_of_batching_order_and_replays(
    spark, awkward_dir, folder, cipher, tmp_path
):
    person, apartment = read_tables(spark, awkward_dir, "person", "apartment")
    registry = residents.ResidentRegistry(folder, cipher)
    for min_id, max_id in ((71, 90), (1, 9), (10, 70), (1, 9)):
        registry.merge(
            person.filter(col("person_id").between(min_id, max_id)), apartment
        )
    records_df = registry.records.read().drop("ssn_cipher", "ssn_fingerprint")
    assert assert_meets_specification(jobs.upsert_residents, records_df, awkward_dir)
    assert registry.registrations.read_both().count() == person.count()
    assert b"900-00-" not in stored_bytes(tmp_path)


def test_parking_merge_ignores_stale_and_replayed_records(spark, folder):
    table = parking.get_assignment_table(folder)
    newer = ("P1", "1", "A2", NOON)
    older = ("p1 ", "0", "A9", NOON.replace(year=2021))
    for record in (newer, older, ("P1", "1", "Z", None), newer):
        parking.merge_assignments(table, make_df(spark, "parking", [record]))
    assert collect_sorted_rows(table.read()) == [("p1", "A2", "1", NOON)]


def test_stored_ciphertexts_are_unique_and_round_trip(spark, awkward_dir, tmp_path):
    stored_rows = collect_sorted_rows(
        jobs.encrypt_column(spark, awkward_dir, output_dir=str(tmp_path), key=TEST_KEY)
    )
    source_rows = collect_sorted_rows(
        read_table(spark, awkward_dir, "person").select("person_id", "ssn")
    )
    assert [
        (person_id, decrypted) for person_id, _, decrypted in stored_rows
    ] == source_rows
    assert len({ciphertext for _, ciphertext, _ in stored_rows} - {None}) == sum(
        ssn is not None for _, ssn in source_rows
    )
    output_bytes = stored_bytes(tmp_path)
    assert b"900-00-" not in output_bytes and TEST_KEY not in output_bytes


def test_key_rotation_is_atomic(spark, awkward_dir, folder, cipher, tmp_path):
    person = read_table(spark, awkward_dir, "person")
    new_cipher = Cipher(spark, OTHER_KEY)
    table = SnapshotTable(folder, to_ddl(PERSON.stored_types))
    table.replace(cipher.seal(person, "ssn"))
    with pytest.raises(PySparkException):
        residents.rotate_key(table, "ssn", old=new_cipher, new=new_cipher)
    residents.rotate_key(table, "ssn", old=cipher, new=new_cipher)
    actual_df = residents.verify_key_rotation(table, "ssn", cipher, new_cipher)
    expected_df = person.select(
        "person_id",
        "ssn",
        new_cipher.fingerprint(col("ssn")),
        when(isnotnull("ssn"), False),
    )
    assert collect_sorted_rows(
        actual_df.select(
            "person_id", "ssn_restored", "ssn_fingerprint", "old_key_works"
        )
    ) == collect_sorted_rows(expected_df)
    assert b"900-00-" not in stored_bytes(tmp_path)


def test_database_key_rotation_reencrypts_tables_and_quarantine(spark, folder, cipher):
    source_dfs = make_portfolio_dfs(spark, "building", "apartment", "person")
    new_cipher = Cipher(spark, OTHER_KEY)
    source_dfs["apartment"] = source_dfs["apartment"].filter("apartment_no != 'A104'")
    database = Database(folder, source_dfs).create()
    load_tables(database, source_dfs, TODAY, cipher)
    residents.rotate_database_key(database, cipher, new_cipher)
    ssns = collect_sorted_rows(source_dfs["person"].select("ssn"))
    assert (
        collect_sorted_rows(
            new_cipher.unseal(database.read("person"), "ssn").select("ssn")
        )
        == ssns[:3]
    )
    assert (
        collect_sorted_rows(
            new_cipher.unseal(database.quarantine("person").read(), "ssn").select("ssn")
        )
        == ssns[3:]
    )
