"""Entry points for table maintenance. Jobs work on their own copies and never modify the source files."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from estate_analytics.functions.crypto import Cipher
from estate_analytics.functions.periods import is_before, shift_months
from estate_analytics.model import PERSON, to_ddl
from estate_analytics.operators.instalments import split_by_range
from estate_analytics.operators.joins import union_all
from estate_analytics.plans import facts
from estate_analytics.plans.facilities import parking
from estate_analytics.plans.loading.bulk import copy_tables
from estate_analytics.plans.maintenance import constraints, deletes, erasure, history
from estate_analytics.plans.maintenance.residents import ResidentRegistry
from estate_analytics.plans.maintenance.summaries import MonthlySummary
from estate_analytics.settings import get_business_date
from estate_analytics.sources.database import Database
from estate_analytics.sources.raw import read_dataset, read_table, read_tables
from estate_analytics.sources.stored import SnapshotTable
from estate_analytics.sources.workspace import resolve_output_folder


def encrypt_column(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Write the person table with the SSN encrypted, then read it back and decrypt it."""
    cipher = Cipher(spark, key)
    table = SnapshotTable(
        resolve_output_folder(spark, "encrypted-persons", output_dir),
        to_ddl(PERSON.stored_types),
    )
    table.replace(cipher.seal(read_table(spark, data_dir, "person"), "ssn"))
    return table.read().select(
        "person_id",
        "ssn_cipher",
        cipher.decrypt(col("ssn_cipher")).alias("ssn_restored"),
    )


def delete_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: tuple[str, ...] = (
        "service",
        "contractor",
        "monthly_bill",
        "service",
        "contractor",
    ),
) -> DataFrame:
    """Try to empty the billing tables in the given order, and report which deletes were blocked by child rows."""
    source_tables = read_dataset(
        spark, data_dir, ("contractor", "service", "monthly_bill")
    )
    database = Database(
        resolve_output_folder(spark, "deletes", output_dir), source_tables
    ).create()
    copy_tables(database, source_tables)
    attempts = [
        {"step": step, **_try_delete_all(database, table_name)}
        for step, table_name in enumerate(tables, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(attempts)).withColumn(
        "step", col("step").cast("int")
    )


def _try_delete_all(database: Database, table_name: str) -> dict:
    try:
        deleted_count, blocking_count = deletes.delete_from(database, table_name), 0
    except deletes.DeleteRestrictedError as error:
        deleted_count, blocking_count = 0, error.blocking_rows
    return {
        "table_name": table_name,
        "blocking_rows": blocking_count,
        "refused": blocking_count > 0,
        "rows_deleted": deleted_count,
        "rows_left": database.read(table_name).count(),
    }


def purge_unused_services(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Delete never-billed services, then contractors without services, and flag the deleted rows."""
    source_tables = read_dataset(spark, data_dir, ("service", "contractor"))
    database = Database(
        resolve_output_folder(spark, "purge", output_dir), source_tables
    ).create()
    copy_tables(database, source_tables)
    deletes.delete_unreferenced(
        database, "service", outside=read_dataset(spark, data_dir, ["monthly_bill"])
    )
    deletes.delete_unreferenced(database, "contractor")

    def flag_deleted_rows(table_name: str) -> DataFrame:
        key_column = database.tables[table_name].key[0].name
        flagged_df = (
            source_tables[table_name]
            .select(key_column)
            .join(
                database.read(table_name).selectExpr(key_column, "true AS kept"),
                key_column,
                "left",
            )
        )
        return flagged_df.selectExpr(
            f"'{table_name}' AS table_name",
            f"{key_column} AS row_key",
            "kept IS NULL AS deleted",
        )

    return union_all(map(flag_deleted_rows, source_tables))


def refresh_late_months(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the bills received before last month, then merge newer bills as one incremental batch.

    Subsequent runs on the same ``output_dir`` merge only the bills received since the previous run.
    """
    cutoff = shift_months(get_business_date(spark), -1)
    bill, service = read_tables(spark, data_dir, "monthly_bill", "service")
    bills = facts.normalize_bill_keys(bill)
    is_historical = is_before("received_at", cutoff)
    summary = MonthlySummary(
        resolve_output_folder(spark, "monthly-summary", output_dir)
    )
    if not summary.table.writes():
        summary.catch_up(bills.filter(is_historical))
    summary.catch_up(bills)
    return summary.report(service)


def upsert_residents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: bytes | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Upsert registrations in batches, keeping one current encrypted record per resident."""
    person, apartment = read_tables(spark, data_dir, "person", "apartment")
    registry = ResidentRegistry(
        resolve_output_folder(spark, "resident-register", output_dir),
        Cipher(spark, key),
    )
    for batch_filter in split_by_range(person, "person_id", instalments).values():
        registry.merge(person.filter(batch_filter), apartment)
    return registry.records.read().drop("ssn_cipher", "ssn_fingerprint")


def upsert_parking(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Upsert parking assignments into one record per space: recent ones first, then those before ``cutoff``."""
    assignments = read_table(spark, data_dir, "parking")
    is_backfill = is_before("assigned_at", cutoff)
    assignment_table = parking.get_assignment_table(
        resolve_output_folder(spark, "parking", output_dir)
    )
    for batch_filter in (~is_backfill, is_backfill):
        parking.merge_assignments(assignment_table, assignments.filter(batch_filter))
    return assignment_table.read()


def add_stored_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Enable the phone and contract constraints on tables loaded without them, and report on each step."""
    source_tables = read_dataset(
        spark, data_dir, ("person", "monthly_bill", "service", "contractor")
    )
    database = Database(
        resolve_output_folder(spark, "rules", output_dir), source_tables
    ).create(rules=())
    cipher = Cipher(spark, key)
    business_date = get_business_date(spark)
    copy_tables(database, source_tables, cipher)
    rollouts = (
        constraints.roll_out_constraint(
            database, rule, source_tables, business_date, cipher
        )
        for rule in constraints.TABLE_BY_CONSTRAINT
    )
    report = spark.createDataFrame(
        pa.Table.from_pylist([step for rollout in rollouts for step in rollout])
    )
    return report.withColumn("step", col("step").cast("int"))


def erase_former_residents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Erase residents of vacant apartments and their dependent rows, then count each person's remaining references."""
    source_tables = read_dataset(
        spark, data_dir, ("apartment", "person", *erasure.REFERENCES)
    )
    database = Database(
        resolve_output_folder(spark, "erasure", output_dir), source_tables
    ).create()
    copy_tables(database, source_tables, Cipher(spark, key))
    erasure.erase_residents(database, erasure.find_former_residents(database))
    return erasure.verify_erasure(database, source_tables["person"].select("person_id"))


def compact_bill_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    apartment_no: str = "h1-01a",
    deliveries: int = 4,
) -> DataFrame:
    """Append bills in batches, compact by apartment before the last batch, and look up one apartment."""
    parent_tables = read_dataset(spark, data_dir, ("apartment", "service"))
    bill = read_table(spark, data_dir, "monthly_bill")
    database = Database(
        resolve_output_folder(spark, "bill-history", output_dir),
        (*parent_tables, "monthly_bill"),
    ).create()
    copy_tables(database, parent_tables)
    *earlier_batches, last_batch = history.split_by_arrival_time(bill, deliveries)
    for batch in earlier_batches:
        history.append_unchecked(database, batch)
    history.compact_bills(database)
    history.append_unchecked(database, last_batch)
    return history.flag_lookup_matches(database, apartment_no)
