"""Entry points for data loading.

``output_dir`` defaults to a new folder in the shared workspace. If ``key`` is omitted, SSNs are encrypted
with a random key that is discarded after the run, so pass your own if you need to decrypt the output later.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from estate_analytics.concurrency import run_concurrently
from estate_analytics.functions.crypto import Cipher
from estate_analytics.functions.periods import is_before
from estate_analytics.model import RAW_TABLES
from estate_analytics.operators.integrity import drop_duplicate_rows
from estate_analytics.operators.joins import union_all
from estate_analytics.operators.numbering import next_sequence_value
from estate_analytics.plans.loading import (
    bills,
    bulk,
    publish,
    residents,
    standing_charges,
)
from estate_analytics.plans.loading.identity import append_with_sequential_ids
from estate_analytics.plans.reports.computed import read_with_computed
from estate_analytics.settings import get_business_date
from estate_analytics.sources.database import Database
from estate_analytics.sources.raw import (
    read_dataset,
    read_table,
    read_tables,
    verify_schemas,
)
from estate_analytics.sources.workspace import resolve_output_folder


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Create the database, validate and load all thirteen tables, and return loaded and rejected row counts."""
    verify_schemas(spark, data_dir, RAW_TABLES)
    cipher = Cipher(spark, key)
    raw = read_dataset(spark, data_dir)
    inputs = raw | bulk.split_room_list(raw["recreation_room"])
    database = Database(resolve_output_folder(spark, "database", output_dir))
    bulk.reload(database, inputs, get_business_date(spark), cipher)
    return bulk.summarize_load(database, inputs)


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Validate and load the raw tables, publish all reports, and return the published spending report."""
    output = resolve_output_folder(spark, "reporting", output_dir)
    reports = publish.load_and_publish(
        data_dir, output, as_of or get_business_date(spark), Cipher(spark, key)
    )
    return reports["highest_spending"].drop("service_name")


def table_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "apartment",
) -> DataFrame:
    """Validate and load the billing tables, then return ``table`` with its computed columns."""
    inputs = read_dataset(
        spark,
        data_dir,
        ("building", "apartment", "contractor", "service", "monthly_bill"),
    )
    database = Database(
        resolve_output_folder(spark, "billing-database", output_dir), inputs
    )
    bulk.reload(database, inputs, get_business_date(spark))
    return read_with_computed(database, table)


def insert_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert staff atomically with generated IDs; if the insert is rejected, retry without the invalid rows."""
    database = Database(
        resolve_output_folder(spark, "staff", output_dir), ("building", "staff")
    ).create()
    bulk.copy_tables(database, read_dataset(spark, data_dir, ["building"]))
    staff = read_table(spark, data_dir, "staff").select(
        "building_id", "designation", "staff_name"
    )
    bulk.insert_valid_rows(
        database, "staff", staff, as_of=get_business_date(spark), order_by=staff.columns
    )
    return database.read("staff")


def insert_bills_and_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: bytes | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Load bills and visits received before ``cutoff``, then insert the rest using only their business columns."""
    business_columns = {
        "monthly_bill": ["bill_date", "apartment_no", "service_id"],
        "guest_visit": ["person_id", "visited_at"],
    }
    parents = read_dataset(spark, data_dir, (*bills.BILL_PARENTS, "person"))
    business_date = get_business_date(spark)
    database = Database(
        resolve_output_folder(spark, "inserts", output_dir),
        (*parents, *business_columns),
    ).create()
    bulk.copy_tables(database, parents, Cipher(spark, key))

    def populate_table(name: str) -> DataFrame:
        id_column = database.tables[name].key[0].name
        is_historical = is_before("received_at", cutoff)
        rows = drop_duplicate_rows(read_table(spark, data_dir, name), id_column)
        bulk.load_tables(database, {name: rows.filter(is_historical)}, business_date)
        first_new_id = next_sequence_value(database.read(name), id_column)
        new_rows = rows.filter(~is_historical).select(
            col(id_column).alias("position"), *business_columns[name]
        )
        attempts = bulk.insert_valid_rows(
            database, name, new_rows, as_of=business_date, order_by=["position"]
        )
        return database.read(name).select(
            lit(name).alias("table_name"),
            col(id_column).alias("identity_no"),
            when(col(id_column) < first_new_id, 0).otherwise(attempts).alias("attempt"),
            *business_columns[name],
        )

    return union_all(
        run_concurrently(
            spark, [partial(populate_table, name) for name in business_columns]
        )
    )


def run_monthly_billing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Create this month's bill for every recurring charge with an active contract. The job is idempotent."""
    folder = resolve_output_folder(spark, "billing-run", output_dir)
    table_names = (*bills.BILL_PARENTS, "monthly_bill")
    database = Database(folder, table_names)
    if not all(versions.writes() for versions in database.versions.values()):
        with database.rebuilding() as staging_db:
            bulk.copy_tables(staging_db, read_dataset(spark, data_dir, table_names))
    return standing_charges.bill_month(
        Database.at(folder), day or get_business_date(spark)
    )


def ingest_residents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Register all residents with encrypted SSNs and return the status of each registration."""
    table = residents.get_resident_table(
        resolve_output_folder(spark, "residents", output_dir)
    )
    cipher = Cipher(spark, key)
    residents.register_residents(
        table, *read_tables(spark, data_dir, "person", "apartment"), cipher
    )
    return residents.get_registration_statuses(table, cipher)


def insert_bill_batches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert each batch of bills atomically and return a summary per batch."""
    table = bills.get_bill_table(
        resolve_output_folder(spark, "bill-batches", output_dir), bill_no="bigint"
    )
    parents = read_dataset(spark, data_dir, bills.BILL_PARENTS)
    bills.insert_batches(table, read_table(spark, data_dir, "monthly_bill"), parents)
    return bills.summarize_batches(table)


def assign_identity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Assign sequential IDs to bills by date in two inserts: those received before ``cutoff``, then the rest."""
    table = bills.get_bill_table(
        resolve_output_folder(spark, "numbered-bills", output_dir),
        insert_no="int",
        identity_no="bigint",
    )
    bill = read_table(spark, data_dir, "monthly_bill")
    is_historical = is_before("received_at", cutoff)
    for insert_no, predicate in enumerate((is_historical, ~is_historical), start=1):
        rows = bill.filter(predicate).withColumn("insert_no", lit(insert_no))
        append_with_sequential_ids(
            table, rows, "identity_no", [asc_nulls_last("bill_date"), "receipt_no"]
        )
    return table.read().select("receipt_no", "insert_no", "identity_no")
