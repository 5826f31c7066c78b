"""Entry points for the standard reports and the computed columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from estate_analytics.functions.crypto import Cipher
from estate_analytics.functions.periods import is_before
from estate_analytics.model import TOTAL_TYPE
from estate_analytics.operators.joins import union_all
from estate_analytics.plans.loading.bulk import copy_tables
from estate_analytics.plans.reports import computed, routines, standing, views
from estate_analytics.settings import get_business_date
from estate_analytics.sources.database import Database
from estate_analytics.sources.raw import read_dataset, read_tables
from estate_analytics.sources.workspace import resolve_output_folder


def monthly_bill_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bill with its service, its contractor and the apartment's all-time total."""
    tables = read_tables(
        spark, data_dir, "monthly_bill", "apartment", "service", "contractor"
    )
    return standing.monthly_bill_details(*tables)


def highest_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank billed services by total spend."""
    return standing.highest_spending(
        *read_tables(spark, data_dir, "monthly_bill", "apartment", "service")
    )


def service_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank billed services by bill count."""
    return standing.service_frequency(
        *read_tables(spark, data_dir, "monthly_bill", "service")
    )


def event_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's attendees with their apartments and the event's organiser."""
    tables = read_tables(
        spark, data_dir, "event_attendee", "person", "community_event", "apartment"
    )
    return standing.event_attendance(*tables)


def apartment_service_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every apartment with its all-time service spend."""
    return computed.with_service_total(
        *read_tables(spark, data_dir, "apartment", "monthly_bill", "service")
    )


def bill_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bill with its amount, which is the current price of its service."""
    bill, service = read_tables(spark, data_dir, "monthly_bill", "service")
    return computed.with_total_amount(bill.drop("batch_id", "received_at"), service)


def service_is_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every service with its contract end date and whether it is billable on the business date."""
    return computed.get_service_status(
        *read_tables(spark, data_dir, "service", "contractor"), get_business_date(spark)
    )


def apartment_bill_lookup(
    spark: SparkSession, data_dir: str, *, apartment_no: str = "h1-01a"
) -> DataFrame:
    """Return the full billing history of one apartment, with its total."""
    return computed.get_apartment_bills(
        *read_tables(spark, data_dir, "monthly_bill", "service"), apartment_no
    )


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL UDFs and evaluate each on the distinct non-null values of its input column."""
    bill, service, contractor, person = read_tables(
        spark, data_dir, "monthly_bill", "service", "contractor", "person"
    )
    routines.register_functions(bill, service, contractor, get_business_date(spark))
    function_inputs = (
        ("service_is_active", bill, "service_id"),
        ("service_cost", bill, "service_id"),
        ("apartment_cost", person, "apartment_no"),
        ("phone_is_valid", person, "phone"),
    )
    return union_all(
        df.select(col(column).alias("argument"))
        .filter("argument IS NOT NULL")
        .distinct()
        .selectExpr(
            f"'{name}' AS function_name",
            "argument",
            f"CAST({name}(argument) AS {TOTAL_TYPE}) AS result",
        )
        for name, df, column in function_inputs
    )


def register_views(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: bytes | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Create the reports as SQL views, then load the tables in two stages and return service usage after each.

    Stage 1 contains the bills received before ``cutoff`` and stage 2 contains all bills. The views are created once.
    """
    database = Database(
        resolve_output_folder(spark, "views", output_dir), views.VIEW_TABLES
    ).create()
    views.create_report_views(database)
    raw_tables = read_dataset(spark, data_dir, views.VIEW_TABLES)
    bill = raw_tables["monthly_bill"]
    is_before_cutoff = is_before("received_at", cutoff)
    copy_tables(
        database,
        raw_tables | {"monthly_bill": bill.filter(is_before_cutoff)},
        Cipher(spark, key),
    )
    initial_snapshot = _read_views(database, stage=1)
    database.append("monthly_bill", bill.filter(~is_before_cutoff))
    return initial_snapshot.union(_read_views(database, stage=2))


def _read_views(database: Database, stage: int) -> DataFrame:
    frequency = database.read("service_frequency").select(
        "service_id", "times_used", "frequency_rank"
    )
    other_views = (name for name in views.REPORT_VIEWS if name != "service_frequency")
    return views.materialize_and_log_views(database, frequency, *other_views).select(
        lit(stage).alias("stage"), "*"
    )
