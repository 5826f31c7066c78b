"""Job entry points for contractor analytics."""

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.plans.contractors import accounts, renewals, routes, visits
from estate_analytics.settings import get_business_date
from estate_analytics.sources.raw import read_tables
from estate_analytics.sources.stored import SnapshotTable
from estate_analytics.sources.workspace import resolve_output_folder

CONTRACTOR_BILLING_TABLES = ("monthly_bill", "service", "contractor")


def contractor_payables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contractor's quarterly billed amount and the portion not covered by a contract."""
    return accounts.compute_quarterly_payables(
        *read_tables(spark, data_dir, *CONTRACTOR_BILLING_TABLES)
    )


def approx_contractor_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per contractor and year, then estimate the distinct apartments served."""
    sketches = accounts.build_reach_sketches(
        *read_tables(spark, data_dir, *CONTRACTOR_BILLING_TABLES)
    )
    table = SnapshotTable(
        resolve_output_folder(spark, "contractor-reach", output_dir), sketches.schema
    )
    table.replace(sketches)
    return accounts.estimate_reach(table.read())


def bill_audit_sample(
    spark: SparkSession, data_dir: str, *, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of each contractor's bills for manual audit."""
    return accounts.sample_bills_for_audit(
        *read_tables(spark, data_dir, *CONTRACTOR_BILLING_TABLES), one_in, seed
    )


def expiring_contracts(
    spark: SparkSession, data_dir: str, *, days: int = 90
) -> DataFrame:
    """Return contracts expiring within ``days``, with the affected apartment count and spend."""
    tables = read_tables(
        spark, data_dir, "contractor", "service", "monthly_bill", "apartment"
    )
    return renewals.expiring_contracts(*tables, get_business_date(spark), days)


def replacement_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each service without an active contract to the closest-priced active service of the same kind."""
    return renewals.find_replacement_services(
        *read_tables(spark, data_dir, "service", "contractor"), get_business_date(spark)
    )


def optimize_contractor_schedule(
    spark: SparkSession, data_dir: str, *, days: int = 28, jobs_per_shift: int = 8
) -> DataFrame:
    """Schedule each contractor's upcoming building visits, minimizing trips and keeping shift and crew counts low."""
    today = get_business_date(spark)
    demand = visits.estimate_monthly_jobs(
        *read_tables(
            spark, data_dir, *CONTRACTOR_BILLING_TABLES, "apartment", "building"
        ),
        today
    )
    return visits.plan_visits(demand, today, days, jobs_per_shift)


def route_work_orders(
    spark: SparkSession, data_dir: str, *, days: int = 20, shift_minutes: int = 480
) -> DataFrame:
    """Assign each open work order to a crew's daily route from its depot, or report why it cannot be scheduled."""
    table_names = (
        "work_order",
        "apartment",
        "service",
        "contractor",
        "building_site",
        "contractor_depot",
    )
    orders = routes.enrich_orders(*read_tables(spark, data_dir, *table_names))
    return routes.plan_routes(orders, get_business_date(spark), days, shift_minutes)
