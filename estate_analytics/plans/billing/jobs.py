"""Entry points for spend, usage and billing controls."""

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.plans.billing import controls, spend, usage
from estate_analytics.sources.raw import read_table, read_tables
from estate_analytics.sources.stored import SnapshotTable
from estate_analytics.sources.workspace import resolve_output_folder

APARTMENT_SPEND_TABLES = ("monthly_bill", "apartment", "service")
BUILDING_SPEND_TABLES = ("monthly_bill", "apartment", "building", "service")


def monthly_statements(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each apartment's monthly statements with running totals, partitioned by month."""
    statements = spend.build_monthly_statements(
        *read_tables(spark, data_dir, *APARTMENT_SPEND_TABLES)
    )
    table = SnapshotTable(
        resolve_output_folder(spark, "statements", output_dir),
        statements.schema,
        ["bill_month"],
    )
    table.replace(statements.hint("rebalance", "bill_month"))
    return table.read()


def building_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by building and month, with year and building subtotals and a grand total."""
    return spend.build_building_rollup(
        *read_tables(spark, data_dir, *BUILDING_SPEND_TABLES)
    )


def apartment_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apartments by all-time spend, overall and within their building."""
    return spend.rank_apartments_by_spend(
        *read_tables(spark, data_dir, "apartment", "monthly_bill", "service")
    )


def top_services_per_building(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Return the top services by spend for each building."""
    return spend.get_top_services(
        *read_tables(spark, data_dir, *BUILDING_SPEND_TABLES), limit
    )


def service_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend by service type, with a rolling total and year-over-year change."""
    return spend.compute_service_type_trend(
        *read_tables(spark, data_dir, "monthly_bill", "service")
    )


def spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apartments whose yearly spend is a high outlier within their building."""
    return spend.find_yearly_outliers(
        *read_tables(spark, data_dir, *BUILDING_SPEND_TABLES)
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of monthly apartment spend."""
    return spend.estimate_spend_quantiles(
        *read_tables(spark, data_dir, *APARTMENT_SPEND_TABLES)
    )


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which an apartment was billed for a service."""
    return usage.subscription_spells(
        *read_tables(spark, data_dir, *APARTMENT_SPEND_TABLES)
    )


def missed_monthly_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-month gaps in recurring charges."""
    return usage.find_missed_charges(
        *read_tables(spark, data_dir, *APARTMENT_SPEND_TABLES)
    )


def service_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute apartment retention per service type, with cohorts defined by first billed month."""
    return usage.build_retention_cohorts(
        *read_tables(spark, data_dir, *APARTMENT_SPEND_TABLES)
    )


def approx_heavy_services(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate the most frequently billed services using a frequent-items sketch."""
    return usage.find_frequent_services(
        read_table(spark, data_dir, "monthly_bill"), min_share
    )


def frequent_service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service types that apartments frequently use together."""
    return usage.find_frequent_bundles(
        *read_tables(spark, data_dir, *APARTMENT_SPEND_TABLES)
    )


def similar_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of apartments with similar sets of services, across all buildings."""
    return usage.find_similar_apartments(
        *read_tables(spark, data_dir, *APARTMENT_SPEND_TABLES)
    )


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly totals across the bill list, the spending report and the detail report."""
    return controls.reconciliation(
        *read_tables(spark, data_dir, *APARTMENT_SPEND_TABLES, "contractor")
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bills for the same apartment, service and date."""
    return controls.duplicate_charges(
        *read_tables(spark, data_dir, "monthly_bill", "service")
    )


def resubmitted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches of bills that were resubmitted in full under new IDs."""
    return controls.resubmitted_batches(read_table(spark, data_dir, "monthly_bill"))


def billing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bill arrival lag and the total amount of bills received after their billing month."""
    return controls.arrival_lag(
        *read_tables(spark, data_dir, "monthly_bill", "service")
    )
