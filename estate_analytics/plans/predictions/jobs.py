"""Entry points for the models. If ``cutoff`` is omitted, the latest period is held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.functions.periods import shift_months
from estate_analytics.plans.predictions import (
    churn,
    demand,
    segments,
    suggestions,
    turnout,
)
from estate_analytics.settings import get_business_date
from estate_analytics.sources.raw import read_tables

APARTMENT_BILLING_TABLES = ("monthly_bill", "apartment", "service")


def forecast_service_demand(
    spark: SparkSession, data_dir: str, *, cutoff: date | None = None
) -> DataFrame:
    """Forecast a quarter's bill count for each building and service type."""
    tables = read_tables(spark, data_dir, *APARTMENT_BILLING_TABLES)
    return demand.forecast_demand(*tables, cutoff or _months_ago(spark, 3))


def predict_service_churn(
    spark: SparkSession, data_dir: str, *, cutoff: date | None = None
) -> DataFrame:
    """Predict the probability that each active subscription has no bills in the next quarter."""
    tables = read_tables(spark, data_dir, *APARTMENT_BILLING_TABLES, "contractor")
    return churn.predict_churn(*tables, cutoff or _months_ago(spark, 3))


def predict_event_turnout(
    spark: SparkSession, data_dir: str, *, cutoff: date | None = None
) -> DataFrame:
    """Predict the number of attendees for each planned event."""
    tables = read_tables(
        spark, data_dir, "community_event", "event_attendee", "person", "apartment"
    )
    return turnout.predict_turnout(*tables, cutoff or _months_ago(spark, 6))


def recommend_services(
    spark: SparkSession, data_dir: str, *, cutoff: date | None = None
) -> DataFrame:
    """For each apartment, recommend three service types that it has not used yet."""
    tables = read_tables(spark, data_dir, *APARTMENT_BILLING_TABLES)
    return suggestions.suggest_services(*tables, cutoff or _months_ago(spark, 12))


def segment_apartments(
    spark: SparkSession, data_dir: str, *, count: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster apartments into household segments by their service mix."""
    return segments.segment_apartments(
        *read_tables(spark, data_dir, *APARTMENT_BILLING_TABLES), count, seed
    )


def _months_ago(spark: SparkSession, months: int) -> date:
    return shift_months(get_business_date(spark), -months)
