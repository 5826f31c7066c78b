"""Entry points for guest visit analytics."""

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.plans.guests import anomalies, traffic
from estate_analytics.sources.raw import read_table, read_tables


def guest_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate guest visits by building, weekday and hour for front desk staffing."""
    return traffic.build_weekly_profile(
        *read_tables(spark, data_dir, "guest_visit", "person", "apartment", "building")
    )


def host_peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resident's peak guest visit count over a rolling seven-day window."""
    return traffic.find_peak_windows(
        *read_tables(spark, data_dir, "guest_visit", "person")
    )


def guests_around_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count guest visits to each event's participants within two hours of its start."""
    tables = read_tables(
        spark, data_dir, "community_event", "event_attendee", "guest_visit", "person"
    )
    return traffic.count_guests_around_events(*tables)


def approx_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, the number of residents who had guests in the trailing 30 days."""
    return traffic.estimate_active_hosts(read_table(spark, data_dir, "guest_visit"))


def guest_visit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host's guest visits for anomalies in volume, hour and burstiness, for security review."""
    return anomalies.score_hosts(
        *read_tables(spark, data_dir, "guest_visit", "person", "apartment")
    )
