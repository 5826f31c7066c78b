"""Job entry points for resident analytics."""

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.plans.residents import duplicates, profiles
from estate_analytics.sources.raw import read_table, read_tables


def linked_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registrations linked by shared SSNs or phone numbers."""
    return duplicates.find_linked_registrations(read_table(spark, data_dir, "person"))


def similar_resident_names(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Find possible duplicate registrations by fuzzy matching resident names within each building."""
    return duplicates.find_similar_names(
        *read_tables(spark, data_dir, "person", "apartment", "building"), max_edits
    )


def tenant_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apartments whose declared tenant count differs from the number of registered residents."""
    return profiles.find_tenant_count_mismatches(
        *read_tables(spark, data_dir, "apartment", "person")
    )


def resident_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events attended, events organized and guest visits for each resident."""
    tables = read_tables(
        spark, data_dir, "person", "community_event", "event_attendee", "guest_visit"
    )
    return profiles.compute_engagement(*tables)
