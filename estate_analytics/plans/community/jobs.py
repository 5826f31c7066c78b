"""Entry points for community event analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.plans.community import events, network
from estate_analytics.sources.raw import read_table, read_tables

ATTENDANCE_TABLES = ("event_attendee", "person", "community_event")


def event_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each event's attendees, in total and from other buildings."""
    return events.compute_turnout(
        *read_tables(
            spark, data_dir, "community_event", "event_attendee", "person", "apartment"
        )
    )


def organizer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organizers by the number of distinct residents who attend their events."""
    return events.rank_organizers(
        *read_tables(spark, data_dir, "community_event", "event_attendee", "person")
    )


def event_location_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events at the same location that start less than an hour apart."""
    return events.find_location_conflicts(
        read_table(spark, data_dir, "community_event")
    )


def co_attendance_pairs(
    spark: SparkSession, data_dir: str, *, min_shared: int = 3
) -> DataFrame:
    """Find pairs of residents who attended at least ``min_shared`` events together."""
    return network.find_co_attendance_pairs(
        *read_tables(spark, data_dir, *ATTENDANCE_TABLES), min_shared
    )


def organizer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each resident's influence using PageRank on the attendee-to-organizer graph."""
    return network.compute_organizer_pagerank(
        *read_tables(spark, data_dir, *ATTENDANCE_TABLES)
    )


def event_contact_tracing(
    spark: SparkSession, data_dir: str, *, source_before: date = date(2022, 1, 1)
) -> DataFrame:
    """Trace who could be exposed, and when, starting from the largest event before ``source_before``."""
    return network.trace_exposure(
        *read_tables(spark, data_dir, *ATTENDANCE_TABLES), source_before
    )


def resident_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of residents based on event co-attendance."""
    return network.detect_communities(*read_tables(spark, data_dir, *ATTENDANCE_TABLES))
