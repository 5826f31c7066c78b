"""Job entry points for building, staff, parking and recreation room analytics."""

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.plans.facilities import buildings, parking, rooms
from estate_analytics.sources.raw import read_table, read_tables


def building_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize apartments, residents, staff, rooms, guest visits and spend in one row per building."""
    table_names = (
        "building",
        "apartment",
        "person",
        "staff",
        "recreation_room",
        "guest_visit",
        "monthly_bill",
        "service",
    )
    return buildings.build_overview(*read_tables(spark, data_dir, *table_names))


def staff_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common staff roles missing from each building that has apartments."""
    return buildings.find_staff_gaps(
        *read_tables(spark, data_dir, "staff", "building", "apartment")
    )


def parking_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current allocation of parking spaces across each building's apartments."""
    return parking.summarize_allocation(
        *read_tables(spark, data_dir, "parking", "apartment", "building")
    )


def room_slot_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping recreation slots within each building and flag double-booked rooms."""
    return rooms.find_slot_overlaps(read_table(spark, data_dir, "recreation_room"))


def room_capacity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's recreation capacity through the day, including peak and idle periods."""
    return rooms.build_capacity_timeline(
        *read_tables(spark, data_dir, "recreation_room", "building")
    )


def room_schedule_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each building's recreation slots into the minimum number of rooms."""
    return rooms.pack_slots(read_table(spark, data_dir, "recreation_room"))
