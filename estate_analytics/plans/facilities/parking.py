"""Current parking assignments, derived from a log that gains a row each time a space is reassigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from estate_analytics.functions.keys import replace_with_join_keys
from estate_analytics.functions.parsing import parse_bit
from estate_analytics.plans import facts
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.ledger import UpsertLedger


def get_current_assignments(parking: DataFrame) -> DataFrame:
    """Return the latest record per ``parking_key``, breaking ties by apartment, then type (descending, nulls last)."""
    return _get_latest_per_space(_with_parking_key(parking))


def _with_parking_key(parking: DataFrame) -> DataFrame:
    return replace_with_join_keys(
        parking.filter("parking_id IS NOT NULL"), "parking_id"
    )


def _get_latest_per_space(entries: DataFrame) -> DataFrame:
    latest_record = F.max(struct("assigned_at", "apartment_no", "parking_type")).alias(
        "winner"
    )
    spaces = entries.groupBy("parking_key").agg(latest_record)
    return spaces.select(
        "parking_key",
        "winner.apartment_no",
        "winner.parking_type",
        "winner.assigned_at",
    )


def get_assignment_table(folder: Folder) -> UpsertLedger:
    """Return the table that stores the current assignment of each parking space."""
    schema = "parking_key string, apartment_no string, parking_type string, assigned_at timestamp_ntz"
    return UpsertLedger(folder, schema, _get_latest_per_space)


def merge_assignments(table: UpsertLedger, parking: DataFrame) -> None:
    """Upsert parking records. The merge takes the maximum per key, so it is idempotent and order-independent."""
    table.merge(_with_parking_key(parking))


def summarize_allocation(
    parking: DataFrame, apartment: DataFrame, building: DataFrame
) -> DataFrame:
    """Count each building's assigned spaces by type, and its apartments with zero or multiple spaces."""
    is_type_1 = parse_bit(col("parking_type").cast("string"))
    count_exprs = {
        "spaces": count("*"),
        "type_1_spaces": count_if(is_type_1),
        "type_0_spaces": count_if(~is_type_1),
    }
    by_apartment = replace_with_join_keys(
        get_current_assignments(parking), "apartment_no"
    ).groupBy("apartment_key")
    space_counts = by_apartment.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    totals = (
        facts.with_apartment_key(apartment)
        .join(space_counts, "apartment_key", "left")
        .groupBy("building_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            count_if(isnull("spaces")).alias("apartments_without"),
            count_if(col("spaces") > 1).alias("apartments_with_several"),
        )
    )
    return building.select("building_id").join(totals, "building_id", "left").fillna(0)
