"""Building summary metrics and staffing gaps."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    struct,
    zeroifnull,
)

from estate_analytics.functions.keys import match_key
from estate_analytics.functions.money import as_total
from estate_analytics.operators.joins import lookup_join, union_all
from estate_analytics.plans import facts
from estate_analytics.plans.reports.computed import compute_apartment_totals

COUNT_COLUMNS = (
    "apartments",
    "unbilled_apartments",
    "residents",
    "staff_members",
    "rooms",
    "guest_visits",
)


def build_overview(
    building: DataFrame,
    apartment: DataFrame,
    person: DataFrame,
    staff: DataFrame,
    room: DataFrame,
    visit: DataFrame,
    bill: DataFrame,
    service: DataFrame,
) -> DataFrame:
    """Return one row per building with apartment, resident, staff, room and guest visit counts and total spend.

    The sources are unioned and aggregated once, because joining them to each other would fan out rows.
    """
    apartment_totals = facts.with_apartment_key(apartment).join(
        compute_apartment_totals(bill, service), "apartment_key", "left"
    )
    visit_counts = visit.groupBy("person_id").agg(
        count_distinct("visit_id").alias("guest_visits")
    )
    residents = facts.join_resident_apartments(person, apartment).join(
        visit_counts, "person_id", "left"
    )
    rooms = (
        room.filter("room_no IS NOT NULL")
        .select("building_id", match_key("room_no"))
        .distinct()
    )
    metric_dfs = [
        apartment_totals.selectExpr(
            "building_id",
            "1 AS apartments",
            "int(service_total IS NULL) AS unbilled_apartments",
            "service_total",
        ),
        residents.selectExpr("building_id", "1 AS residents", "guest_visits"),
        staff.selectExpr("building_id", "1 AS staff_members"),
        rooms.selectExpr("building_id", "1 AS rooms"),
    ]
    sum_exprs = (F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "service_total"))
    totals = union_all(metric_dfs).groupBy("building_id").agg(*sum_exprs)
    return building.join(totals, "building_id", "left").select(
        "building_id",
        "building_name",
        *(zeroifnull(name).alias(name) for name in COUNT_COLUMNS),
        as_total("service_total").alias("service_total"),
    )


def find_staff_gaps(
    staff: DataFrame,
    building: DataFrame,
    apartment: DataFrame,
    min_share: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Return the common staff roles missing from each building that has apartments.

    A role is common if at least ``min_share`` of all buildings have it. Common roles are collected into one array,
    whose size does not grow with the portfolio: at a share of 1/4 it is at most four times the average number of
    roles per building.
    """
    roles = (
        staff.select("building_id", match_key("designation").alias("role_name"))
        .dropna()
        .distinct()
    )
    filled_roles = lookup_join(roles, building, "building_id", "left_semi")
    building_count = building.agg(count("*")).scalar()
    common_roles = (
        filled_roles.groupBy("role_name")
        .agg(count("*").alias("buildings_with_role"))
        .filter(
            col("buildings_with_role") * min_share.denominator
            >= building_count * min_share.numerator
        )
        .agg(collect_list(struct("role_name", "buildings_with_role")))
    )
    apartment_counts = apartment.groupBy("building_id").agg(
        count("*").alias("apartments")
    )
    expected_roles = apartment_counts.join(
        building, "building_id", "left_semi"
    ).withColumn("usual", common_roles.scalar())
    missing_roles = lookup_join(
        expected_roles.select("*", inline("usual")),
        filled_roles,
        ["building_id", "role_name"],
        "left_anti",
    )
    return missing_roles.select(
        "building_id", "role_name", "apartments", "buildings_with_role"
    )
