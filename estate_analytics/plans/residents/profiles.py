"""Apartment tenant counts and resident activity profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from estate_analytics.functions.keys import match_key, replace_with_join_keys
from estate_analytics.operators.joins import lookup_join, union_all
from estate_analytics.plans import facts


def find_tenant_count_mismatches(apartment: DataFrame, person: DataFrame) -> DataFrame:
    """Return apartments whose declared tenant count is null or differs from the number of registered residents.

    Registrations are deduplicated by SSN. Each registration with a null SSN counts as a separate person.
    """
    resident_count = (count_distinct(match_key("ssn")) + count_if(isnull("ssn"))).alias(
        "residents"
    )
    counts_by_apartment = (
        replace_with_join_keys(person, "apartment_no")
        .groupBy("apartment_key")
        .agg(resident_count)
    )
    declared_count = col("tenant_count")
    registered_count = zeroifnull("residents")
    finding = (
        when(declared_count.isNull(), "undeclared")
        .when(registered_count > declared_count, "more_registered")
        .when(registered_count < declared_count, "fewer_registered")
    )
    return (
        facts.with_apartment_key(apartment)
        .join(counts_by_apartment, "apartment_key", "left")
        .select(
            "apartment_no",
            "tenant_count",
            registered_count.alias("residents"),
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )


def compute_engagement(
    person: DataFrame, event: DataFrame, attendee: DataFrame, visit: DataFrame
) -> DataFrame:
    """Return each person's counts of events attended, events organized and guest visits, and their last active date.

    The three activity types are unioned and counted in a single aggregation to avoid a separate join for each.
    """
    events = facts.normalize_events(event)
    activities = {
        "events_attended": lookup_join(
            facts.get_distinct_attendee_pairs(attendee), events, "event_key"
        ).select("person_id", "event_date"),
        "events_organized": events.select("organizer_id", "event_date"),
        "guest_visits": facts.deduplicate_visits(visit).select(
            "person_id", to_date("visited_at")
        ),
    }
    all_activities = union_all(
        df.toDF("person_id", "day").withColumn(name, lit(True))
        for name, df in activities.items()
    )
    counts = (count(name).alias(name) for name in activities)
    totals = all_activities.groupBy("person_id").agg(
        *counts, F.max("day").alias("last_active")
    )
    profiles = person.join(totals, "person_id", "left")
    return profiles.select(
        "person_id",
        *(zeroifnull(name).alias(name) for name in activities),
        "last_active"
    )
