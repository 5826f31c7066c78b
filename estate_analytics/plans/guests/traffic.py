"""Guest traffic by building, host, event and day. Duplicate visit records are counted once."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    sequence,
    struct,
    to_date,
    weekday,
    when,
)

from estate_analytics.functions.keys import replace_with_join_keys
from estate_analytics.operators.joins import lookup_join
from estate_analytics.operators.temporal import count_nearby, trailing_counts
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize

# A sketch has 2**14 registers, for a standard error near 0.8%.
HLL_LG_CONFIG_K = 14


def build_weekly_profile(
    visit: DataFrame, person: DataFrame, apartment: DataFrame, building: DataFrame
) -> DataFrame:
    """Count visits and distinct hosts by building, weekday (1 is Monday) and hour, flagging peak hours."""
    residents = lookup_join(
        facts.join_resident_apartments(person, apartment),
        building,
        "building_id",
        "left_semi",
    )
    hour_of_week = {
        "day_of_week": weekday("visited_at") + 1,
        "hour_of_day": hour("visited_at"),
    }
    host_counts = (
        facts.get_valid_visits(visit)
        .withColumns(hour_of_week)
        .groupBy("person_id", *hour_of_week)
        .count()
    )
    hourly_counts = (
        lookup_join(
            host_counts,
            materialize(residents.select("person_id", "building_id")),
            "person_id",
        )
        .groupBy("building_id", *hour_of_week)
        .agg(F.sum("count").alias("visits"), count("*").alias("hosts"))
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    building_window = Window.partitionBy("building_id")
    visits = col("visits")
    total = F.sum(visits).over(building_window)
    peak = F.max(visits).over(building_window)
    return hourly_counts.withColumns(
        {"share": visits / total, "is_peak": visits == peak}
    )


def find_peak_windows(
    visit: DataFrame, person: DataFrame, width: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return each known host's peak visit count in a rolling window of ``width``, and when it was first reached."""
    counts = trailing_counts(
        facts.get_valid_visits(visit), "person_id", "visited_at", width
    )
    peak = F.min(struct((-col("in_window")).alias("fewest"), "visited_at")).alias(
        "peak"
    )
    peaks = counts.groupBy("person_id").agg(F.sum("at_instant").alias("visits"), peak)
    return facts.filter_known_persons(peaks, person).selectExpr(
        "person_id",
        "visits",
        "-peak.fewest AS peak_visits",
        "peak.visited_at AS peak_end",
    )


def count_guests_around_events(
    event: DataFrame,
    attendee: DataFrame,
    visit: DataFrame,
    person: DataFrame,
    margin: timedelta = timedelta(hours=2),
) -> DataFrame:
    """For each event with a valid start time, count visits to its participants within ``margin`` of that time.

    Participants are the organiser and listed attendees, deduplicated. ``hosts`` counts those who had a guest.
    """
    events = facts.normalize_events(event).filter("starts_at IS NOT NULL")
    attendee_keys = replace_with_join_keys(attendee, "event_id").select(
        "person_id", "event_key"
    )
    participants = facts.filter_known_persons(
        attendee_keys.union(events.select("organizer_id", "event_key")).distinct(),
        person,
    )
    participant_times = lookup_join(
        participants,
        events.selectExpr("event_key", "starts_at AS visited_at"),
        "event_key",
    )
    totals = (
        count_nearby(
            participant_times,
            facts.get_valid_visits(visit),
            "person_id",
            "visited_at",
            margin,
        )
        .filter("nearby > 0")
        .groupBy("event_key")
        .agg(F.sum("nearby").alias("guest_visits"), count("*").alias("hosts"))
    )
    return (
        events.join(totals, "event_key", "left")
        .select("event_id", "starts_at", "guest_visits", "hosts")
        .fillna(0)
    )


def estimate_active_hosts(visit: DataFrame, days: int = 30) -> DataFrame:
    """Return exact daily visit counts and approximate distinct hosts for each day and the trailing ``days`` days.

    Visits are scanned once and aggregated into one HyperLogLog sketch per day. Only the sketches are exploded
    across the rolling windows they belong to.
    """
    daily_sketches = (
        facts.get_valid_visits(visit)
        .groupBy(to_date("visited_at").alias("day"))
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg("person_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "age").alias("visit_day"))
        .agg(
            F.max(when(is_same_day, col("visits"))).alias("visits"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("hosts_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"hosts_{days}d"),
        )
        .filter("visits IS NOT NULL")
    )
