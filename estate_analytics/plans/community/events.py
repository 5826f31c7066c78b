"""Event turnout, organizer rankings and location conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    struct,
)

from estate_analytics.functions.keys import match_key
from estate_analytics.functions.periods import to_hour_index
from estate_analytics.operators.joins import lookup_join, tiled_join
from estate_analytics.operators.ordering import rank_descending
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize


def compute_turnout(
    event: DataFrame, attendee: DataFrame, person: DataFrame, apartment: DataFrame
) -> DataFrame:
    """Count each event's attendees, distinct apartments and attendees from outside the organizer's building.

    Events with no attendees are included.
    """
    residents = facts.join_resident_apartments(person, apartment, "left").select(
        "person_id", "apartment_no", "building_id"
    )
    organizer_buildings = residents.selectExpr(
        "person_id AS organizer_id", "building_id AS organizer_building"
    )
    events = facts.normalize_events(event).select(
        "event_key", "event_id", "event_name", "organizer_id"
    )
    attendance = lookup_join(
        facts.get_distinct_attendee_pairs(attendee), residents, "person_id"
    )
    turnout = (
        lookup_join(
            attendance,
            lookup_join(events, organizer_buildings, "organizer_id", "left"),
            "event_key",
        )
        .groupBy("event_key")
        .agg(
            count("*").alias("attendees"),
            count_distinct("apartment_no").alias("apartments"),
            count_if(expr("building_id != organizer_building")).alias(
                "from_other_buildings"
            ),
            bool_or(expr("person_id = organizer_id")).alias("organizer_attended"),
        )
    )
    return (
        events.join(turnout, "event_key", "left")
        .drop("event_key", "organizer_id")
        .fillna(0)
        .fillna(False)
    )


def rank_organizers(
    event: DataFrame, attendee: DataFrame, person: DataFrame
) -> DataFrame:
    """Rank organizers by distinct attendees, excluding themselves, and count their returning attendees."""
    guest_attendance = facts.get_valid_attendance(
        attendee, person, event, "organizer_id"
    ).filter("person_id != organizer_id")
    audience_stats = (
        guest_attendance.groupBy("organizer_id", "person_id")
        .count()
        .groupBy("organizer_id")
        .agg(
            F.sum("count").alias("attendances"),
            count("*").alias("audience"),
            count_if(col("count") > 1).alias("returning_attendees"),
        )
    )
    organizers = (
        person.selectExpr("person_id AS organizer_id", "person_name AS organizer_name")
        .join(
            event.groupBy("organizer_id").agg(count("*").alias("events")),
            "organizer_id",
        )
        .join(audience_stats, "organizer_id", "left")
        .fillna(0)
    )
    return rank_descending(materialize(organizers), "audience", "audience_rank")


def find_location_conflicts(event: DataFrame) -> DataFrame:
    """Find all pairs of events at the same location that start less than an hour apart, earlier event first.

    Each event is joined only to events in the same or the next hourly bucket, which keeps the number of candidate
    pairs proportional to the number of conflicts, even for heavily booked locations.
    """
    keyed_events = facts.normalize_events(event).withColumn(
        "location_key", match_key("location")
    )
    scheduled_events = keyed_events.dropna(subset=["location_key", "starts_at"])
    hour = to_hour_index("starts_at")
    booking = struct("starts_at", "event_id")
    earlier = scheduled_events.select(
        "location_key", explode(array(hour, hour + 1)).alias("hour"), booking.alias("a")
    )
    later = scheduled_events.select(
        "location_key", hour.alias("hour"), booking.alias("b")
    )
    return (
        tiled_join(earlier, later, ["location_key", "hour"])
        .filter("a < b AND b.starts_at < a.starts_at + INTERVAL 1 HOUR")
        .selectExpr(
            "a.event_id AS event_a",
            "b.event_id AS event_b",
            "location_key",
            "a.starts_at AS start_a",
            "int(b.starts_at - a.starts_at) AS seconds_apart",
        )
    )
