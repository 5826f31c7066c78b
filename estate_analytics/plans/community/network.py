"""Graph analytics on residents and the events they attend.

Attendance is modeled as a bipartite graph and never expanded into all attendee pairs, so the cost of a very large
event is linear in its attendee count.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, lit, log2, xxhash64

from estate_analytics.operators.graph import assign_group_ids, page_rank
from estate_analytics.operators.joins import lookup_join
from estate_analytics.operators.numbering import number_rows
from estate_analytics.operators.propagation import propagate_labels
from estate_analytics.operators.similarity import find_overlapping_sets
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_and_count,
)

log = logging.getLogger(__name__)


def find_co_attendance_pairs(
    attendee: DataFrame, person: DataFrame, event: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Find all resident pairs sharing at least ``min_shared`` events, with their Jaccard similarity as ``overlap``."""
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; with 1 the result is every pair of every event"
        )
    attendance = facts.get_valid_attendance(attendee, person, event).selectExpr(
        "person_id AS owner", "event_key AS item"
    )
    return find_overlapping_sets(
        attendance, lambda set_size: lit(min_shared)
    ).selectExpr(
        "owner_a AS person_a",
        "owner_b AS person_b",
        "shared AS shared_events",
        "shared / (size_a + size_b - shared) AS overlap",
    )


def compute_organizer_pagerank(
    attendee: DataFrame,
    person: DataFrame,
    event: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Compute each person's PageRank over attendee-to-organizer edges weighted by attendance, excluding self-loops."""
    events_with_organizer = lookup_join(
        event,
        person.selectExpr("person_id AS organizer_id"),
        "organizer_id",
        "left_semi",
    )
    guest_attendance = facts.get_valid_attendance(
        attendee, person, events_with_organizer, "organizer_id"
    ).filter("person_id != organizer_id")
    edges = (
        guest_attendance.groupBy("person_id", "organizer_id")
        .count()
        .toDF("source", "target", "weight")
    )
    scores = page_rank(
        person.selectExpr("person_id AS node"), edges, damping, iterations
    )
    return scores.withColumnRenamed("node", "person_id")


def trace_exposure(
    attendee: DataFrame, person: DataFrame, event: DataFrame, source_before: date
) -> DataFrame:
    """Return the earliest exposure date of each person reachable from the largest event before ``source_before``.

    An event exposes all its attendees if any of them was exposed on an earlier day. Each iteration expands only the
    frontier (people whose exposure date was just set or moved earlier) and visits only their newly reachable events.
    Dates strictly increase along a path, so the number of iterations is bounded by the date range.
    """
    attendance = facts.get_valid_attendance(
        attendee, person, event, "event_id", "event_date"
    )
    dated_attendance = materialize(
        attendance.filter("event_date IS NOT NULL").drop("event_key")
    )
    event_sizes = (
        dated_attendance.filter(col("event_date") < source_before)
        .groupBy("event_id")
        .count()
    )
    source_event = event_sizes.orderBy(desc("count"), "event_id").limit(1)
    contacts = lookup_join(dated_attendance, source_event, "event_id", "left_semi")
    exposures, num_updated = materialize_and_count(
        contacts.selectExpr(
            "person_id",
            "event_date AS exposed_on",
            "date(NULL) AS known_before",
            "true AS at_source",
        )
    )
    is_updated = "exposed_on IS DISTINCT FROM known_before"
    workspace = IterationWorkspace(dated_attendance.sparkSession)
    while num_updated:
        frontier_attendance = lookup_join(
            dated_attendance, exposures.filter(is_updated), "person_id"
        ).filter(
            "event_date > exposed_on AND (known_before IS NULL OR event_date <= known_before)"
        )
        contacts = lookup_join(
            dated_attendance,
            frontier_attendance.select("event_id").distinct(),
            "event_id",
            "left_semi",
        )
        earliest_exposures = (
            exposures.withColumn("known_before", col("exposed_on"))
            .union(contacts.selectExpr("person_id", "event_date", "NULL", "false"))
            .groupBy("person_id")
            .agg(F.min("exposed_on"), F.min("known_before"), F.max("at_source"))
        )
        with workspace.next_pass():
            exposures, num_updated = materialize_and_count(
                earliest_exposures.toDF(*exposures.columns), is_updated
            )
        log.info("exposure dates improved for %d people", num_updated)
    return exposures.drop("known_before")


def detect_communities(
    attendee: DataFrame, person: DataFrame, event: DataFrame
) -> DataFrame:
    """Assign each person to a community identified by its minimum ``person_id``. Non-attendees form singletons.

    Uses label propagation (Raghavan, Albert and Kumara, 2007), alternating between the sides of the bipartite graph:
    each person takes the highest-weighted label among their events, then each event takes the most common label
    among its attendees. Larger events get lower weights so that one very large event does not merge all communities.
    Ties are broken by label for determinism. Iteration continues until no label changes. Convergence is guaranteed
    because each change either increases the total weight of edges whose endpoints share a label, or leaves that
    weight unchanged and increases a label.
    """
    attendance = materialize(facts.get_valid_attendance(attendee, person, event))
    weight = ceil(1000 / log2(count("*") + 1)).alias("weight")
    event_weights, num_events = materialize_and_count(
        attendance.groupBy("event_key").agg(weight)
    )
    indexed_events = number_rows(
        event_weights, "group", [xxhash64("event_key"), "event_key"], start=0
    )
    edges = lookup_join(attendance, indexed_events, "event_key").select(
        col("person_id").alias("member"), "group", "weight"
    )
    person_labels = propagate_labels(materialize(edges), num_events).toDF(
        "person_id", "label"
    )
    return assign_group_ids(person, person_labels, "person_id", "label").toDF(
        "person_id", "community_id", "community_size"
    )
