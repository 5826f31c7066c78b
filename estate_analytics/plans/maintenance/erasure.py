"""Erase residents and all records that reference them."""

import logging

from pyspark.sql import DataFrame

from estate_analytics.operators.integrity import normalise_for_comparison
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.sources.database import Database
from estate_analytics.sources.workspace import (
    materialize,
    materialize_and_count,
    scratch_scope,
)

log = logging.getLogger(__name__)

# Tables that reference a person, mapped to (foreign key column, count column in the erasure report).
REFERENCES = {
    "guest_visit": ("person_id", "visit_rows"),
    "event_attendee": ("person_id", "attendance_rows"),
    "community_event": ("organizer_id", "events_organized"),
}


def find_former_residents(database: Database) -> DataFrame:
    """Return the ``person_id`` of everyone registered in an apartment with a tenant count of zero."""
    vacant_apartments = database.read("apartment").filter("tenant_count = 0")
    return facts.join_resident_apartments(
        database.read("person"), vacant_apartments
    ).select("person_id")


def erase_residents(database: Database, person_ids: DataFrame) -> int:
    """Delete the given persons and their dependent rows, and return the number of persons.

    Dependent rows are their visits, their attendance, the events they organized and all attendance at those events.
    Child rows are deleted first, so an interrupted run leaves no orphans and can be retried. Obsolete table versions
    written by this run are removed. Versions from earlier runs still contain the erased rows and are logged for
    manual cleanup.
    """
    with scratch_scope(database.spark):
        target_ids, erased_count = materialize_and_count(person_ids)
        if erased_count:
            event = database.read("community_event")
            organized_events = lookup_join(
                event, target_ids.toDF("organizer_id"), "organizer_id", "left_semi"
            )
            event_ids = materialize(
                organized_events.select(normalise_for_comparison(event, "event_id"))
            )
            _delete_matching(database, "guest_visit", person_id=target_ids)
            _delete_matching(
                database, "event_attendee", person_id=target_ids, event_id=event_ids
            )
            _delete_matching(database, "community_event", organizer_id=target_ids)
            _delete_matching(database, "person", person_id=target_ids)
    return erased_count


def _delete_matching(
    database: Database, table_name: str, **keys_by_column: DataFrame
) -> None:
    df = database.read(table_name)
    versions = database.versions[table_name]
    for column, keys in keys_by_column.items():
        df = lookup_join(
            df.withColumn("_key", normalise_for_comparison(df, column)),
            keys.toDF("_key"),
            "_key",
            "left_anti",
        )
    database.replace(table_name, df)
    versions.remove_own_obsolete()
    for path in versions.obsolete_folders():
        log.warning("erased rows may remain in %s", path)


def verify_erasure(database: Database, person_ids: DataFrame) -> DataFrame:
    """Return an ``erased`` flag and the remaining reference counts for each ``person_id``."""
    report = person_ids.join(
        database.read("person").selectExpr("person_id", "false AS erased"),
        "person_id",
        "left",
    )
    for table_name, (foreign_key, count_column) in REFERENCES.items():
        report = report.join(
            database.read(table_name)
            .groupBy(foreign_key)
            .count()
            .toDF("person_id", count_column),
            "person_id",
            "left",
        )
    return report.fillna(True).fillna(0)
