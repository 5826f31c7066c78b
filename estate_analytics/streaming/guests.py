"""Streaming jobs for guest visits. Files may arrive out of order, and late visits are never dropped."""

from abc import abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, to_date, when

from estate_analytics.model import GUEST_VISIT, to_ddl
from estate_analytics.operators.joins import lookup_join
from estate_analytics.operators.temporal import merge_spans
from estate_analytics.plans import facts
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.ledger import (
    IngestionLedger,
    UpsertLedger,
    id_range_partition,
)
from estate_analytics.sources.stored import REASON_COLUMN
from estate_analytics.streaming.feed import FileStream

ALLOWED_LATENESS = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)


class VisitStream(FileStream):
    """Deduplicates and stores visits that have a host and a timestamp, quarantining late arrivals.

    The stored table serves as the deduplication state. A watermark would bound that state, but only by dropping every
    row that arrives behind it, and a single bad timestamp could advance it past all of them.
    """

    source = GUEST_VISIT

    def __init__(self, inbox: Folder, output: Folder):
        super().__init__(inbox, output)
        self.visits = IngestionLedger(
            output / "visits",
            to_ddl(GUEST_VISIT.stored_types),
            id_range_partition("visit_id"),
        )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        new_visits_df = self.visits.unseen(
            batch_df.filter("person_id IS NOT NULL AND visited_at IS NOT NULL"),
            ["visit_id"],
        )
        is_late = col("received_at") > col("visited_at") + ALLOWED_LATENESS
        self.visits.append(
            new_visits_df.withColumn(REASON_COLUMN, when(is_late, "late")), batch_label
        )
        self.update(self.visits.read_both(batch_label), batch_label)

    @abstractmethod
    def update(self, visits_df: DataFrame, batch_label: str) -> None:
        """Process newly ingested visits, whose ``reason`` is null unless they are late."""


class GuestCounts(VisitStream):
    """Maintains separate counts of on-time and late visits per building and day."""

    static_tables = ("person", "apartment")

    def __init__(
        self, inbox: Folder, output: Folder, person: DataFrame, apartment: DataFrame
    ):
        super().__init__(inbox, output)
        self.homes = (
            facts.join_resident_apartments(person, apartment)
            .select("person_id", "building_id")
            .dropna()
        )
        schema = "building_id bigint, visit_day date, visits bigint, late_visits bigint"
        self.counts = UpsertLedger(output / "daily_counts", schema, _merge_daily_counts)

    def update(self, visits_df: DataFrame, batch_label: str) -> None:
        increments_df = lookup_join(visits_df, self.homes, "person_id").select(
            "building_id",
            to_date("visited_at").alias("visit_day"),
            isnull(REASON_COLUMN).cast("bigint").alias("visits"),
            isnotnull(REASON_COLUMN).cast("bigint").alias("late_visits"),
        )
        self.counts.merge(increments_df, batch_label)

    def result(self) -> DataFrame:
        """Return the current counts for all days."""
        return self.counts.read()


def _merge_daily_counts(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("building_id", "visit_day")
    return grouped.agg(
        F.sum("visits").alias("visits"), F.sum("late_visits").alias("late_visits")
    )


class GuestParties(VisitStream):
    """Sessionizes each host's on-time visits, starting a new session after a gap of more than 30 minutes.

    Sessions are never finalized: a visit in any later file can still extend a session or merge two.
    """

    def __init__(self, inbox: Folder, output: Folder):
        super().__init__(inbox, output)
        schema = "person_id bigint, first_visit_at timestamp_ntz, last_visit_at timestamp_ntz, guests bigint"
        columns = {
            "key": "person_id",
            "start": "first_visit_at",
            "end": "last_visit_at",
            "size": "guests",
        }
        self.parties = UpsertLedger(
            output / "parties", schema, partial(merge_spans, **columns, gap=SESSION_GAP)
        )

    def update(self, visits_df: DataFrame, batch_label: str) -> None:
        single_visit_sessions_df = visits_df.filter(isnull(REASON_COLUMN)).selectExpr(
            "person_id",
            "visited_at AS first_visit_at",
            "visited_at AS last_visit_at",
            "1 AS guests",
        )
        self.parties.merge(single_visit_sessions_df, batch_label)

    def result(self) -> DataFrame:
        """Return all sessions so far."""
        return self.parties.read()
