"""Streaming job for event sign-ups. Files may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from estate_analytics.functions.keys import replace_with_join_keys
from estate_analytics.model import EVENT_ATTENDEE, to_ddl
from estate_analytics.plans import facts
from estate_analytics.plans.loading.screening import validate_rows
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.ledger import IngestionLedger
from estate_analytics.sources.stored import REASON_COLUMN
from estate_analytics.sources.workspace import materialize
from estate_analytics.streaming.feed import FileStream

SIGNUP_KEYS = ["person_id", "event_id"]
DUPLICATE_KEY_REASON = "duplicate_key"


class EventSignups(FileStream):
    """Stores at most one sign-up per known resident and known event, and quarantines all other sign-ups.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state; the stored pairs serve
    as the state instead. They are hash-partitioned by event into ``num_buckets`` partitions, and a batch reads only the
    partitions for its own events. Never change ``num_buckets`` for an existing output. Identical rejected rows within
    a batch are stored as one row, with their count in ``copies``.
    """

    source = EVENT_ATTENDEE
    static_tables = ("person", "community_event")

    def __init__(
        self,
        inbox: Folder,
        output: Folder,
        person: DataFrame,
        event: DataFrame,
        num_buckets: int = 64,
    ):
        super().__init__(inbox, output)
        self.parents = {"person": person, "community_event": event}
        schema = to_ddl(EVENT_ATTENDEE.stored_types | {"copies": "bigint"})
        self.signups = IngestionLedger(
            output / "signups", schema, pmod(xxhash64("event_id"), lit(num_buckets))
        )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        validated_df = validate_rows(
            batch_df, EVENT_ATTENDEE, self.parents, waived=["too_long"]
        )
        batch_counts_df = materialize(
            validated_df.groupBy(*SIGNUP_KEYS, REASON_COLUMN).count()
        )
        valid_df = batch_counts_df.filter(isnull(REASON_COLUMN))
        existing_df = (
            self.signups.near(valid_df)
            .filter(isnull(REASON_COLUMN))
            .drop(REASON_COLUMN)
            .join(valid_df, SIGNUP_KEYS, "left_semi")
        )
        joined_df = batch_counts_df.join(
            existing_df.withColumnRenamed("copies", "stored"), SIGNUP_KEYS, "left"
        )
        accepted_count = (isnull(REASON_COLUMN) & isnull("stored")).cast("bigint")
        outcomes = array(
            struct(
                lit(None).cast("string").alias(REASON_COLUMN),
                accepted_count.alias("copies"),
            ),
            struct(
                coalesce(REASON_COLUMN, lit(DUPLICATE_KEY_REASON)).alias(REASON_COLUMN),
                (col("count") - accepted_count).alias("copies"),
            ),
        )
        self.signups.append(
            joined_df.select(*SIGNUP_KEYS, inline(outcomes)).filter("copies > 0"),
            batch_label,
        )

    def result(self) -> DataFrame:
        """Return each event's counts of attendees, rejected duplicates and sign-ups without a known person."""
        reason = col(REASON_COLUMN)
        copies = col("copies")
        counts_df = (
            replace_with_join_keys(self.signups.read_both(), "event_id")
            .groupBy("event_key")
            .agg(
                count_if(reason.isNull()).alias("attendees"),
                F.sum(when(reason == DUPLICATE_KEY_REASON, copies)).alias(
                    "repeats_refused"
                ),
                F.sum(when(reason != DUPLICATE_KEY_REASON, copies)).alias(
                    "unknown_person_rows"
                ),
            )
        )
        events_df = facts.normalize_events(self.parents["community_event"]).select(
            "event_key", "event_id"
        )
        return (
            events_df.join(counts_df, "event_key", "left").drop("event_key").fillna(0)
        )
