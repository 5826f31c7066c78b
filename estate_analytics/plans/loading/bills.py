"""Bill ingestion: atomic batch inserts and resumable backfills."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from estate_analytics.functions.money import sum_money
from estate_analytics.functions.periods import month_start
from estate_analytics.model import MONTHLY_BILL, to_ddl
from estate_analytics.operators.instalments import split_by_range
from estate_analytics.operators.joins import lookup_join, filter_by_batch_keys
from estate_analytics.plans import facts
from estate_analytics.plans.loading.identity import append_with_sequential_ids
from estate_analytics.plans.loading.screening import validate_rows
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.stored import REASON_COLUMN, IngestionTable
from estate_analytics.sources.workspace import materialize

BILL_PARENTS = ("apartment", "service", "contractor")
BATCH_REJECTION_REASON = "rejected_with_batch"


def get_bill_table(folder: Folder, **extra_types: str) -> IngestionTable:
    """Return the table of stored and quarantined bills. ``extra_types`` maps extra column names to types."""
    return IngestionTable(folder, to_ddl(MONTHLY_BILL.stored_types | extra_types))


def validate_as_of_arrival(
    bill: DataFrame, parents: Mapping[str, DataFrame], waived: Collection[str] = ()
) -> DataFrame:
    """Validate each bill as of its received date, so historical bills are checked against contracts active then."""
    return validate_rows(
        bill, MONTHLY_BILL, parents, written_on=to_date("received_at"), waived=waived
    )


def insert_batches(
    table: IngestionTable,
    bill: DataFrame,
    parents: Mapping[str, DataFrame],
    label: str | None = None,
) -> None:
    """Insert each ``batch_id`` atomically, assigning a ``bill_no`` to accepted bills.

    A first pass materializes only the IDs of failed batches. Valid bills in a rejected batch are quarantined along
    with the invalid ones, so the batch can be corrected and resubmitted. A resubmitted bill with the same outcome
    is skipped, so retries are idempotent; a stored ``receipt_no`` in another batch is a ``duplicate_key``.
    """
    validated = validate_as_of_arrival(bill, parents)
    is_initial_load = not table.writes()
    if not is_initial_load:
        existing = materialize(
            filter_by_batch_keys(
                table.read_both().select("receipt_no", "batch_id", REASON_COLUMN),
                bill,
                ["receipt_no"],
            )
        )
        validated = _deduplicate_against_stored(
            validated, existing.filter(isnull(REASON_COLUMN))
        )
    failed_batches = (
        validated.filter(isnotnull(REASON_COLUMN))
        .select("batch_id", lit(BATCH_REJECTION_REASON).alias("_batch"))
        .distinct()
    )
    flagged = lookup_join(validated, materialize(failed_batches), "batch_id", "left")
    rows_to_write = flagged.withColumn(
        REASON_COLUMN, coalesce(REASON_COLUMN, "_batch")
    ).drop("_batch")
    if not is_initial_load:
        rows_to_write = rows_to_write.join(existing, existing.columns, "left_anti")
    append_with_sequential_ids(
        table, rows_to_write, "bill_no", ["batch_id", "receipt_no"], label
    )


def _deduplicate_against_stored(validated: DataFrame, stored: DataFrame) -> DataFrame:
    joined = validated.join(
        stored.selectExpr("receipt_no", "batch_id AS _stored_in"), "receipt_no", "left"
    )
    reason = coalesce(REASON_COLUMN, when(isnotnull("_stored_in"), "duplicate_key"))
    return (
        joined.filter("_stored_in IS NULL OR _stored_in != batch_id")
        .withColumn(REASON_COLUMN, reason)
        .drop("_stored_in")
    )


def summarize_batches(table: IngestionTable) -> DataFrame:
    """Return each batch's total and invalid bill counts, acceptance status and assigned ``bill_no`` range.

    A bill submitted multiple times is counted once, using its best outcome.
    """
    submissions = table.read_both()
    invalid_count = count_if(col(REASON_COLUMN) != BATCH_REJECTION_REASON)
    if len(table.writes()) > 1:
        best_outcome = F.min(
            struct(
                col(REASON_COLUMN) != BATCH_REJECTION_REASON, REASON_COLUMN, "bill_no"
            )
        ).alias("best")
        submissions = (
            submissions.groupBy("batch_id", "receipt_no")
            .agg(best_outcome)
            .select("batch_id", "best.*")
        )
    return submissions.groupBy("batch_id").agg(
        count("*").alias("bills"),
        invalid_count.alias("bad_bills"),
        (invalid_count == 0).alias("accepted"),
        F.min("bill_no").alias("first_no"),
        F.max("bill_no").alias("last_no"),
    )


def backfill(
    table: IngestionTable,
    bill: DataFrame,
    parents: Mapping[str, DataFrame],
    instalments: int = 3,
) -> list[str]:
    """Load historical bills in chunks by receipt number range; return the labels of the chunks this call loaded.

    The backfill can resume after any interruption: committed chunks are skipped, and a chunk that wrote rows but
    was not committed is rewritten. A key that matches a parent is accepted regardless of its length.
    """
    validated = validate_as_of_arrival(bill, parents, waived=["too_long"])
    chunk_filters = split_by_range(bill, "receipt_no", instalments)
    committed_labels = table.labels()
    if unexpected_labels := [
        label for label in committed_labels if label not in chunk_filters
    ]:
        raise ValueError(
            f"the input or the number of instalments has changed since {unexpected_labels[0]} was loaded"
        )
    pending_labels = [label for label in chunk_filters if label not in committed_labels]
    for label in pending_labels:
        table.append(validated.filter(chunk_filters[label]), label)
    return pending_labels


def summarize_ingestion_by_month(
    table: IngestionTable, service: DataFrame
) -> DataFrame:
    """Return stored and rejected bill counts and the total amount of stored bills, by month received."""
    is_stored = isnull(REASON_COLUMN)
    by_month = facts.get_priced_bills(table.read_both(), service).groupBy(
        month_start("received_at").alias("received_month")
    )
    return by_month.agg(
        count_if(is_stored).alias("stored_bills"),
        count(REASON_COLUMN).alias("rejected_bills"),
        sum_money(when(is_stored, col("cost"))).alias("stored_amount"),
    )
