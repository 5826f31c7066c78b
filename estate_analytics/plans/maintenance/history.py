"""Append to and compact the bill history so that lookups by apartment stay efficient."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from estate_analytics.functions.keys import with_join_keys
from estate_analytics.functions.money import sum_money
from estate_analytics.operators.instalments import split_by_range
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.plans.reports.computed import read_apartment_bills
from estate_analytics.sources.database import Database

BILL_TABLE = "monthly_bill"


def split_by_arrival_time(bill: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split bills into ordered batches covering equal ``received_at`` intervals. Always returns at least one batch."""
    with_arrival_df = bill.withColumn(
        "arrival",
        expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"),
    )
    return [
        with_arrival_df.filter(batch_filter)
        for batch_filter in split_by_range(
            with_arrival_df, "arrival", num_batches
        ).values()
    ] or [bill]


def append_unchecked(database: Database, bill: DataFrame) -> None:
    """Append bills without validation.

    Known apartment numbers are normalized to their spelling in the apartment table, which lookups rely on.
    """
    apartment_lookup = facts.with_apartment_key(database.read("apartment")).selectExpr(
        "apartment_key", "apartment_no AS spelling"
    )
    joined_df = lookup_join(
        with_join_keys(bill, "apartment_no"), apartment_lookup, "apartment_key", "left"
    )
    database.append(
        BILL_TABLE,
        joined_df.withColumn("apartment_no", coalesce("spelling", "apartment_no")),
    )


def compact_bills(database: Database) -> None:
    """Compact the bill table, sorting by apartment, then remove the versions that this run superseded."""
    database.compact(BILL_TABLE)
    database.versions[BILL_TABLE].remove_own_obsolete()


def flag_lookup_matches(database: Database, apartment_no: str) -> DataFrame:
    """Return all stored bills, marking the apartment lookup's matches as ``found`` and adding its total to them."""
    apartment_bills = read_apartment_bills(database, apartment_no)
    total = (
        facts.get_priced_bills(apartment_bills, database.read("service"))
        .agg(sum_money("cost"))
        .scalar()
    )
    flagged_df = database.read(BILL_TABLE).join(
        apartment_bills.selectExpr("receipt_no", "true AS found"), "receipt_no", "left"
    )
    found_total = when(col("found"), total).alias("found_total")
    return flagged_df.fillna(False).select(
        "receipt_no", "bill_date", "apartment_no", "service_id", "found", found_total
    )
