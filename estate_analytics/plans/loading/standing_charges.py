"""Monthly billing of recurring charges."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, when

from estate_analytics.functions.periods import shift_months
from estate_analytics.operators.joins import lookup_join
from estate_analytics.operators.numbering import next_sequence_value, number_rows
from estate_analytics.plans import facts
from estate_analytics.sources.database import Database
from estate_analytics.sources.workspace import materialize_and_count


def bill_month(database: Database, bill_date: date) -> DataFrame:
    """Append a bill dated ``bill_date`` for each recurring charge due, and return every charge with its ``status``.

    A recurring charge is an apartment and service pair billed in both of the previous two months. Its status is
    ``already_billed`` if it has a bill in the month of ``bill_date``, which makes reruns idempotent;
    ``inactive_contract`` if no contract is active on that date; and otherwise ``billed``, with the new bill read from
    storage. New receipt numbers continue the stored sequence, ordered by the previous month's receipt numbers.
    """
    charges, due_count = materialize_and_count(
        _get_recurring_charges(database, bill_date), "status = 'billed'"
    )
    stored = database.read("monthly_bill")
    next_receipt_no = next_sequence_value(stored, "receipt_no")
    if due_count:
        numbered = number_rows(
            charges.filter("status = 'billed'"),
            "receipt_no",
            ["previous_receipt"],
            next_receipt_no,
        )
        audit_columns = {
            "batch_id": lit(next_sequence_value(stored, "batch_id")),
            "received_at": lit(bill_date).cast("timestamp_ntz"),
        }
        database.append(
            "monthly_bill",
            numbered.withColumns({"bill_date": lit(bill_date), **audit_columns}),
        )
    new_bills = database.read("monthly_bill").filter(
        col("receipt_no") >= next_receipt_no
    )
    amount = when(isnotnull("receipt_no"), col("cost")).alias("amount")
    with_bills = charges.join(new_bills, ["apartment_no", "service_id"], "left")
    return with_bills.select(
        "apartment_no", "service_id", "status", "receipt_no", "bill_date", amount
    )


def _get_recurring_charges(database: Database, bill_date: date) -> DataFrame:
    two_months_ago, previous_month, current_month, next_month = (
        shift_months(bill_date, offset) for offset in range(-2, 2)
    )
    bill = database.read("monthly_bill")
    month = col("bill_month")
    recent_bills = facts.normalize_bill_keys(
        bill.filter(
            (col("bill_date") >= two_months_ago) & (col("bill_date") < next_month)
        )
    )
    grouped = facts.with_bill_month(recent_bills).groupBy(
        "apartment_key", "service_key"
    )
    billing_history = grouped.agg(
        bool_or(month == two_months_ago).alias("billed_before"),
        F.min(when(month == previous_month, col("receipt_no"))).alias(
            "previous_receipt"
        ),
        bool_or(month == current_month).alias("billed_now"),
    )
    recurring = billing_history.filter("billed_before AND previous_receipt IS NOT NULL")
    with_apartments = facts.join_known_apartments(
        recurring, database.read("apartment"), "apartment_no"
    )
    terms = facts.service_terms(database.read("service"), database.read("contractor"))
    status = when(col("billed_now"), "already_billed").when(
        ~facts.is_contract_active(bill_date), "inactive_contract"
    )
    return lookup_join(with_apartments, terms, "service_key").select(
        "apartment_no",
        "service_id",
        "cost",
        "previous_receipt",
        status.otherwise("billed").alias("status"),
    )
