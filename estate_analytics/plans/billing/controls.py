"""Billing controls: reconciliation, duplicate detection and late-arriving bills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
    xxhash64,
)

from estate_analytics.functions.money import sum_money
from estate_analytics.functions.periods import month_start
from estate_analytics.operators.integrity import find_duplicate_values
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize

CHARGE_KEY_COLUMNS = ["apartment_key", "service_key", "bill_date"]


def reconciliation(
    bill: DataFrame, apartment: DataFrame, service: DataFrame, contractor: DataFrame
) -> DataFrame:
    """Reconcile the total of all bills with the spending and detail report totals, by month received.

    The spending report excludes bills for unknown apartments. The detail report additionally excludes bills whose
    service has no known contractor.
    """
    service_terms = facts.terms_table(service, contractor, "cost", "contractor_id")
    apartment_lookup = facts.with_apartment_key(apartment).select(
        "apartment_key", "apartment_no"
    )
    bills = lookup_join(
        lookup_join(
            facts.normalize_bill_keys(bill), service_terms, "service_key", "left"
        ),
        apartment_lookup,
        "apartment_key",
        "left",
    )
    has_apartment = isnotnull("apartment_no")
    has_contractor = isnotnull("contractor_id")
    cost = col("cost")
    return bills.groupBy(month_start("received_at").alias("received_month")).agg(
        count("*").alias("bills"),
        count_if(cost.isNull()).alias("unpriced_bills"),
        sum_money(cost).alias("bill_total"),
        sum_money(when(~has_apartment, cost)).alias("no_apartment_amount"),
        sum_money(when(has_apartment, cost)).alias("spending_total"),
        sum_money(when(has_apartment & ~has_contractor, cost)).alias(
            "no_contractor_amount"
        ),
        sum_money(when(has_apartment & has_contractor, cost)).alias("details_total"),
    )


def duplicate_charges(bill: DataFrame, service: DataFrame) -> DataFrame:
    """Find bills that duplicate the apartment, service and date of a bill with a lower receipt number."""
    bills = facts.normalize_bill_keys(
        bill.dropna(subset=["apartment_no", "service_id", "bill_date"])
    )
    originals = bills.groupBy(*CHARGE_KEY_COLUMNS).agg(
        F.min("receipt_no").alias("original_receipt_no"),
        min_by("batch_id", "receipt_no").alias("original_batch_id"),
        count("*").alias("entries"),
    )
    duplicate_groups = materialize(
        facts.with_cost(originals.filter("entries > 1"), service)
    )
    duplicates = lookup_join(bills, duplicate_groups, CHARGE_KEY_COLUMNS).filter(
        "receipt_no != original_receipt_no"
    )
    return duplicates.selectExpr(
        "receipt_no",
        "original_receipt_no",
        "batch_id = original_batch_id AS same_batch",
        "cost AS amount",
    )


def resubmitted_batches(bill: DataFrame) -> DataFrame:
    """Find batches that contain the same multiset of charges as a batch with a lower ID.

    To avoid collecting its rows, each batch is fingerprinted by its row count and two independent sums of 64-bit row
    hashes. The sums are order-independent, account for duplicates and can be partially aggregated before the
    shuffle. The collision probability for two different batches is about 2**-128.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*map(isnull, CHARGE_KEY_COLUMNS), *CHARGE_KEY_COLUMNS]
    checksums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)"))
        for seed in (1, 2)
    )
    batches = facts.normalize_bill_keys(bill.filter("batch_id IS NOT NULL")).groupBy(
        "batch_id"
    )
    fingerprints = batches.agg(
        struct(count("*").alias("bills"), *checksums).alias("content")
    )
    duplicates = find_duplicate_values(fingerprints, "content", "batch_id").filter(
        "batch_id > first_id"
    )
    return duplicates.selectExpr(
        "batch_id", "first_id AS original_batch_id", "content.bills"
    )


def arrival_lag(bill: DataFrame, service: DataFrame) -> DataFrame:
    """Compute exact percentiles of arrival lag in days, and late bill totals, for each billing month.

    A bill is late if it arrives after its billing month. Percentiles are computed from a histogram with one row per
    month and lag, so its size is bounded by the date range.
    """
    is_late = month_start("received_at") > col("bill_month")
    histogram = (
        facts.with_bill_month(facts.get_priced_bills(bill, service))
        .groupBy(
            "bill_month", datediff(to_date("received_at"), "bill_date").alias("lag")
        )
        .agg(
            count("*").alias("bills"),
            count_if(is_late).alias("late_bills"),
            F.sum(when(is_late, col("cost"))).alias("late_amount"),
        )
    )
    month_window = Window.partitionBy("bill_month")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("bills").over(month_window.orderBy("lag")),
            "size": F.sum("bills").over(month_window),
        }
    )
    return cumulative_histogram.groupBy("bill_month").agg(
        F.sum("bills").alias("bills"),
        expr("min(lag) FILTER (WHERE 2 * reached >= size)").alias("median_lag"),
        expr("min(lag) FILTER (WHERE 100 * reached >= 99 * size)").alias("p99_lag"),
        F.max("lag").alias("max_lag"),
        F.sum("late_bills").alias("late_bills"),
        sum_money("late_amount").alias("late_amount"),
    )
