"""The four standard reports. The two ranking reports accept individual or pre-aggregated bills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from estate_analytics.model import TOTAL_TYPE
from estate_analytics.operators.counting import sorted_lookup_join
from estate_analytics.operators.joins import hint_hash_join, lookup_join
from estate_analytics.operators.ordering import rank_descending
from estate_analytics.plans import facts
from estate_analytics.plans.reports.computed import compute_apartment_totals
from estate_analytics.sources.workspace import materialize

SERVICE_COLUMNS = ("service_id", "service_name", "contractor_id")


def monthly_bill_details(
    bill: DataFrame,
    apartment: DataFrame,
    service: DataFrame,
    contractor: DataFrame,
    *,
    costs: DataFrame | None = None,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return one row per bill whose apartment, service and contractor exist, even if the contract has expired.

    ``total_so_far`` is the apartment's all-time total, repeated on each of its rows; for a running total see
    the monthly statements.

    Passing precomputed apartment totals (``costs``) or pre-aggregated bill counts (``tally``) saves one bill scan each.
    """
    costs = compute_apartment_totals(bill, service) if costs is None else costs
    bill_counts = (
        None
        if tally is None
        else facts.normalize_bill_keys(tally).withColumnRenamed(
            facts.PREAGGREGATED_COUNT_COLUMN, "count"
        )
    )
    apartment_totals = materialize(
        facts.join_known_apartments(costs, apartment, "apartment_no")
    )
    terms = facts.terms_table(
        service, contractor, *SERVICE_COLUMNS, "cost", "contract_end", how="inner"
    )
    bills_with_totals = sorted_lookup_join(
        facts.normalize_bill_keys(bill), apartment_totals, "apartment_key", bill_counts
    )
    return lookup_join(bills_with_totals, hint_hash_join(terms), "service_key").select(
        "receipt_no",
        "bill_date",
        "cost",
        "apartment_no",
        col("service_total").alias("total_so_far"),
        *SERVICE_COLUMNS,
        "contract_end",
    )


def highest_spending(
    bill: DataFrame, apartment: DataFrame, service: DataFrame
) -> DataFrame:
    """Rank the services billed to known apartments by total spend. Ties share a rank."""
    service_usage = _count_service_usage(
        facts.join_known_apartments(facts.normalize_bill_keys(bill), apartment), service
    )
    service_spend = service_usage.withColumn(
        "total_amount", (col("times_used") * col("cost")).cast(TOTAL_TYPE)
    )
    ranked = rank_descending(service_spend, "total_amount", "spend_rank")
    return ranked.select(*SERVICE_COLUMNS, "total_amount", "times_used", "spend_rank")


def service_frequency(bill: DataFrame, service: DataFrame) -> DataFrame:
    """Rank billed services by bill count, including bills for unknown apartments."""
    ranked = rank_descending(
        _count_service_usage(facts.normalize_bill_keys(bill), service),
        "times_used",
        "frequency_rank",
    )
    return ranked.select(*SERVICE_COLUMNS, "times_used", "frequency_rank")


def _count_service_usage(bills: DataFrame, service: DataFrame) -> DataFrame:
    """Count bills per service, then join the service table. Each service has one price, so no per-bill join is needed."""
    bill_counts = bills.groupBy("service_key").agg(
        facts.count_bills(bills).alias("times_used")
    )
    return facts.join_known_services(bill_counts, service, *SERVICE_COLUMNS, "cost")


def event_attendance(
    attendee: DataFrame, person: DataFrame, event: DataFrame, apartment: DataFrame
) -> DataFrame:
    """Return one row per attendee and event where the attendee's apartment and the event's organiser exist.

    The output omits the event ID, so different events can produce identical rows. These are not deduplicated.
    """
    organizers = person.select(
        col("person_id").alias("organizer_id"), col("person_name").alias("organizer")
    )
    events = lookup_join(facts.normalize_events(event), organizers, "organizer_id")
    attendees = lookup_join(
        facts.get_distinct_attendee_pairs(attendee),
        facts.join_resident_apartments(person, apartment),
        "person_id",
    )
    return lookup_join(attendees, events, "event_key").select(
        "person_id",
        col("person_name").alias("attendee_name"),
        "apartment_no",
        "event_name",
        "event_date",
        "location",
        "organizer",
    )
