"""Transformations shared across plans, such as bill pricing, event attendance and resident lookups.

Inputs may be raw or stored tables. Parent tables are assumed to have unique keys; no assumptions are made about
child tables. Spark prunes columns that a plan does not use, so each transformation keeps all available columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, make_dt_interval

from estate_analytics.functions.keys import (
    match_key,
    replace_with_join_keys,
    with_join_keys,
)
from estate_analytics.functions.money import sum_money
from estate_analytics.functions.parsing import parse_text_columns
from estate_analytics.functions.periods import month_start
from estate_analytics.model import COMMUNITY_EVENT
from estate_analytics.operators.joins import hint_hash_join, lookup_join
from estate_analytics.sources.workspace import materialize

PREAGGREGATED_COUNT_COLUMN = "_tallied"


def normalize_bill_keys(bill: DataFrame) -> DataFrame:
    """Replace the raw apartment and service IDs with the join keys ``apartment_key`` and ``service_key``."""
    return replace_with_join_keys(bill, "apartment_no", "service_id")


def preaggregate_bills(bill: DataFrame) -> DataFrame:
    """Pre-aggregate recurring monthly bills into one row per ``apartment_no`` and ``service_id``.

    The result can replace individual bills wherever they only feed :func:`count_bills` and :func:`sum_costs`.
    """
    return bill.groupBy("apartment_no", "service_id").agg(
        count("*").alias(PREAGGREGATED_COUNT_COLUMN)
    )


def count_bills(bills: DataFrame) -> Column:
    """Return an aggregate expression that counts individual or pre-aggregated bills."""
    return (
        F.sum(PREAGGREGATED_COUNT_COLUMN)
        if PREAGGREGATED_COUNT_COLUMN in bills.columns
        else count("*")
    )


def sum_costs(priced_bills: DataFrame) -> Column:
    """Return an aggregate expression that sums the ``cost`` of individual or pre-aggregated bills."""
    return sum_money(
        col("cost") * col(PREAGGREGATED_COUNT_COLUMN)
        if PREAGGREGATED_COUNT_COLUMN in priced_bills.columns
        else "cost"
    )


def with_bill_month(bills: DataFrame) -> DataFrame:
    """Drop bills with a null date and add ``bill_month``, the first day of the billing month."""
    return bills.filter("bill_date IS NOT NULL").withColumn(
        "bill_month", month_start("bill_date")
    )


def with_apartment_key(apartment: DataFrame) -> DataFrame:
    """Add the ``apartment_key`` join key."""
    return with_join_keys(apartment, "apartment_no")


def filter_apartments_with_building(
    apartment: DataFrame, building: DataFrame
) -> DataFrame:
    """Keep apartments whose building exists and add ``apartment_key``."""
    return lookup_join(
        with_apartment_key(apartment), building, "building_id", "left_semi"
    )


def with_service_keys(service: DataFrame) -> DataFrame:
    """Add ``service_key`` and ``kind``, the normalized service name shared across contractors."""
    return with_join_keys(service, "service_id").withColumn(
        "kind", match_key("service_name")
    )


def service_terms(
    service: DataFrame, contractor: DataFrame, how: str = "left"
) -> DataFrame:
    """Add service keys and the contractor's ``contractor_id`` and ``contract_end`` (null if unmatched by default)."""
    services = replace_with_join_keys(with_service_keys(service), "contractor_id")
    return lookup_join(
        services, with_join_keys(contractor, "contractor_id"), "contractor_key", how
    )


def terms_table(
    service: DataFrame, contractor: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Materialize ``service_key`` and ``columns`` from :func:`service_terms` for joining to individual bills.

    Spark can only estimate the size of a join result, and would shuffle all bills based on that estimate.
    Materializing provides accurate size statistics, so the table is broadcast whenever it is small enough.
    """
    return materialize(
        service_terms(service, contractor, how).select("service_key", *columns)
    )


def is_contract_active(day: Column | date) -> Column:
    """Return whether ``day`` is before the exclusive ``contract_end``. A null end date counts as inactive."""
    return coalesce(col("contract_end") > lit(day), lit(False))


def with_cost(rows: DataFrame, service: DataFrame) -> DataFrame:
    """Add the current ``cost`` of each row's ``service_key``, null if the service is unknown.

    Bills do not store an amount, so a price change applies retroactively to all historical bills.
    """
    return lookup_join(
        rows,
        hint_hash_join(with_service_keys(service).select("service_key", "cost")),
        "service_key",
        "left",
    )


def get_priced_bills(bill: DataFrame, service: DataFrame) -> DataFrame:
    """Return all bills with normalized join keys and their ``cost``."""
    return with_cost(normalize_bill_keys(bill), service)


def get_bills_with_service_type(bill: DataFrame, service: DataFrame) -> DataFrame:
    """Normalize bill keys and add the service ``kind``, dropping bills whose service is unknown or unnamed."""
    service_types = (
        with_service_keys(service)
        .filter("kind IS NOT NULL")
        .select("service_key", "kind")
    )
    return lookup_join(normalize_bill_keys(bill), service_types, "service_key")


def aggregate_by_apartment_month(bill: DataFrame, service: DataFrame) -> DataFrame:
    """Return the bill count and total ``amount`` per ``apartment_key`` and ``bill_month``."""
    grouped_bills = with_bill_month(get_priced_bills(bill, service)).groupBy(
        "apartment_key", "bill_month"
    )
    return grouped_bills.agg(
        count("*").alias("bills"), sum_money("cost").alias("amount")
    )


def aggregate_by_service_month(bills: DataFrame) -> DataFrame:
    """Count bills per ``service_key`` and ``bill_month``. The input must already have normalized join keys."""
    return (
        with_bill_month(bills)
        .groupBy("service_key", "bill_month")
        .agg(count("*").alias("bills"))
    )


def join_known_apartments(
    rows: DataFrame, apartment: DataFrame, *columns: str
) -> DataFrame:
    """Inner join to apartments on ``apartment_key``, adding the given apartment ``columns``."""
    return lookup_join(
        rows,
        hint_hash_join(with_apartment_key(apartment).select("apartment_key", *columns)),
        "apartment_key",
    )


def join_known_services(
    rows: DataFrame, service: DataFrame, *columns: str
) -> DataFrame:
    """Inner join to services on ``service_key``, adding the given service ``columns``."""
    return lookup_join(
        rows,
        hint_hash_join(with_service_keys(service).select("service_key", *columns)),
        "service_key",
    )


def filter_known_persons(rows: DataFrame, person: DataFrame) -> DataFrame:
    """Keep rows whose ``person_id`` exists in ``person``."""
    return lookup_join(rows, person.select("person_id"), "person_id", "left_semi")


def join_resident_apartments(
    person: DataFrame, apartment: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each person to their apartment's ``apartment_key``, ``apartment_no`` and ``building_id``."""
    apartments = with_apartment_key(apartment).select(
        "apartment_key", "apartment_no", "building_id"
    )
    return lookup_join(
        replace_with_join_keys(person, "apartment_no"), apartments, "apartment_key", how
    )


def normalize_events(event: DataFrame) -> DataFrame:
    """Parse the event date and time, and add ``event_key`` and ``starts_at`` (null unless both values parse)."""
    starts_at = col("event_date").cast("timestamp_ntz") + make_dt_interval(
        secs="event_time"
    )
    return with_join_keys(
        parse_text_columns(event, COMMUNITY_EVENT), "event_id"
    ).withColumn("starts_at", starts_at)


def get_distinct_attendee_pairs(attendee: DataFrame) -> DataFrame:
    """Return the distinct ``person_id`` and ``event_key`` pairs in the attendee table."""
    return (
        replace_with_join_keys(attendee, "event_id")
        .select("person_id", "event_key")
        .distinct()
    )


def get_valid_attendance(
    attendee: DataFrame, person: DataFrame, event: DataFrame, *columns: str
) -> DataFrame:
    """Return distinct attendee pairs whose person and event both exist, with the given event ``columns``."""
    events = normalize_events(event).select("event_key", *columns)
    return lookup_join(
        filter_known_persons(get_distinct_attendee_pairs(attendee), person),
        events,
        "event_key",
    )


def deduplicate_visits(visit: DataFrame) -> DataFrame:
    """Deduplicate the visit log. Rows that share a ``visit_id`` are assumed to be exact duplicates."""
    return visit.select("visit_id", "person_id", "visited_at").distinct()


def get_valid_visits(visit: DataFrame) -> DataFrame:
    """Return deduplicated visits with a non-null host and timestamp."""
    return deduplicate_visits(
        visit.filter("person_id IS NOT NULL AND visited_at IS NOT NULL")
    )
