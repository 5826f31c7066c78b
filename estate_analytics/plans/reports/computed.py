"""Computed columns, which are derived from other tables at read time and never stored."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from estate_analytics.functions.keys import match_key, with_join_keys
from estate_analytics.functions.money import as_total, sum_money
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.sources.database import Database
from estate_analytics.sources.workspace import materialize


def compute_apartment_totals(bill: DataFrame, service: DataFrame) -> DataFrame:
    """Compute the all-time ``service_total`` per ``apartment_key``, including orphans. Bills may be pre-aggregated."""
    priced_bills = facts.get_priced_bills(bill, service)
    return priced_bills.groupBy("apartment_key").agg(
        facts.sum_costs(priced_bills).alias("service_total")
    )


def with_service_total(
    rows: DataFrame,
    bill: DataFrame,
    service: DataFrame,
    *,
    costs: DataFrame | None = None
) -> DataFrame:
    """Add ``service_total``, the all-time spend of each row's ``apartment_no``, defaulting to 0.

    Pass the result of :func:`compute_apartment_totals` as ``costs`` to avoid recomputing it.
    """
    costs = compute_apartment_totals(bill, service) if costs is None else costs
    joined = lookup_join(
        with_join_keys(rows, "apartment_no"), costs, "apartment_key", "left"
    )
    return joined.select(
        *rows.columns, as_total("service_total").alias("service_total")
    )


def with_total_amount(rows: DataFrame, service: DataFrame) -> DataFrame:
    """Add ``total_amount``, the current price of each row's ``service_id``. A missing price gives null, not 0."""
    priced_rows = facts.with_cost(with_join_keys(rows, "service_id"), service)
    return priced_rows.select(*rows.columns, col("cost").alias("total_amount"))


def get_service_status(
    service: DataFrame, contractor: DataFrame, as_of: date
) -> DataFrame:
    """Return every service with its contractor, if known, and an ``is_active`` flag for its contract on ``as_of``."""
    terms = facts.service_terms(service, contractor)
    return terms.select(
        "service_id",
        "contractor_id",
        "contract_end",
        facts.is_contract_active(as_of).alias("is_active"),
    )


def read_with_computed(database: Database, table_name: str) -> DataFrame:
    """Read a stored table and add its computed columns."""
    rows = database.read(table_name)
    if table_name == "apartment":
        return with_service_total(
            rows, database.read("monthly_bill"), database.read("service")
        )
    if table_name == "monthly_bill":
        return with_total_amount(rows, database.read("service"))
    return rows


def get_apartment_bills(
    bill: DataFrame, service: DataFrame, apartment_no: str
) -> DataFrame:
    """Return one apartment's bills with their ``cost``, and their sum as ``apartment_total`` on every row.

    The sum uses a scalar subquery because a window would move a potentially large bill history into one partition.
    """
    output_cols = ("receipt_no", "bill_date", "service_id", "cost")
    apartment_bills = bill.filter(
        match_key("apartment_no") == match_key(lit(apartment_no))
    )
    priced_bills = materialize(
        facts.with_cost(with_join_keys(apartment_bills, "service_id"), service).select(
            *output_cols
        )
    )
    total = priced_bills.agg(sum_money("cost")).scalar()
    return priced_bills.withColumn("apartment_total", total)


def read_apartment_bills(database: Database, apartment_no: str) -> DataFrame:
    """Read the stored bills for ``apartment_no``, ignoring case and padding.

    Stored bills use the canonical key from the apartment table, so an equality filter is pushed down to the Parquet
    scan and skips nearly all of the sorted history. Only an unknown apartment number requires a full scan.
    """
    matches_apartment = match_key("apartment_no") == match_key(lit(apartment_no))
    apartment_row = database.read("apartment").filter(matches_apartment).first()
    return database.read("monthly_bill").filter(
        col("apartment_no") == apartment_row["apartment_no"]
        if apartment_row
        else matches_apartment
    )
