"""Expiring contracts and replacements for services without an active contract."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit, zeroifnull

from estate_analytics.functions.money import as_total
from estate_analytics.operators.joins import lookup_join
from estate_analytics.operators.ordering import nearest_values
from estate_analytics.plans import facts


def expiring_contracts(
    contractor: DataFrame,
    service: DataFrame,
    bill: DataFrame,
    apartment: DataFrame,
    as_of: date,
    days: int = 90,
) -> DataFrame:
    """Return contracts ending within ``days``, with service counts and last calendar year's apartments and spend."""
    expiring = contractor.filter(
        col("contract_end").between(as_of + timedelta(1), as_of + timedelta(days))
    )
    services = facts.terms_table(
        service, expiring, "contractor_id", "cost", how="inner"
    )
    service_counts = services.groupBy("contractor_id").agg(count("*").alias("services"))
    last_year_bills = bill.filter(
        col("bill_date").between(
            date(as_of.year - 1, 1, 1), date(as_of.year - 1, 12, 31)
        )
    )
    usage = (
        facts.join_known_apartments(
            lookup_join(
                facts.normalize_bill_keys(last_year_bills), services, "service_key"
            ),
            apartment,
        )
        .groupBy("contractor_id")
        .agg(
            count_distinct("apartment_key").alias("apartments"),
            F.sum("cost").alias("amount"),
        )
    )
    return (
        expiring.join(service_counts, "contractor_id", "left")
        .join(usage, "contractor_id", "left")
        .select(
            "contractor_id",
            "contract_end",
            datediff("contract_end", lit(as_of)).alias("days_left"),
            zeroifnull("services").alias("services"),
            zeroifnull("apartments").alias("apartments"),
            as_total("amount").alias("amount_last_year"),
        )
    )


def find_replacement_services(
    service: DataFrame, contractor: DataFrame, as_of: date
) -> DataFrame:
    """Match each service without an active contract to the closest-priced active service of the same kind.

    Ties are broken by lowest cost, then lowest ID. The replacement is null if there is no cost or no candidate.
    """
    services = facts.service_terms(service, contractor)
    active = services.filter(facts.is_contract_active(as_of))
    inactive = services.filter(~facts.is_contract_active(as_of))
    candidates = active.groupBy("kind", "cost").agg(
        F.min("service_id").alias("replacement_id")
    )
    nearest_costs = nearest_values(inactive, candidates, "cost", within=["kind"])
    replacements = lookup_join(
        nearest_costs,
        candidates.withColumnRenamed("cost", "nearest"),
        ["kind", "nearest"],
    )
    return lookup_join(inactive, replacements, ["kind", "cost"], "left").selectExpr(
        "service_id", "cost", "replacement_id", "nearest AS replacement_cost"
    )
