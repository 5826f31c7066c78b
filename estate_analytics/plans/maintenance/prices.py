"""Maintain the price table. Bills store no amount, so a price change reprices the entire bill history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, zeroifnull

from estate_analytics.functions.keys import replace_with_join_keys, with_join_keys
from estate_analytics.functions.money import as_total
from estate_analytics.model import PRICE_TYPE
from estate_analytics.operators.integrity import find_key_violations
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.sources.database import Database
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.stored import SnapshotTable
from estate_analytics.sources.workspace import materialize


def get_price_table(folder: Folder) -> SnapshotTable:
    """Return the snapshot table that holds one price per service."""
    return SnapshotTable(
        folder, f"service_key string, service_id string, cost {PRICE_TYPE}"
    )


def initialize_prices(price_table: SnapshotTable, service: DataFrame) -> None:
    """Overwrite the price table with the current service costs."""
    price_table.replace(with_join_keys(service, "service_id"))


def merge_prices(price_table: SnapshotTable, changes: DataFrame) -> None:
    """Upsert ``service_id`` and ``cost`` rows, leaving all other prices unchanged.

    The merge is idempotent because ``changes`` holds absolute prices rather than deltas. Existing services keep the
    stored spelling of their ``service_id``.
    """
    _require_unique(changes)
    existing_ids = price_table.read().selectExpr(
        "service_key", "service_id AS stored_id"
    )
    updates_df = with_join_keys(changes, "service_id").join(
        existing_ids, "service_key", "left"
    )
    columns = (
        "service_key",
        "coalesce(stored_id, service_id) AS service_id",
        f"CAST(cost AS {PRICE_TYPE}) AS cost",
    )
    price_table.upsert(updates_df.selectExpr(*columns), "service_key")


def update_prices(database: Database, changes: DataFrame) -> None:
    """Update the ``cost`` of the given services in a loaded database. All of its views reflect the new prices.

    Raises:
        ValueError: If a service is unknown or duplicated, or a price is missing. The database is left unchanged.
    """
    _require_unique(changes)
    service = with_join_keys(database.read("service"), "service_id")
    updates_df = replace_with_join_keys(changes, "service_id").selectExpr(
        "service_key", f"try_cast(cost AS {PRICE_TYPE}) AS new_cost"
    )
    joined_df = updates_df.join(service, "service_key", "left")
    if not joined_df.filter("service_id IS NULL OR new_cost IS NULL").isEmpty():
        raise ValueError("a price list must name stored services, each with a price")
    repriced_df = service.join(updates_df, "service_key", "left").withColumn(
        "cost", coalesce("new_cost", "cost")
    )
    database.replace("service", repriced_df)


def _require_unique(changes: DataFrame) -> None:
    if not find_key_violations(changes, ["service_id"]).isEmpty():
        raise ValueError("a price list must name each of its services exactly once")


def reprice(
    price_table: SnapshotTable,
    changes: DataFrame,
    bill: DataFrame,
    apartment: DataFrame,
) -> DataFrame:
    """Merge price changes and return each apartment's all-time totals before and after, and its repriced bill count."""
    previous_prices = price_table.read().selectExpr(
        "service_key", "cost AS cost_before"
    )
    merge_prices(price_table, changes)
    updated_keys = replace_with_join_keys(changes, "service_id").selectExpr(
        "service_key", "true AS listed"
    )
    price_comparison = materialize(
        price_table.read()
        .join(previous_prices, "service_key", "left")
        .join(updated_keys, "service_key", "left")
    )
    totals = (
        lookup_join(
            facts.normalize_bill_keys(bill), price_comparison, "service_key", "left"
        )
        .groupBy("apartment_key")
        .agg(
            F.sum("cost_before").alias("before"),
            F.sum("cost").alias("after"),
            count("listed").alias("repriced"),
        )
    )
    return (
        facts.with_apartment_key(apartment)
        .join(totals, "apartment_key", "left")
        .select(
            "apartment_no",
            as_total("before").alias("total_before"),
            as_total("after").alias("total_after"),
            zeroifnull("repriced").alias("repriced_bills"),
        )
    )
