"""Contractor billing: quarterly payables, apartment reach and audit sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
    year,
)

from estate_analytics.functions.money import sum_money
from estate_analytics.operators.joins import lookup_join
from estate_analytics.operators.ordering import rank_descending
from estate_analytics.operators.sampling import stratified_sample_exact
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize

# A sketch has 2**13 registers: about 8 kB at most, with a standard error near 1.2%.
HLL_LG_CONFIG_K = 13


def compute_quarterly_payables(
    bill: DataFrame, service: DataFrame, contractor: DataFrame
) -> DataFrame:
    """Return each contractor's billed amount, out-of-contract amount and rank by amount for each quarter."""
    terms = facts.terms_table(
        service, contractor, "contractor_id", "contract_end", "cost", how="inner"
    )
    by_service = (
        lookup_join(
            facts.with_bill_month(facts.normalize_bill_keys(bill)), terms, "service_key"
        )
        .groupBy(
            "contractor_id",
            trunc("bill_date", "quarter").alias("quarter_start"),
            "service_key",
            "cost",
        )
        .agg(
            count("*").alias("bills"),
            count_if(~facts.is_contract_active(col("bill_date"))).alias("uncovered"),
        )
    )
    by_quarter = by_service.groupBy("contractor_id", "quarter_start").agg(
        F.sum("bills").alias("bills"),
        count("*").alias("services"),
        sum_money(expr("bills * cost")).alias("amount"),
        sum_money(expr("uncovered * cost")).alias("uncovered_amount"),
    )
    return rank_descending(
        materialize(by_quarter), "amount", "amount_rank", within=["quarter_start"]
    )


def build_reach_sketches(
    bill: DataFrame, service: DataFrame, contractor: DataFrame
) -> DataFrame:
    """Return the exact bill count and a HyperLogLog ``sketch`` of billed apartments per contractor and year."""
    bills = facts.with_bill_month(
        facts.normalize_bill_keys(bill.filter("apartment_no IS NOT NULL"))
    )
    # Hash the key first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("apartment_key"), HLL_LG_CONFIG_K)
    return (
        lookup_join(
            bills,
            facts.terms_table(service, contractor, "contractor_id", how="inner"),
            "service_key",
        )
        .groupBy("contractor_id", year("bill_date").alias("bill_year"))
        .agg(count("*").alias("bills"), sketch.alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each contractor's yearly and cumulative distinct apartment counts from the sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("contractor_id").orderBy("bill_year")
    )
    return sketches.select(
        "contractor_id",
        "bill_year",
        "bills",
        hll_sketch_estimate("sketch").alias("apartments"),
        hll_sketch_estimate(cumulative_sketch).alias("apartments_to_date"),
    )


def sample_bills_for_audit(
    bill: DataFrame, service: DataFrame, contractor: DataFrame, one_in: int, seed: int
) -> DataFrame:
    """Draw a reproducible stratified sample of one in ``one_in`` bills, with at least one per contractor.

    ``weight`` is the sampling weight: the number of the contractor's bills that each sampled bill represents.
    """
    bills = facts.normalize_bill_keys(bill).select("receipt_no", "service_key")
    contractor_lookup = facts.service_terms(service, contractor, "inner").select(
        "service_key", "contractor_id"
    )
    service_counts = lookup_join(
        bills.groupBy("service_key").count(), contractor_lookup, "service_key"
    )
    stratum_sizes = service_counts.groupBy("contractor_id").agg(
        F.sum("count").alias("contractor_bills")
    )
    quotas = lookup_join(contractor_lookup, stratum_sizes, "contractor_id").withColumn(
        "quota", ceil(col("contractor_bills") / one_in)
    )
    population = lookup_join(bills, materialize(quotas), "service_key")
    sample = stratified_sample_exact(
        population,
        "receipt_no",
        ["contractor_id"],
        size="contractor_bills",
        quota="quota",
        seed=seed,
    )
    return sample.selectExpr(
        "receipt_no",
        "contractor_id",
        "contractor_bills",
        "contractor_bills / quota AS weight",
    )
