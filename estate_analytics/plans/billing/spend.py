"""Spend by apartment, building and service type. Bills are valued at the current service price, or 0 if unpriced."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    month,
    percentile_approx,
    sequence,
    when,
    year,
    zeroifnull,
)

from estate_analytics.functions.money import as_total, share, sum_money
from estate_analytics.functions.periods import to_month_index
from estate_analytics.model import TOTAL_TYPE
from estate_analytics.operators.joins import lookup_join, union_all
from estate_analytics.operators.ordering import (
    exact_quantiles,
    rank_descending,
    top_n_per_group,
)
from estate_analytics.plans import facts
from estate_analytics.plans.reports.computed import with_service_total
from estate_analytics.sources.workspace import materialize

QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def build_monthly_statements(
    bill: DataFrame, apartment: DataFrame, service: DataFrame
) -> DataFrame:
    """Compute the bill count, amount and running total for each known apartment and billed month.

    The window runs over monthly aggregates, so its partition size is bounded by the number of months, not bills.
    """
    running_total = F.sum("amount").over(
        Window.partitionBy("apartment_key").orderBy("bill_month")
    )
    monthly_spend = facts.aggregate_by_apartment_month(bill, service).withColumn(
        "running_total", as_total(running_total)
    )
    statements = monthly_spend.join(
        facts.with_apartment_key(apartment), "apartment_key"
    )
    return statements.select(
        "apartment_no", "bill_month", "bills", "amount", "running_total"
    )


def build_building_rollup(
    bill: DataFrame, apartment: DataFrame, building: DataFrame, service: DataFrame
) -> DataFrame:
    """Roll up bills, billed apartments and amount at the ``month``, ``year``, ``building`` and ``total`` levels.

    Distinct counts are not additive, and Spark would expand every row once per level to compute them. Since each
    apartment belongs to one building, it is instead counted in its first billed month of each year, or of all time.
    """
    monthly_spend = materialize(
        _aggregate_by_building_month(bill, apartment, building, service)
    )
    group_cols = ("building_id", "bill_year", "bill_month")
    by_month = grouping("bill_month") == 0
    by_year = grouping("bill_year") == 0
    level = when(by_month, "month").when(by_year, "year").otherwise("building")
    apartment_count = (
        when(by_month, F.sum("in_month"))
        .when(by_year, F.sum("new_in_year"))
        .otherwise(F.sum("new"))
    )
    sum_aggs = (
        zeroifnull(F.sum("bills")).alias("bills"),
        sum_money("amount").alias("amount"),
    )
    subtotals = monthly_spend.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(level.alias("level"), apartment_count.alias("apartments"), *sum_aggs)
    # A rollup of empty input has no grand total row, so compute it in a separate aggregation.
    grand_total = monthly_spend.agg(
        lit("total").alias("level"),
        zeroifnull(F.sum("new")).alias("apartments"),
        *sum_aggs,
    )
    return union_all([subtotals, grand_total]).select(
        "level", *group_cols, "bills", "apartments", "amount"
    )


def _aggregate_by_building_month(
    bill: DataFrame, apartment: DataFrame, building: DataFrame, service: DataFrame
) -> DataFrame:
    apartment_buildings = facts.filter_apartments_with_building(
        apartment, building
    ).select("apartment_key", "building_id")
    previous_month = lag("bill_month").over(
        Window.partitionBy("apartment_key").orderBy("bill_month")
    )
    monthly_spend = facts.aggregate_by_apartment_month(bill, service).withColumn(
        "previous_year", year(previous_month)
    )
    return (
        monthly_spend.join(apartment_buildings, "apartment_key")
        .withColumns(
            {"bill_year": year("bill_month"), "bill_month": month("bill_month")}
        )
        .groupBy("building_id", "bill_year", "bill_month")
        .agg(
            F.sum("bills").alias("bills"),
            F.sum("amount").alias("amount"),
            count("*").alias("in_month"),
            count_if(expr("previous_year IS DISTINCT FROM bill_year")).alias(
                "new_in_year"
            ),
            count_if(isnull("previous_year")).alias("new"),
        )
    )


def rank_apartments_by_spend(
    apartment: DataFrame, bill: DataFrame, service: DataFrame
) -> DataFrame:
    """Rank every apartment by all-time spend, overall and within its building.

    ``cumulative_share`` is the fraction of total spend from apartments with an equal or better rank.
    """
    totals = materialize(
        with_service_total(
            apartment.select("apartment_no", "building_id"), bill, service
        )
    )
    ranked = rank_descending(
        totals, "service_total", "spend_rank", total_name="spend_so_far"
    )
    ranked = rank_descending(
        ranked, "service_total", "building_rank", within=["building_id"], among=totals
    )
    return ranked.select(
        *totals.columns,
        "spend_rank",
        when(isnotnull("building_id"), col("building_rank")).alias("building_rank"),
        share(col("spend_so_far"), totals.agg(F.sum("service_total")).scalar()).alias(
            "cumulative_share"
        ),
    )


def get_top_services(
    bill: DataFrame,
    apartment: DataFrame,
    building: DataFrame,
    service: DataFrame,
    limit: int = 3,
) -> DataFrame:
    """Return each building's priced services up to spend rank ``limit``, with their share of its spend."""
    apartment_buildings = facts.filter_apartments_with_building(
        apartment, building
    ).select("apartment_key", "building_id")
    bill_counts = (
        lookup_join(
            facts.normalize_bill_keys(bill), apartment_buildings, "apartment_key"
        )
        .groupBy("building_id", "service_key")
        .count()
    )
    service_spend = facts.join_known_services(
        bill_counts, service.filter("cost IS NOT NULL"), "service_id", "cost"
    ).select(
        "building_id",
        "service_id",
        col("count").alias("bills"),
        as_total(expr("count * cost")).alias("amount"),
    )
    top_services = top_n_per_group(
        service_spend, "amount", "spend_rank", within=["building_id"], limit=limit
    )
    building_totals = service_spend.groupBy("building_id").agg(
        F.sum("amount").alias("total")
    )
    return lookup_join(top_services, building_totals, "building_id").select(
        *top_services.columns, share(col("amount"), col("total")).alias("share")
    )


def compute_service_type_trend(bill: DataFrame, service: DataFrame) -> DataFrame:
    """Compute zero-filled monthly spend per service type, with a rolling 3-month total and year-over-year change."""
    service_months = facts.join_known_services(
        facts.aggregate_by_service_month(facts.normalize_bill_keys(bill)),
        service,
        "kind",
        "cost",
    )
    monthly_spend = (
        service_months.filter("kind IS NOT NULL")
        .groupBy("kind", col("bill_month").alias("billed_month"))
        .agg(
            F.sum("bills").alias("bills"),
            sum_money(expr("bills * cost")).alias("amount"),
        )
    )
    next_billed_month = lead("billed_month").over(
        Window.partitionBy("kind").orderBy("billed_month")
    )
    gap_filled = (
        monthly_spend.withColumn(
            "gap_end", coalesce(add_months(next_billed_month, -1), "billed_month")
        )
        .withColumn(
            "gap",
            explode(
                sequence(
                    lit(0), to_month_index("gap_end") - to_month_index("billed_month")
                )
            ),
        )
        .selectExpr(
            "kind",
            "add_months(billed_month, gap) AS bill_month",
            "if(gap = 0, bills, 0) AS bills",
            "if(gap = 0, amount, 0) AS amount",
        )
    )
    trend_window = Window.partitionBy("kind").orderBy("bill_month")
    return gap_filled.select(
        "*",
        as_total(F.sum("amount").over(trend_window.rowsBetween(-2, 0))).alias(
            "amount_3m"
        ),
        (col("amount") - lag("amount", 12).over(trend_window))
        .cast(TOTAL_TYPE)
        .alias("year_change"),
    )


def find_yearly_outliers(
    bill: DataFrame,
    apartment: DataFrame,
    building: DataFrame,
    service: DataFrame,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Find apartments whose yearly spend exceeds ``q3 + iqr_multiplier * IQR`` for their building and year."""
    group_cols = ["building_id", "bill_year"]
    yearly_spend = (
        facts.with_bill_month(facts.get_priced_bills(bill, service))
        .groupBy("apartment_key", year("bill_date").alias("bill_year"))
        .agg(sum_money("cost").alias("amount"))
    )
    spend_with_building = lookup_join(
        yearly_spend,
        facts.filter_apartments_with_building(apartment, building),
        "apartment_key",
    )
    amounts = materialize(
        spend_with_building.select("apartment_no", "bill_year", "building_id", "amount")
    )
    quartiles = exact_quantiles(
        amounts.groupBy(*group_cols, "amount").count(),
        "amount",
        "count",
        QUARTILES,
        within=group_cols,
    )
    upper_bound = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    return (
        lookup_join(amounts, quartiles, group_cols)
        .filter(col("amount") > upper_bound)
        .select(*amounts.columns, "q1", "q3")
    )


def estimate_spend_quantiles(
    bill: DataFrame, apartment: DataFrame, service: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate each month's p50, p90 and p99 spend across known apartments, using a mergeable sketch.

    The relative rank error is at most ``1 / accuracy``. The sketch uses floating point, so each estimate is mapped
    back to an exact amount from that month.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    monthly_spend = facts.join_known_apartments(
        facts.aggregate_by_apartment_month(bill, service), apartment
    )
    amounts = materialize(monthly_spend.select("bill_month", "amount"))
    amount_double = col("amount").cast("double")
    estimates = percentile_approx(
        amount_double, list(quantiles.values()), accuracy
    ).alias("estimates")
    exact_amounts = (
        F.max(when(amount_double == col("estimates")[i], col("amount"))).alias(name)
        for i, name in enumerate(quantiles)
    )
    # The estimates are safe to broadcast, with only one row per month.
    amounts_with_estimates = amounts.join(
        broadcast(amounts.groupBy("bill_month").agg(estimates)), "bill_month"
    )
    return amounts_with_estimates.groupBy("bill_month").agg(
        count("*").alias("apartments"), *exact_amounts
    )
