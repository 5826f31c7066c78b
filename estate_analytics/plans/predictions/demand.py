"""Forecast next quarter's bill count for each building and service type."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from estate_analytics.functions.periods import to_month_index
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize

# Candidate quarterly decay factors: low values track the latest quarter, high values approach the overall average.
DECAYS = (0.05, 0.5, 0.95)
BACKTEST_QUARTERS = (1, 2)
# Pseudocount added to the numerator and denominator of the seasonal ratio to keep it near 1 for rare service types.
SEASON_PRIOR = 10


def forecast_demand(
    bill: DataFrame, apartment: DataFrame, service: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast bill counts for the three months starting at ``cutoff``, which must be the first of a month.

    A single building has too few bills to estimate seasonality, so the forecast is top-down. Each service type's total
    is last quarter's count times the seasonal ratio between the same two quarters in earlier years. The total is
    allocated to buildings by their exponentially smoothed share. Subscriptions track the latest quarter while one-off
    work needs a long-term average, so each service type uses the decay factor with the lowest backtest error over the
    last two quarters.
    """
    if cutoff.day != 1:
        raise ValueError("the cutoff must be the first day of a month")
    bills = facts.join_known_apartments(
        facts.with_bill_month(facts.get_bills_with_service_type(bill, service)),
        apartment,
        "building_id",
    )
    # Age is the lag in quarters: 0 for the forecast quarter, 1 for the previous quarter, and so on.
    age = ceil((to_month_index(lit(cutoff)) - to_month_index("bill_month")) / 3).alias(
        "age"
    )
    counts = (
        bills.filter("building_id IS NOT NULL")
        .groupBy("building_id", "kind", age)
        .agg(count("*").alias("bills"))
    )
    counts = materialize(counts.filter("age >= 0"))

    building_history = counts.groupBy("building_id", "kind").agg(
        _aggregate_history().alias("own"),
        _bills_at_lag(0).alias("actual_bills"),
        F.max("age").alias("oldest"),
    )
    service_type_counts = counts.groupBy("kind", "age").agg(
        F.sum("bills").alias("bills")
    )
    joined_df = lookup_join(
        building_history.filter("oldest > 0"),
        _forecast_by_service_type(service_type_counts),
        "kind",
    )
    backtest_errors = (
        struct(F.sum(_backtest_error(i)).alias("error"), lit(i).alias("decay"))
        for i in range(len(DECAYS))
    )
    best_decays = joined_df.groupBy("kind").agg(
        least(*backtest_errors)["decay"].alias("decay")
    )
    share = array(*(_building_share(i, 0) for i in range(len(DECAYS))))[col("decay")]
    return lookup_join(joined_df, best_decays, "kind", "left").select(
        "building_id",
        "kind",
        col("own.bills_1").alias("previous_bills"),
        "actual_bills",
        (share * col("expected")).alias("forecast_bills"),
    )


def _bills_at_lag(lag: int) -> Column:
    return expr(f"sum(if(age = {lag}, bills, 0))")


def _smoothed_bills(decay: float, target_lag: int) -> Column:
    return expr(
        f"sum(if(age > {target_lag}, bills * pow({decay}, age - {target_lag}), 0))"
    )


def _aggregate_history() -> Column:
    """Aggregate each backtest quarter's bill count and the smoothed levels before each backtest or forecast quarter."""
    levels = (
        _smoothed_bills(decay, lag).alias(f"level_{i}_{lag}")
        for i, decay in enumerate(DECAYS)
        for lag in (0, *BACKTEST_QUARTERS)
    )
    return struct(
        *(_bills_at_lag(lag).alias(f"bills_{lag}") for lag in BACKTEST_QUARTERS),
        *levels,
    )


def _forecast_by_service_type(service_type_counts: DataFrame) -> DataFrame:
    """Return each service type's history across buildings (``all``) and its forecast bill count (``expected``)."""
    age = col("age")
    bills = col("bills")
    max_age = col("oldest")
    same_quarter_bills = F.sum(
        when((age >= 4) & (age % 4 == 0) & (age < max_age), bills)
    )
    preceding_quarter_bills = F.sum(when((age >= 5) & (age % 4 == 1), bills))
    seasonal_ratio = (zeroifnull(same_quarter_bills) + SEASON_PRIOR) / (
        zeroifnull(preceding_quarter_bills) + SEASON_PRIOR
    )
    with_max_age_df = service_type_counts.withColumn(
        "oldest", F.max(age).over(Window.partitionBy("kind"))
    )
    return with_max_age_df.groupBy("kind").agg(
        _aggregate_history().alias("all"),
        (_bills_at_lag(1) * seasonal_ratio).alias("expected"),
    )


def _building_share(decay_index: int, target_lag: int) -> Column:
    return zeroifnull(
        try_divide(
            f"own.level_{decay_index}_{target_lag}",
            f"all.level_{decay_index}_{target_lag}",
        )
    )


def _backtest_error(decay_index: int) -> Column:
    errors = (
        _building_share(decay_index, lag) * col(f"all.bills_{lag}")
        - col(f"own.bills_{lag}")
        for lag in BACKTEST_QUARTERS
    )
    return sum(error * error for error in errors)
