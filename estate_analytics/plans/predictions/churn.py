"""Predict which active subscriptions will churn in the next quarter."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    last_day,
    lit,
    log,
    month,
    sequence,
)

from estate_analytics.functions.bitsets import bitset_agg, count_members
from estate_analytics.functions.periods import to_month_index, shift_months
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.plans.predictions.features import (
    to_feature_vector,
    linear_score,
    with_target_encoding,
)
from estate_analytics.sources.workspace import materialize

HORIZON_MONTHS = 3
TENURE_MONTHS = 12
# History is split into blocks of months, sized so that a block plus its one-year lookback fits in one bitset.
BLOCK_MONTHS = 48
PRIOR_ROWS = 10


def predict_churn(
    bill: DataFrame,
    apartment: DataFrame,
    service: DataFrame,
    contractor: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Score each apartment-service pair billed in both months before ``cutoff``, which must be the first of a month.

    ``stopped`` is true if there is no bill in the next three months, and ``stop_probability`` predicts it. A logistic
    regression is trained on snapshots from all earlier quarter ends, where the label is known. Its features cover the
    service type's seasonal churn rate, subscription tenure and contract expiry.
    """
    if cutoff.day != 1:
        raise ValueError("the cutoff must be the first day of a month")
    snapshots = materialize(
        _build_subscription_snapshots(bill, apartment, service, contractor, cutoff)
    )
    train_df = snapshots.filter("age > 0").withColumn(
        "label", col("stopped").cast("int")
    )
    train_count, churn_count = train_df.agg(count("*"), count_if("stopped")).first()
    base_rate = lit((churn_count + 1) / (train_count + 2))
    encoded_df = with_target_encoding(
        snapshots, train_df, ["kind"], "kind_rate", prior=base_rate, weight=PRIOR_ROWS
    )
    encoded_df = with_target_encoding(
        encoded_df,
        train_df,
        ["kind", "season"],
        "rate",
        prior=col("kind_rate"),
        weight=PRIOR_ROWS,
    )
    probability = (
        _fit_churn_model(encoded_df.filter("age > 0"))
        if 0 < churn_count < train_count
        else base_rate
    )
    return encoded_df.filter("age = 0").select(
        "apartment_no", "service_id", "stopped", probability.alias("stop_probability")
    )


def _build_subscription_snapshots(
    bill: DataFrame,
    apartment: DataFrame,
    service: DataFrame,
    contractor: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return one row per active subscription at each quarter end, ``age`` months before the cutoff."""
    horizon_end = shift_months(cutoff, HORIZON_MONTHS)
    months_back = to_month_index(lit(horizon_end)) - 1 - to_month_index("bill_date")
    latest_block = floor(greatest(months_back - TENURE_MONTHS, lit(0)) / BLOCK_MONTHS)
    subscriptions = (
        facts.normalize_bill_keys(bill.filter(col("bill_date") < horizon_end))
        .withColumn(
            "block", explode(sequence(latest_block, floor(months_back / BLOCK_MONTHS)))
        )
        .groupBy("apartment_key", "service_key", "block")
        .agg(bitset_agg(months_back - col("block") * BLOCK_MONTHS).alias("months"))
    )
    age, offset = col("age"), col("offset")

    def count_billed_months(lookback_months: int) -> Column:
        return count_members("months", offset + HORIZON_MONTHS, range(lookback_months))

    active_df = (
        subscriptions.withColumn(
            "offset", explode(lit(list(range(0, BLOCK_MONTHS, HORIZON_MONTHS))))
        )
        .filter(count_billed_months(2) == 2)
        .withColumn("age", (col("block") * BLOCK_MONTHS + offset).cast("int"))
    )
    with_apartment_df = facts.join_known_apartments(
        active_df, apartment, "apartment_no"
    )
    next_month = add_months(lit(cutoff), -age)
    return lookup_join(
        with_apartment_df, facts.service_terms(service, contractor), "service_key"
    ).select(
        "apartment_no",
        "service_id",
        "kind",
        "age",
        (count_billed_months(4) == 4).alias("regular"),
        count_billed_months(TENURE_MONTHS).alias("tenure"),
        month(next_month).alias("season"),
        coalesce(col("contract_end") <= last_day(next_month), lit(False)).alias(
            "contract_over"
        ),
        (count_members("months", offset, range(HORIZON_MONTHS)) == 0).alias("stopped"),
    )


def _fit_churn_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression.

    Identical examples are first aggregated into weighted rows to keep the solver's input small.
    """
    features = [
        expr("ln(rate / (1 - rate))"),
        log("tenure"),
        col("regular"),
        col("contract_over"),
    ]
    weighted_df = train_df.groupBy(
        "rate", "tenure", "regular", "contract_over", "stopped"
    ).count()
    examples = weighted_df.select(
        to_feature_vector(features), col("stopped").cast("int").alias("label"), "count"
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
    ).fit(examples)
    return 1 / (1 + exp(-linear_score(features, model)))
