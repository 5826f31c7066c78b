"""Detect hosts with anomalous guest visit patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    hour,
    lit,
    log,
    sqrt,
    stddev,
    struct,
    to_date,
    zeroifnull,
)

from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize

NIGHT_ENDS_AT_HOUR = 6
# Prior weight, in hosts, used to shrink each building's mean toward the portfolio mean.
PRIOR_HOSTS = 20
# Floor the standard deviation so one extra guest cannot produce a large z-score when variance is near zero.
MIN_STDDEV = 0.25
ANOMALY_THRESHOLD = 3.5


def score_hosts(visit: DataFrame, person: DataFrame, apartment: DataFrame) -> DataFrame:
    """Compute an anomaly score and the strongest signal for each known host with a timestamped visit.

    The signals are ``volume`` (high visit count), ``night`` (many days with visits before 06:00) and ``burst`` (a peak
    day far above the host's daily average). Each is a z-score against the host's building baseline, since typical
    activity varies by building (e.g. student housing vs. a retirement home). ``anomaly_score`` is the maximum of the
    three. A high score warrants review but is not conclusive.
    """
    residents = facts.join_resident_apartments(person, apartment, "left").select(
        "person_id", "building_id"
    )
    hosts = materialize(_aggregate_host_activity(visit).join(residents, "person_id"))
    night_rate = hosts.agg(F.sum("night_days") / F.sum("visits")).scalar()
    expected_nights = col("visits") * night_rate
    signals = {
        "volume": log("visits"),
        "night": _anscombe_transform(col("night_days"))
        - _anscombe_transform(expected_nights),
        "burst": log(expr("busiest_day_visits * active_days / visits")),
    }
    scored_hosts = _with_z_scores(hosts.withColumns(signals), list(signals))
    top_signal = greatest(
        *(expr(f"struct({name}_score AS score, '{name}' AS name)") for name in signals)
    )
    return scored_hosts.select(
        "person_id",
        "building_id",
        "visits",
        "night_days",
        "busiest_day_visits",
        *(f"{name}_score" for name in signals),
        top_signal["score"].alias("anomaly_score"),
        top_signal["name"].alias("main_signal"),
        (top_signal["score"] > ANOMALY_THRESHOLD).alias("flagged"),
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe square root transform to stabilize variance across small and large counts."""
    return sqrt(count + 3 / 8)


def _aggregate_host_activity(visit: DataFrame) -> DataFrame:
    daily_activity = (
        facts.get_valid_visits(visit)
        .groupBy("person_id", to_date("visited_at"))
        .agg(
            F.count("*").alias("visits"),
            bool_or(hour("visited_at") < NIGHT_ENDS_AT_HOUR).alias("at_night"),
        )
    )
    return daily_activity.groupBy("person_id").agg(
        F.sum("visits").alias("visits"),
        F.count("*").alias("active_days"),
        count_if("at_night").alias("night_days"),
        F.max("visits").alias("busiest_day_visits"),
    )


def _with_z_scores(hosts: DataFrame, signals: list[str]) -> DataFrame:
    """Add ``<signal>_score``, a z-score based on the smoothed building mean and the portfolio standard deviation."""
    moments = (
        struct(avg(name).alias("mean"), stddev(name).alias("spread")).alias(name)
        for name in signals
    )
    portfolio_stats = hosts.agg(struct(*moments)).scalar()
    sum_exprs = (F.sum(name).alias(f"{name}_sum") for name in signals)
    building_stats = hosts.groupBy("building_id").agg(
        F.count("*").alias("peers"), *sum_exprs
    )

    def compute_z_score(name: str) -> Column:
        smoothed_sum = zeroifnull(f"{name}_sum") + PRIOR_HOSTS * col(
            f"portfolio.{name}.mean"
        )
        smoothed_mean = smoothed_sum / (zeroifnull("peers") + PRIOR_HOSTS)
        return (col(name) - smoothed_mean) / greatest(
            f"portfolio.{name}.spread", lit(MIN_STDDEV)
        )

    hosts_with_stats = lookup_join(
        hosts, building_stats, "building_id", "left"
    ).withColumn("portfolio", portfolio_stats)
    return hosts_with_stats.withColumns(
        {f"{name}_score": compute_z_score(name) for name in signals}
    )
