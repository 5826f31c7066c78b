"""Tests for the models: holdout accuracy against naive baselines, row coverage and data leakage past the cutoff."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from estate_analytics.functions.periods import shift_months
from estate_analytics.plans import facts
from estate_analytics.plans.predictions import churn, demand, jobs, suggestions, turnout
from estate_analytics.sources.raw import read_tables
from tests.brute_force import roc_auc, group_by_key
from tests.comparison import assert_same_rows, run_query, collect_sorted_rows
from tests.tables import NOON, make_small_portfolio, write_tables

OCTOBER = date(2023, 10, 1)
JULY = date(2023, 7, 1)
NEW_YEAR = date(2023, 1, 1)


@pytest.fixture(scope="module")
def many_kinds_dir(tmp_path_factory) -> str:
    """Write six household segments that differ only in 48 rare service kinds, alongside 260 more popular kinds."""
    rng, charges = random.Random(1), []
    for unit in range(300):
        *training_kinds, holdout_kind = rng.sample(
            [f"rare {unit % 6}-{n}" for n in range(8)], 5
        )
        charges += [
            (date(2022, 5, 1), f"A{unit}", kind) for kind in training_kinds * 15
        ]
        charges += [
            (date(2022, 5, 1), f"A{unit}", f"common {n}")
            for n in rng.sample(range(260), 45)
        ]
        charges.append((date(2023, 5, 1), f"A{unit}", holdout_kind))
    tables = {
        "apartment": [(f"A{unit}", 1, 1) for unit in range(300)],
        "service": [
            (kind, kind, None, None) for kind in sorted({kind for *_, kind in charges})
        ],
        "monthly_bill": [(n, *charge, 1, NOON) for n, charge in enumerate(charges)],
    }
    return write_tables(tmp_path_factory.mktemp("many_kinds"), tables)


def test_segmentation_uses_rare_service_kinds(spark, many_kinds_dir):
    rows = collect_sorted_rows(jobs.segment_apartments(spark, many_kinds_dir))
    label_segment_pairs = {(int(unit[1:]) % 6, segment) for unit, _, segment, _ in rows}
    assert (
        len(label_segment_pairs) <= 7
        and len({segment for _, segment in label_segment_pairs}) == 6
    )


def test_recommendations_use_rare_service_kinds(spark, many_kinds_dir):
    assert (
        sum(
            row[3]
            for row in collect_sorted_rows(
                jobs.recommend_services(spark, many_kinds_dir)
            )
        )
        > 100
    )


def test_churn_snapshots_cover_every_quarter_of_long_history(spark, tmp_path):
    rng = random.Random(1)
    billed_offsets = {months_ago for months_ago in range(-2, 150) if rng.random() < 0.7}
    bills = [
        (months_ago, shift_months(OCTOBER, -months_ago), "A101", "S01", 1, NOON)
        for months_ago in billed_offsets
    ]
    data_dir = write_tables(tmp_path, make_small_portfolio() | {"monthly_bill": bills})
    snapshots_df = churn._build_subscription_snapshots(
        *read_tables(spark, data_dir, *jobs.APARTMENT_BILLING_TABLES, "contractor"),
        OCTOBER,
    )
    assert collect_sorted_rows(snapshots_df.select("age", "tenure", "stopped")) == [
        (
            age,
            len(billed_offsets & set(range(age + 1, age + 13))),
            not billed_offsets & {age, age - 1, age - 2},
        )
        for age in range(0, 150, 3)
        if {age + 1, age + 2} <= billed_offsets
    ]


def test_demand_forecast_beats_previous_quarter_baseline(spark, filled_dir, sample_dir):
    rows = collect_sorted_rows(jobs.forecast_service_demand(spark, filled_dir))
    demand_sql = """
        SELECT building_id, kind, count(*) FILTER (bill_date BETWEEN '2023-07-01' AND '2023-09-30'),
               count(*) FILTER (bill_date BETWEEN '2023-10-01' AND '2023-12-31')
        FROM charges WHERE building_id IS NOT NULL AND kind IS NOT NULL
        GROUP BY ALL HAVING min(bill_date) < '2023-10-01'"""
    assert_same_rows([row[:4] for row in rows], run_query(filled_dir, demand_sql))
    previous, actual, forecast = np.array([row[2:] for row in rows]).T
    assert np.all(np.isfinite(forecast) & (forecast >= 0))
    if filled_dir == sample_dir:
        assert np.sum((forecast - actual) ** 2) <= 0.7 * np.sum(
            (previous - actual) ** 2
        )


def test_churn_scores_separate_churned_from_retained_subscriptions(
    spark, filled_dir, sample_dir
):
    rows = collect_sorted_rows(jobs.predict_service_churn(spark, filled_dir))
    active_subscriptions_sql = """
        SELECT apartment_no, service_id, count(*) FILTER (bill_date BETWEEN '2023-10-01' AND '2023-12-31') = 0
        FROM charges WHERE apartment_no IS NOT NULL AND service_id IS NOT NULL
        GROUP BY ALL HAVING bool_or(bill_month = '2023-08-01') AND bool_or(bill_month = '2023-09-01')"""
    assert_same_rows(
        [row[:3] for row in rows], run_query(filled_dir, active_subscriptions_sql)
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    if filled_dir == sample_dir:
        assert roc_auc(row[2:] for row in rows) >= 0.7


def test_turnout_prediction_beats_mean_baseline(spark, filled_dir, sample_dir):
    rows = collect_sorted_rows(jobs.predict_event_turnout(spark, filled_dir))
    turnout_sql = """
        SELECT e.event_day >= '2023-07-01', event_id, count(person_id)
        FROM typed_events e LEFT JOIN attendance USING (event_id) GROUP BY ALL"""
    by_period = group_by_key(
        (is_holdout, (event_id, count))
        for is_holdout, event_id, count in run_query(filled_dir, turnout_sql)
    )
    assert_same_rows([row[:2] for row in rows], by_period[True])
    actual, predicted = np.array([row[1:] for row in rows]).T
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    if filled_dir == sample_dir:
        training_mean = np.mean([count for _, count in by_period[False]])
        assert (
            np.abs(predicted - actual).mean()
            <= 0.7 * np.abs(training_mean - actual).mean()
        )


def load_service_usage(data_dir: str) -> tuple[dict, set, list]:
    """Return pre-2023 service kinds per apartment, holdout (apartment, kind) pairs, and kinds by pre-2023 popularity."""
    sql = "SELECT DISTINCT bill_date < '2023-01-01', apartment_no, kind FROM charges"
    pairs = group_by_key(
        (row[0], row[1:]) for row in run_query(data_dir, sql) if None not in row
    )
    apartment_counts = Counter(kind for _, kind in pairs[True])
    return (
        group_by_key(pairs[True]),
        set(pairs[False]),
        sorted(apartment_counts, key=lambda kind: (-apartment_counts[kind], kind)),
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    used_kinds, holdout_pairs, popular_kinds = load_service_usage(sample_dir)
    unused_kinds = {
        unit: [kind for kind in popular_kinds if kind not in kinds]
        for unit, kinds in used_kinds.items()
    }
    baseline_pairs = [
        (unit, kind) for unit, kinds in unused_kinds.items() for kind in kinds[:3]
    ]
    hits = sum(
        row[3]
        for row in collect_sorted_rows(jobs.recommend_services(spark, sample_dir))
    )
    assert hits >= 1.25 * len(holdout_pairs.intersection(baseline_pairs))


def test_recommends_unused_kinds_up_to_limit_for_each_apartment(spark, awkward_dir):
    used_kinds, holdout_pairs, popular_kinds = load_service_usage(awkward_dir)
    tables = read_tables(spark, awkward_dir, *jobs.APARTMENT_BILLING_TABLES)
    rows = collect_sorted_rows(suggestions.suggest_services(*tables, NEW_YEAR, count=7))
    expected_counts = {
        unit: min(7, len(popular_kinds) - len(used_kinds[unit]))
        for unit in sorted(used_kinds)
    }
    assert [row[:2] for row in rows] == [
        (unit, n + 1) for unit, count in expected_counts.items() for n in range(count)
    ]
    assert len({(unit, kind) for unit, _, kind, _ in rows}) == len(rows)
    for unit, _, kind, hit in rows:
        assert kind in popular_kinds and kind not in used_kinds[unit]
        assert hit == ((unit, kind) in holdout_pairs)


def test_segments_are_compact_with_exact_centroid_distances(spark, filled_dir):
    units, bill_counts, segments, distances = map(
        np.array, zip(*collect_sorted_rows(jobs.segment_apartments(spark, filled_dir)))
    )
    counts = Counter(
        row
        for row in run_query(filled_dir, "SELECT apartment_no, kind FROM charges")
        if None not in row
    )
    assert list(units) == sorted({unit for unit, _ in counts})
    kinds = sorted({kind for _, kind in counts})
    usage_matrix = np.array([[counts[unit, kind] for kind in kinds] for unit in units])
    assert list(bill_counts) == list(usage_matrix.sum(axis=1))
    profiles = usage_matrix / bill_counts[:, None]
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(units)), segments], abs=1e-7
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.97
    assert np.sum(distances**2) <= 0.75 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize(
    ("model", "others", "cutoff", "outcome"),
    [
        (demand.forecast_demand, ("apartment", "service"), OCTOBER, "actual_bills"),
        (
            churn.predict_churn,
            ("apartment", "service", "contractor"),
            OCTOBER,
            "stopped",
        ),
        (suggestions.suggest_services, ("apartment", "service"), NEW_YEAR, "taken"),
    ],
    ids=["demand", "churn", "suggestions"],
)
def test_bills_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, model, others, cutoff, outcome
):
    bill, *tables = read_tables(spark, awkward_dir, "monthly_bill", *others)
    pre_cutoff_df = bill.filter(col("bill_date") < cutoff)
    full_predictions, pre_cutoff_predictions = (
        collect_sorted_rows(model(bills_df, *tables, cutoff).drop(outcome))
        for bills_df in (bill, pre_cutoff_df)
    )
    assert full_predictions
    assert_same_rows(full_predictions, pre_cutoff_predictions)


def test_attendance_after_cutoff_does_not_leak_into_predictions(spark, awkward_dir):
    event, attendee = read_tables(
        spark, awkward_dir, "community_event", "event_attendee"
    )
    person, apartment = read_tables(spark, awkward_dir, "person", "apartment")
    attendance_df = facts.get_valid_attendance(
        attendee, person, event, "event_id", "event_date"
    )
    pre_cutoff_df = attendance_df.filter(col("event_date") < JULY).select(
        attendee.columns
    )
    full_predictions, pre_cutoff_predictions = (
        collect_sorted_rows(
            turnout.predict_turnout(event, attendees_df, person, apartment, JULY).drop(
                "attendees"
            )
        )
        for attendees_df in (attendee, pre_cutoff_df)
    )
    assert full_predictions
    assert_same_rows(full_predictions, pre_cutoff_predictions)
