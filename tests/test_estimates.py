"""Tests comparing sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from estate_analytics.plans.billing import jobs as billing
from estate_analytics.plans.contractors import jobs as contractors
from estate_analytics.plans.guests import jobs as guests
from tests.brute_force import group_by_key
from tests.comparison import run_query, collect_sorted_rows
from tests.tables import NOON, write_tables


def test_contractor_reach_is_within_five_percent(spark, filled_dir):
    charges = run_query(
        filled_dir, "SELECT contractor_id, year(bill_date), apartment_key FROM charges"
    )
    history = group_by_key(
        (contractor, (year, unit))
        for contractor, year, unit in charges
        if None not in (contractor, year, unit)
    )
    estimates = collect_sorted_rows(
        contractors.approx_contractor_reach(spark, filled_dir)
    )
    assert {row[:2] for row in estimates} == {
        (contractor, year) for contractor, bills in history.items() for year, _ in bills
    }
    for contractor, year, bill_count, yearly_reach, cumulative_reach in estimates:
        units = [unit for bill_year, unit in history[contractor] if bill_year == year]
        cumulative_units = {
            unit for bill_year, unit in history[contractor] if bill_year <= year
        }
        assert bill_count == len(units)
        assert math.isclose(
            yearly_reach, len(set(units)), rel_tol=0.04
        ) and math.isclose(cumulative_reach, len(cumulative_units), rel_tol=0.04)


def test_active_hosts_are_within_five_percent(spark, filled_dir):
    visits = run_query(
        filled_dir, "SELECT CAST(visited_at AS DATE), person_id FROM visit_log"
    )
    hosts_by_day = group_by_key(visit for visit in visits if None not in visit)
    estimates = collect_sorted_rows(guests.approx_active_hosts(spark, filled_dir))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(hosts)) for day, hosts in hosts_by_day.items()
    )
    for day, _, daily_active, monthly_active in estimates:
        recent_hosts = {
            host
            for visit_day, hosts in hosts_by_day.items()
            if 0 <= (day - visit_day).days < 30
            for host in hosts
        }
        assert math.isclose(daily_active, len(set(hosts_by_day[day])), rel_tol=0.04)
        assert math.isclose(monthly_active, len(recent_hosts), rel_tol=0.04)


def test_spend_quantiles_are_observed_values_within_rank_error(spark, filled_dir):
    sql = "SELECT bill_month, sum(price) FROM charges WHERE apartment_no IS NOT NULL GROUP BY bill_month, apartment_no"
    amounts = group_by_key(sorted(row for row in run_query(filled_dir, sql) if row[0]))
    estimates = collect_sorted_rows(billing.approx_spend_quantiles(spark, filled_dir))
    assert [row[:2] for row in estimates] == [
        (month, len(values)) for month, values in amounts.items()
    ]
    for month, count, *quantile_estimates in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), quantile_estimates):
            ranks = range(
                bisect_left(amounts[month], estimate) + 1,
                bisect_right(amounts[month], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter({"hot": 40_000, "": 900, "edge": 250, "light": 120})
    counts.update({f"rare{n}": 1 + n % 3 for n in range(40_000)})
    keys = sorted(
        enumerate([*counts.elements(), None]), key=lambda item: item[0] * 7919 % 10_007
    )
    bills = [(n, None, None, key and key.upper(), 1, NOON) for n, key in keys]
    data_dir = write_tables(tmp_path, {"monthly_bill": bills})
    actual = collect_sorted_rows(billing.approx_heavy_services(spark, data_dir))
    assert [(key, total) for key, _, total in actual] == [
        (key, counts.total()) for key in ("", "edge", "hot")
    ]
    assert all(
        abs(estimate - counts[key]) <= 0.001 * total for key, estimate, total in actual
    )


def test_audit_sample_selects_one_percent_per_contractor(spark, filled_dir):
    contractor_by_receipt = dict(
        run_query(
            filled_dir,
            "SELECT receipt_no, contractor_id FROM charges WHERE contractor_id IS NOT NULL",
        )
    )
    bill_counts = Counter(contractor_by_receipt.values())
    sample = collect_sorted_rows(contractors.bill_audit_sample(spark, filled_dir))
    sample_sizes = {
        contractor: math.ceil(count / 100) for contractor, count in bill_counts.items()
    }
    assert (
        Counter(
            contractor_by_receipt[receipt_no]
            for receipt_no in {row[0] for row in sample}
        )
        == sample_sizes
    )
    assert sample == [
        (
            no,
            contractor_by_receipt[no],
            bill_counts[contractor_by_receipt[no]],
            bill_counts[contractor_by_receipt[no]]
            / sample_sizes[contractor_by_receipt[no]],
        )
        for no, *_ in sample
    ]
