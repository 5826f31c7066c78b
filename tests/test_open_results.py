"""Tests for jobs with no SQL equivalent, using brute-force references, invariants and synthetic patterns."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

from estate_analytics.plans.billing import jobs as billing
from estate_analytics.plans.community import jobs as community
from estate_analytics.plans.contractors import jobs as contractors
from estate_analytics.plans.contractors.visits import plan_visits
from estate_analytics.plans.facilities import jobs as facilities
from estate_analytics.plans.guests import jobs as guests
from estate_analytics.plans.residents import jobs as residents
from tests.brute_force import edit_distance, group_by_key
from tests.comparison import (
    assert_same_rows,
    physical_plan,
    run_query,
    collect_sorted_rows,
)
from tests.tables import NOON, TODAY, make_df, make_small_portfolio, write_tables


def test_similar_resident_names_match_brute_force(spark, awkward_dir):
    sql = """
        SELECT known_building_id, person_id, lower(rtrim(person_name, ' ')) AS name, apartment_no
        FROM persons WHERE known_building_id IS NOT NULL AND name <> ''"""
    pairs = [
        (a[1], b[1], a[0], edit_distance(a[2], b[2]), a[3] == b[3])
        for a, b in combinations(sorted(run_query(awkward_dir, sql)), 2)
        if a[0] == b[0]
    ]
    expected = [pair for pair in pairs if pair[3] <= 2]
    assert {pair[3] for pair in expected} == {0, 1, 2}
    assert_same_rows(
        collect_sorted_rows(residents.similar_resident_names(spark, awkward_dir)),
        expected,
    )


def test_room_packing_uses_minimum_rooms_without_overlaps(spark, filled_dir):
    rows = collect_sorted_rows(facilities.room_schedule_packing(spark, filled_dir))
    slots = run_query(
        filled_dir,
        "SELECT building_id, room, opens, closes FROM slots WHERE opens < closes",
    )
    assert_same_rows([row[:4] for row in rows], slots)
    for assignments in group_by_key((row[0], row[2:]) for row in rows).values():
        max_concurrent = max(
            sum(start <= ts < end for start, end, *_ in assignments)
            for ts, *_ in assignments
        )
        assert all(
            rooms_needed == max_concurrent and 1 <= room <= rooms_needed
            for *_, rooms_needed, room in assignments
        )
        for intervals in group_by_key(
            (room, (start, end)) for start, end, _, room in assignments
        ).values():
            assert all(
                earlier[1] <= later[0] for earlier, later in pairwise(sorted(intervals))
            )


def test_visit_plan_covers_all_demand_within_contracts_and_shifts(spark, filled_dir):
    plan = collect_sorted_rows(
        contractors.optimize_contractor_schedule(spark, filled_dir, jobs_per_shift=3)
    )
    sql = """
        SELECT contractor_id, building_id, count(*) FROM charges
        WHERE bill_date BETWEEN '2023-10-01' AND '2023-12-31'
          AND known_building_id IS NOT NULL AND contractor_id IS NOT NULL
        GROUP BY ALL"""
    planned_jobs = group_by_key(
        ((contractor, building), jobs) for contractor, _, _, building, jobs in plan
    )
    bill_counts = {row[:2]: row[2] for row in run_query(filled_dir, sql)}
    assert set(planned_jobs) <= set(bill_counts) and all(
        abs(sum(planned_jobs[site]) - count / 3) < 1
        for site, count in bill_counts.items()
    )
    for contractor, counts in group_by_key(
        (contractor, count) for (contractor, _), count in bill_counts.items()
    ).items():
        assert sum(row[4] for row in plan if row[0] == contractor) == math.ceil(
            sum(counts) / 3
        )
    contract_ends = dict(run_query(filled_dir, "FROM contractor"))
    weekdays = [
        day for day in (TODAY + timedelta(n) for n in range(28)) if day.weekday() < 5
    ]
    for contractor, visits in group_by_key((row[0], row[1:]) for row in plan).items():
        available_days = [
            day
            for day in weekdays
            if contract_ends[contractor] and day < contract_ends[contractor]
        ]
        shifts = group_by_key(((day, crew), jobs) for day, crew, _, jobs in visits)
        loads = {shift: sum(jobs) for shift, jobs in shifts.items()}
        if not available_days:
            assert list(loads) == [(None, None)]
            continue
        assert all(
            day in available_days and load <= 3 for (day, _), load in loads.items()
        )
        trips = group_by_key((building, jobs) for *_, building, jobs in visits).values()
        assert all(len(jobs) == math.ceil(sum(jobs) / 3) for jobs in trips)
        # A shift holds three jobs, so two visits with two or more jobs each cannot share a shift.
        assert len(loads) == max(
            math.ceil(sum(loads.values()) / 3), sum(jobs > 1 for *_, jobs in visits)
        )
        assert max(crew for _, crew in loads) == math.ceil(
            len(loads) / len(available_days)
        )


def test_short_contract_requires_more_crews(spark):
    schema = "contractor_id string, contract_end date, building_id bigint, jobs bigint"
    demand_df = make_df(spark, schema, [("F", date(2024, 1, 2), 1, 20)])
    assert collect_sorted_rows(plan_visits(demand_df, TODAY)) == [
        ("F", TODAY, 1, 1, 8),
        ("F", TODAY, 2, 1, 8),
        ("F", TODAY, 3, 1, 4),
    ]


def test_bin_packing_is_near_optimal_without_splitting_short_visits(spark):
    rng = random.Random(5)
    sites = [
        ("F", date(2025, 1, 1), building, rng.randint(1, 7)) for building in range(900)
    ]
    schema = "contractor_id string, contract_end date, building_id bigint, jobs bigint"
    plan = collect_sorted_rows(plan_visits(make_df(spark, schema, sites), TODAY))
    assert sorted(row[3:] for row in plan) == [site[2:] for site in sites]
    loads = list(map(sum, group_by_key((row[1:3], row[4]) for row in plan).values()))
    assert max(loads) == 8 and len(loads) <= 1.05 * sum(loads) / 8


def test_routes_are_feasible_and_reduce_travel_time(spark, sample_dir):
    sql = """
        SELECT order_id, contract_end, b.x_m - d.x_m, b.y_m - d.y_m,
               if(least(work_minutes, crew_size) > 0, ceil(work_minutes / crew_size), NULL)
        FROM work_order o
        LEFT JOIN apartment a ON lower(rtrim(o.apartment_no, ' ')) = lower(rtrim(a.apartment_no, ' '))
        LEFT JOIN building_site b USING (building_id)
        LEFT JOIN services s ON lower(rtrim(o.service_id, ' ')) = lower(rtrim(s.service_id, ' '))
        LEFT JOIN contractor_depot d ON lower(rtrim(s.contractor_id, ' ')) = lower(rtrim(d.contractor_id, ' '))"""
    orders = {order_id: details for order_id, *details in run_query(sample_dir, sql)}
    plan = collect_sorted_rows(contractors.route_work_orders(spark, sample_dir))

    def get_travel_minutes(origin: list, destination: list) -> int:
        return math.ceil(math.dist(origin, destination) / 500)

    def is_feasible(end_date: date, dx: int, dy: int, minutes: int) -> bool:
        is_complete = None not in (end_date, dx, dy, minutes)
        return (
            is_complete
            and end_date > TODAY
            and 2 * get_travel_minutes([0, 0], [dx, dy]) + minutes <= 480
        )

    assert [(row[0], row[1] == "planned") for row in plan] == [
        (n, is_feasible(*orders[n])) for n in sorted(orders)
    ]
    total_travel = baseline_travel = 0
    shifts = group_by_key(
        ((row[2], *row[4:6]), (*row[6:], row[0])) for row in plan if row[1] == "planned"
    )
    for (_, day, _), stops in shifts.items():
        elapsed, position = 0, [0, 0]
        for start, end, order_id in sorted(stops):
            contract_end, *site, minutes = orders[order_id]
            assert (start, end) == (
                elapsed + get_travel_minutes(position, site),
                start + minutes,
            )
            assert (
                TODAY <= day < min(contract_end, TODAY + timedelta(28))
                and day.weekday() < 5
            )
            total_travel = total_travel + start - elapsed
            baseline_travel = baseline_travel + 2 * get_travel_minutes([0, 0], site)
            elapsed, position = end, site
        assert elapsed + get_travel_minutes(position, [0, 0]) <= 480
        total_travel += get_travel_minutes(position, [0, 0])
    assert 0 < total_travel < baseline_travel / 3


def test_high_volume_building_is_split_across_shifts(spark, tmp_path):
    tables = make_small_portfolio() | {
        "building_site": [(1, 3000, 4000)],
        "contractor_depot": [("brushworks ", 2, 0, 0)],
        "work_order": [
            (0, "A101", "S01", 5000),
            *((n, "A101", "S01", 92) for n in range(1, 1001)),
        ],
    }
    oversized_order, *planned_orders = collect_sorted_rows(
        contractors.route_work_orders(spark, write_tables(tmp_path, tables))
    )
    assert oversized_order[1] == "exceeds_shift" and len(planned_orders) == 1000
    assert 100 <= len({row[4:6] for row in planned_orders}) <= 105


def test_label_propagation_converges_on_long_chain(spark, tmp_path):
    """In a chain of two-person events every vote ties, so the winning label propagates one hop per iteration."""
    tables = {
        "person": [(person, None, None, None, None) for person in range(15)],
        "community_event": [(f"E{n}", None, None, None, None, None) for n in range(14)],
        "event_attendee": [
            (n + offset, f"E{n}") for n in range(14) for offset in (0, 1)
        ],
    }
    actual = collect_sorted_rows(
        community.resident_communities(spark, write_tables(tmp_path, tables))
    )
    assert actual == [(person, 0, 15) for person in range(15)]


def test_event_attended_by_everyone_does_not_merge_communities(spark, tmp_path):
    rng = random.Random(3)
    communities = [range(first_id, first_id + 12) for first_id in (0, 20, 40)]
    all_members = [person for members in communities for person in members]
    attendees_by_event = {
        f"E{members[0]}-{n}": rng.sample(members, 7)
        for members in communities
        for n in range(8)
    }
    attendees_by_event["E20-0"].append(0)
    attendees_by_event["Party"] = [*all_members, None]
    tables = {
        "person": [(person, None, None, None, None) for person in (*all_members, 99)],
        "community_event": [
            (event, None, None, None, None, None) for event in attendees_by_event
        ],
        "event_attendee": [
            (5, None),
            *(
                (person, event)
                for event, attendees in attendees_by_event.items()
                for person in attendees
            ),
        ],
    }
    actual = collect_sorted_rows(
        community.resident_communities(spark, write_tables(tmp_path, tables))
    )
    assert actual == [
        (person, members[0], 12) for members in communities for person in members
    ] + [(99, 99, 1)]


def test_community_members_mostly_share_a_building_in_sample_data(spark, sample_dir):
    building_by_person = dict(
        run_query(sample_dir, "SELECT person_id, building_id FROM persons")
    )
    members = collect_sorted_rows(community.resident_communities(spark, sample_dir))
    communities = group_by_key(
        (label, building_by_person[person])
        for person, label, size in members
        if size > 1
    ).values()
    assert 20 <= len(communities) <= 200
    assert sum(
        max(Counter(building_ids).values()) for building_ids in communities
    ) >= 0.8 * sum(map(len, communities))


def test_injected_anomalies_are_flagged_with_expected_signal(spark, tmp_path):
    rng = random.Random(4)

    def sample_timestamps(count: int, hour: int = 12) -> list:
        return [
            NOON.replace(hour=hour) + timedelta(day)
            for day in rng.sample(range(900), count)
        ]

    visit_times = {
        host: sample_timestamps(rng.randint(10, 20))
        + sample_timestamps(rng.randint(0, 1), 3)
        for host in range(200)
    }
    visit_times |= {
        200: sample_timestamps(800),
        201: sample_timestamps(15, hour=2),
        202: sample_timestamps(12) + sample_timestamps(1) * 9,
    }
    visit_times |= {999: sample_timestamps(5), None: sample_timestamps(5), 203: [None]}
    visits = [
        (host, ts, NOON)
        for host, timestamps in visit_times.items()
        for ts in timestamps
    ]
    tables = {
        "apartment": [("A", 1, 1), ("B", None, 1)],
        "person": [
            (host, None, None, None, ["A", "a ", "B", None][host % 4])
            for host in range(204)
        ],
        "guest_visit": [(n, *visit) for n, visit in enumerate(visits)] * 2,
    }
    scored_rows = guests.guest_visit_anomalies(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert {row.person_id: row.visits for row in scored_rows} == {
        host: len(visit_times[host]) for host in range(203)
    }
    flagged = {row.person_id: row.main_signal for row in scored_rows if row.flagged}
    assert flagged == {200: "volume", 201: "night", 202: "burst"}


def test_monthly_statements_support_partition_pruning(spark, awkward_dir):
    august_df = billing.monthly_statements(spark, awkward_dir).filter(
        "bill_month = DATE '2023-08-01'"
    )
    assert "2023-08-01" in physical_plan(august_df).split("PartitionFilters")[1]
