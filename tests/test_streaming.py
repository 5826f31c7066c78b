"""Tests for streaming jobs across micro-batches, restarts and crashes."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from estate_analytics.operators import joins
from estate_analytics.plans import facts
from estate_analytics.sources.folders import Folder
from estate_analytics.streaming.bills import (
    ApartmentTotals,
    BillIngest,
    ServiceLeaderboard,
)
from estate_analytics.streaming.feed import FileStream
from estate_analytics.streaming.guests import GuestCounts, GuestParties
from estate_analytics.streaming.signups import EventSignups
from tests.comparison import physical_plan, collect_sorted_rows
from tests.tables import NOON, make_df, make_small_portfolio, write_rows

MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)


class StreamingHarness:
    """Feeds batches to a file stream, recreating the stream for each batch to simulate a restart."""

    def __init__(self, folder: Folder, kind: type[FileStream], **options):
        self.folder = folder
        self.kind = kind
        self.options = options
        self.numbers = count()

    def feed(self) -> FileStream:
        static_dfs = [
            make_df(self.folder.spark, name, make_small_portfolio()[name])
            for name in self.kind.static_tables
        ]
        return self.kind(
            self.folder / "inbox", self.folder / "output", *static_dfs, **self.options
        )

    def deliver(self, rows: list[tuple], crash: bool = False) -> list[tuple]:
        """Write the rows to a new input file, process it and return the sorted result.

        If `crash` is set, the first attempt fails after writing its output but before committing the checkpoint.
        """
        write_rows(
            Path(self.folder.path, "inbox", f"{next(self.numbers)}.parquet"),
            self.kind.source.name,
            rows,
        )
        if crash:
            failing_stream = self.feed()
            process_batch = failing_stream.absorb

            def process_batch_then_fail(batch_df, label):
                process_batch(batch_df, label)
                raise InterruptedError

            failing_stream.absorb = process_batch_then_fail
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                failing_stream.catch_up()
        self.feed().catch_up()
        return collect_sorted_rows(self.feed().result())


def make_bill(
    receipt_no: int, bill_date: date | None, apartment_no: str | None, service_id: str
) -> tuple:
    return receipt_no, bill_date, apartment_no, service_id, 1, NOON


def at(minutes: float):
    return NOON + timedelta(minutes=minutes)


def test_each_bill_is_ingested_exactly_once(folder):
    harness = StreamingHarness(folder, BillIngest)
    first_batch = [make_bill(5, MAY, "a101 ", "s01"), make_bill(6, None, "a101", "S01")]
    harness.deliver(first_batch, crash=True)
    expired_contract_bill = (7, MAY, "A101", "s01", 1, NOON.replace(year=2025))
    assert harness.deliver(
        [
            *first_batch,
            *[make_bill(1, MAY, "Z", "S01")] * 2,
            make_bill(2, MAY, "A101", "?"),
            expired_contract_bill,
        ]
    ) == [
        (1, MAY, "Z", "S01", "unknown_apartment"),
        (2, MAY, "A101", "?", "unknown_service"),
        (5, MAY, "A101", "S01", "stored"),
        (6, None, "a101", "S01", "missing_value"),
        (7, MAY, "A101", "s01", "inactive_contract"),
    ]


@pytest.mark.parametrize(("broadcast_limit", "key_tables"), [("10m", 1), ("1", 0)])
def test_batch_keys_are_materialized_only_for_broadcast(
    folder, configured, monkeypatch, broadcast_limit, key_tables
):
    monkeypatch.setattr(joins, "materialize", Mock(wraps=joins.materialize))
    harness = StreamingHarness(folder, BillIngest)
    null_key_bill = make_bill(None, MAY, "A101", "S01")
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        harness.deliver(
            [
                make_bill(1, MAY, "A101", "S01"),
                make_bill(2, MAY, None, "S01"),
                null_key_bill,
            ]
        )
        second_batch = [
            make_bill(1, JUNE, "Z", "S01"),
            make_bill(2, MAY, "A101", "S01"),
            make_bill(4, MAY, "a102", "S01"),
            null_key_bill,
        ]
        ingested_rows = harness.deliver(second_batch * 2)
    assert joins.materialize.call_count == key_tables
    assert Counter(ingested_rows) == {
        (None, MAY, "A101", "S01", "missing_value"): 2,
        (1, MAY, "A101", "S01", "stored"): 1,
        (2, MAY, None, "S01", "missing_value"): 1,
        (4, MAY, "A102", "S01", "stored"): 1,
    }


def test_contract_terms_are_computed_once_across_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(facts, "terms_table", Mock(wraps=facts.terms_table))
    portfolio = make_small_portfolio()
    portfolio["service"] += [
        ("S11", "Work 11", None, None),
        (None, "Work 12", None, "Brushworks"),
    ]
    static_dfs = [
        make_df(spark, name, portfolio[name]) for name in BillIngest.static_tables
    ]
    stream = BillIngest(folder / "inbox", folder / "output", *static_dfs)
    for i, service_id in enumerate(["s01", "S11", None]):
        write_rows(
            Path(stream.inbox.path, f"{i}.parquet"),
            "monthly_bill",
            [make_bill(i, MAY, "A101", service_id)],
        )
        stream.catch_up()
    assert facts.terms_table.call_count == 1
    statuses_df = stream.result().select("receipt_no", "status")
    assert collect_sorted_rows(statuses_df) == [
        (0, "stored"),
        (1, "inactive_contract"),
        (2, "missing_value"),
    ]


def test_apartment_totals_do_not_double_count_replayed_bills(folder):
    harness = StreamingHarness(folder, ApartmentTotals)
    assert harness.deliver(
        [make_bill(1, JUNE, "A101", "S01"), make_bill(2, MAY, None, "S01")]
    )[0] == ("A101", 1, 50, JUNE)
    harness.deliver([])
    totals = harness.deliver(
        [make_bill(3, MAY, "a101", "S02"), make_bill(4, None, "A102", "?")], crash=True
    )
    assert totals[:3] == [
        ("A101", 2, 125, JUNE),
        ("A102", 1, 0, None),
        ("A103", 0, 0, None),
    ]


def test_late_bills_displace_service_from_leaderboard(folder):
    harness = StreamingHarness(folder, ServiceLeaderboard, places=1)
    first_batch = [
        make_bill(1, MAY, "A101", "S02"),
        make_bill(2, MAY, "A101", "S01"),
        make_bill(3, JUNE, "A101", "S06"),
    ]
    assert harness.deliver(first_batch) == [
        (MAY, "S02", 1, 75, 1),
        (JUNE, "S06", 1, 25, 1),
    ]
    late_batch = [
        make_bill(4, MAY, "A102", "S01"),
        make_bill(5, MAY, "A102", "S03"),
        make_bill(6, MAY, "unknown", "S10"),
    ]
    leaderboard = harness.deliver(late_batch, crash=True)
    assert leaderboard == [
        (MAY, "S01", 2, 100, 1),
        (MAY, "S03", 1, 100, 1),
        (JUNE, "S06", 1, 25, 1),
    ]


def test_leaderboard_compacts_writes_and_prunes_partitions_by_month(
    folder, monkeypatch
):
    monkeypatch.setattr("estate_analytics.sources.ledger.FAN_IN", 2)
    stream = StreamingHarness(folder, ServiceLeaderboard).feed()
    for i, bill_date in enumerate([MAY, JUNE, None, MAY]):
        stream.absorb(
            make_df(
                folder.spark, "monthly_bill", [make_bill(i, bill_date, "A101", "S01")]
            ),
            f"batch-{i}",
        )
    assert collect_sorted_rows(stream.result()) == [
        (MAY, "S01", 2, 100, 1),
        (JUNE, "S01", 1, 50, 1),
    ]
    assert (len(stream.counts.writes()), len(stream.board.writes())) == (1, 1)
    assert "PartitionFilters: []" not in physical_plan(
        stream.counts.read().filter(f"string(bill_month) = '{MAY}'")
    )


def test_guest_counts_deduplicate_and_quarantine_late_visits(folder):
    harness = StreamingHarness(folder, GuestCounts)
    one_day = 24 * 60
    future_dated_visit = (9, 1, at(90 * one_day), at(0))
    harness.deliver(
        [
            (1, 1, at(0), at(0)),
            (1, 1, at(0), at(0)),
            (2, 1, None, at(0)),
            future_dated_visit,
        ],
        crash=True,
    )
    visit_at_cutoff = (3, 2, at(0), at(one_day))
    visit_after_cutoff = (4, 2, at(0), at(one_day + 0.001))
    counts = harness.deliver(
        [
            (1, 1, at(0), at(0)),
            visit_at_cutoff,
            visit_after_cutoff,
            (5, 77, at(0), at(1)),
        ]
    )
    assert counts == [(1, JUNE, 2, 1), (1, at(90 * one_day).date(), 1, 0)]
    assert collect_sorted_rows(
        harness.feed().visits.read_quarantine().select("visit_id")
    ) == [(4,)]


def test_out_of_order_visit_merges_two_open_sessions(folder):
    harness = StreamingHarness(folder, GuestParties)
    initial_sessions = harness.deliver([(1, 1, at(0), at(0)), (2, 1, at(60), at(60))])
    assert initial_sessions == [(1, at(0), at(0), 1), (1, at(60), at(60), 1)]
    assert harness.deliver(
        [(3, 1, at(30), at(900)), (2, 1, at(60), at(60))], crash=True
    ) == [(1, at(0), at(60), 3)]
    sessions = harness.deliver([(4, 1, at(70), at(9000)), (5, 1, at(9000), at(9000))])
    assert sessions == [(1, at(0), at(60), 3), (1, at(9000), at(9000), 1)]
    sessions_after_delayed_batch = harness.deliver([(6, 1, at(80), at(80))])
    assert sessions_after_delayed_batch == [(1, at(0), at(80), 4), sessions[1]]


def test_clock_skew_and_delayed_batches_do_not_drop_visits(folder):
    harness = StreamingHarness(folder, GuestCounts)
    one_day = 24 * 60
    epoch = datetime(1970, 1, 1)
    harness.deliver(
        [
            (1, 1, epoch, epoch),
            (2, 1, at(5 * one_day), at(5 * one_day)),
            (3, 1, at(0), at(9999 * one_day)),
        ],
        crash=True,
    )
    counts = harness.deliver(
        [
            (4, 1, at(0), at(0)),
            (5, 1, at(5 * one_day), at(5 * one_day)),
            (1, 1, epoch, epoch),
        ]
    )
    assert counts == [
        (1, epoch.date(), 1, 0),
        (1, JUNE, 1, 1),
        (1, at(5 * one_day).date(), 2, 0),
    ]


def test_signups_are_deduplicated_across_batches(folder):
    harness = StreamingHarness(folder, EventSignups)
    harness.deliver([(1, "E1"), (1, "e1 "), (None, "E1"), (1, None)], crash=True)
    counts = harness.deliver(
        [(1, "e1"), (2, "e1"), (99, "E2"), (99, "E2"), (2, "unknown")]
    )
    assert counts == [("E1", 2, 2, 1), ("E2", 0, 0, 2), ("E3", 0, 0, 0)]
    assert collect_sorted_rows(harness.feed().signups.read()) == [
        (1, "E1", 1),
        (2, "E1", 1),
    ]
