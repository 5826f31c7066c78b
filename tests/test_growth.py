"""Scalability tests for the jobs' shuffles, write volume and memory use."""

import random
import re
from datetime import date

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from estate_analytics.operators import counting, integrity, joins, similarity
from estate_analytics.plans.billing import jobs as billing
from estate_analytics.plans.community import jobs as community
from estate_analytics.plans.loading import bulk
from estate_analytics.plans.predictions import jobs as predictions
from estate_analytics.plans.predictions import suggestions
from estate_analytics.plans.quality.audit import audit
from estate_analytics.plans.reports import jobs as reports
from estate_analytics.plans.reports import views
from estate_analytics.sources.database import Database
from estate_analytics.sources.raw import read_dataset
from tests.comparison import assert_meets_specification, collect_sorted_rows
from tests.tables import NOON, TODAY, make_df, make_small_portfolio, write_tables
from tests.test_plans import LARGE_DATA_CONF, executed_plan


@pytest.fixture
def written(monkeypatch) -> list[int]:
    """Record the row count of the output directory after each Parquet write during the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        row_counts.append(ds.dataset(path.removeprefix("file:")).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def test_converged_components_are_not_rewritten_in_later_iterations(
    spark, tmp_path, written
):
    chain_ids = range(13)
    clique_ids = range(100, 5100)
    attendees = [(n + offset, f"E{n}") for n in chain_ids[:-1] for offset in (0, 1)] + [
        (n, f"S{n // 5}") for n in clique_ids
    ]
    tables = {
        "person": [
            (person, None, None, None, None) for person in (*chain_ids, *clique_ids)
        ],
        "community_event": [
            (event, None, None, None, None, None)
            for event in {event for _, event in attendees}
        ],
        "event_attendee": attendees,
    }
    actual = collect_sorted_rows(
        community.resident_communities(spark, write_tables(tmp_path, tables))
    )
    assert actual == [(n, 0, len(chain_ids)) for n in chain_ids] + [
        (n, n - n % 5, 5) for n in clique_ids
    ]
    assert sum(written) < 8 * len(clique_ids)


@pytest.fixture
def database(spark, folder, cipher) -> Database:
    database = Database(folder, views.VIEW_TABLES).create()
    tables = make_small_portfolio()
    bulk.copy_tables(
        database,
        {name: make_df(spark, name, tables[name]) for name in database.tables},
        cipher,
    )
    return database


def test_detail_view_uses_hash_joins_and_prunes_unused_totals(database, configured):
    views.create_report_views(database)
    with configured(LARGE_DATA_CONF):
        plan = executed_plan(database.read("monthly_bill_details").drop("total_so_far"))
    assert len(re.findall(r"FileScan parquet \S+\.monthly_bill\[", plan)) == 1
    assert plan.count("ShuffledHashJoin") == 2


def test_shuffled_hash_join_is_used_only_between_broadcast_and_memory_limits(
    spark, configured, monkeypatch
):
    def get_join_plan() -> str:
        return executed_plan(
            joins.lookup_join(
                spark.range(900), joins.hint_hash_join(spark.range(100)), "id", "left"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    with configured(LARGE_DATA_CONF):
        assert "ShuffledHashJoin" in get_join_plan()
        monkeypatch.setattr(joins, "HASHED_BYTES", 1)
        assert "SortMergeJoin" in get_join_plan()


@pytest.mark.parametrize("extra", [[], [63], [-1], [-(2**63)], [None]])
def test_has_unique_integers_detects_duplicates_and_nulls(spark, extra):
    df = make_df(
        spark,
        "n bigint",
        [(n,) for n in (*range(-130, 130), -(2**63), 2**63 - 1, *extra)],
    )
    assert integrity.has_unique_integers(df, "n") == (not extra)


def test_signatures_of_small_groups_are_never_shuffled(spark, configured):
    texts_df = make_df(
        spark,
        "g int, text string",
        [(g, text) for g in range(20) for text in ("maple", "maples", "oak")],
    )
    with configured(LARGE_DATA_CONF):
        pairs_df = similarity.find_similar_texts(texts_df, "g", "text", 2)
        assert not re.search(r"Exchange .*_signature", executed_plan(pairs_df))
        assert collect_sorted_rows(pairs_df) == [
            (g, "maple", "maples", 1) for g in range(20)
        ]


def test_count_by_bounds_partition_size_and_preaggregates_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 1000)
    monkeypatch.setattr(counting, "CROWDED_ROWS", 100)
    counts_df = counting.count_by(
        spark.range(30_000).selectExpr("if(id < 20000, id, NULL) AS k"), ["k"]
    )
    assert collect_sorted_rows(counts_df) == [
        (None, 10_000),
        *((k, 1) for k in range(20_000)),
    ]
    assert "partial_count" in executed_plan(counts_df)
    assert (
        max(
            size
            for _, size in counts_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 1000
    )


def test_audit_scales_partition_count_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    data_dir = write_tables(
        tmp_path, {"building": [(n % 290, "1 Invented Row") for n in range(300)]}
    )
    audit_df = audit(read_dataset(spark, data_dir, ["building"]), TODAY)
    assert re.search(
        r"hashpartitioning\(building_id#\w+, 30\)", executed_plan(audit_df)
    )
    assert ("building", "key", 300, 20, False) in collect_sorted_rows(audit_df)


@pytest.mark.parametrize("crowded_rows", [100, 1000])
def test_detail_report_sorts_bills_only_in_small_partitions(
    spark, tmp_path, configured, monkeypatch, crowded_rows
):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    monkeypatch.setattr(counting, "CROWDED_ROWS", crowded_rows)
    bills = [
        (n, TODAY, "a101 " if n % 2 else f"A10{n % 9}", "S01", 1, NOON)
        for n in range(400)
    ]
    data_dir = write_tables(tmp_path, make_small_portfolio() | {"monthly_bill": bills})
    with configured(LARGE_DATA_CONF):
        details_df = reports.monthly_bill_details(spark, data_dir)
        plan = executed_plan(details_df)
        assert (
            assert_meets_specification(
                reports.monthly_bill_details, details_df, data_dir
            )
            > 300
        )
    assert plan.count("SortMergeJoin") == 1 and re.search(
        r"hashpartitioning\(apartment_key#\w+, 40\)", plan
    )


@pytest.mark.parametrize(
    "extra",
    [[(1, "a")], [(1, "b")], [(None, "a"), (None, "a"), (None, "b")], [(None, None)]],
)
def test_only_exact_duplicates_are_dropped(spark, extra):
    df = make_df(spark, "n bigint, text string", [(1, "a"), (2, "a"), *extra])
    assert collect_sorted_rows(
        integrity.drop_duplicate_rows(df, "n")
    ) == collect_sorted_rows(df.distinct())


def test_deduplication_skips_shuffle_when_keys_are_unique(spark):
    df = make_df(spark, "n bigint, text string", [(n, "a") for n in range(100)])
    assert "Exchange" not in executed_plan(integrity.drop_duplicate_rows(df, "n"))


def test_generated_keys_are_not_materialized_for_uniqueness_check(
    spark, database, written
):
    bills_df = make_df(
        spark, "monthly_bill", make_small_portfolio()["monthly_bill"]
    ).drop("receipt_no")
    inserted_count = bulk.insert_rows(
        database, "monthly_bill", bills_df, as_of=TODAY, order_by=["bill_date"]
    )
    assert written.count(inserted_count) == 2
    assert collect_sorted_rows(database.read("monthly_bill").select("receipt_no")) == [
        (n + 1,) for n in range(2 * inserted_count)
    ]


def test_validation_runs_once_when_it_requires_a_shuffle(
    spark, database, configured, written
):
    bills = [
        (100 + n, TODAY, "a101 " if n % 4 else "nowhere", "S01", 2, NOON)
        for n in range(40)
    ]
    with configured(LARGE_DATA_CONF):
        bulk.load_tables(
            database, {"monthly_bill": make_df(spark, "monthly_bill", bills)}, TODAY
        )
    assert written.count(len(bills)) == 1
    assert (
        database.read("monthly_bill")
        .filter("batch_id = 2 AND apartment_no = 'A101'")
        .count()
        == 30
    )
    assert (
        collect_sorted_rows(database.quarantine("monthly_bill").read().select("reason"))
        == [("unknown_apartment",)] * 10
    )


def test_subscription_spells_use_one_shuffle_sized_by_bill_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    bills = [(n, date(2023, n % 3 + 1, 5), "A101", "S01", 1, NOON) for n in range(300)]
    spells_df = billing.subscription_spells(
        spark, write_tables(tmp_path, make_small_portfolio() | {"monthly_bill": bills})
    )
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", executed_plan(spells_df)
    ) == ["30"]
    assert [row[:6] for row in collect_sorted_rows(spells_df)] == [
        ("A101", "S01", date(2023, 1, 1), date(2023, 3, 1), 3, 300)
    ]


def test_recommendations_are_scored_without_materializing_all_candidates(
    spark, tmp_path, written, monkeypatch
):
    rng, units = random.Random(5), range(400)
    interactions = [
        (f"A{unit}", f"K{service}")
        for unit in units
        for service in rng.sample(range(unit % 2, 30, 2), 4)
    ]
    tables = {
        "apartment": [(f"A{unit}", 1, 1) for unit in units],
        "service": [
            (f"K{service}", f"K{service}", None, None) for service in range(30)
        ],
        "monthly_bill": [
            (n, date(2022, 5, 1), *interaction, 1, NOON)
            for n, interaction in enumerate(interactions)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    recommendations = collect_sorted_rows(
        predictions.recommend_services(spark, data_dir)
    )
    assert len(recommendations) == 3 * len(units) and max(written) <= len(interactions)
    monkeypatch.setattr(suggestions, "BROADCAST_PAIRS", 0)
    assert (
        collect_sorted_rows(predictions.recommend_services(spark, data_dir))
        == recommendations
    )
