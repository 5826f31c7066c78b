"""Tests for stored tables, ledgers, the database, schema validation and the scratch workspace."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from estate_analytics.sources.database import Database
from estate_analytics.sources.ledger import IngestionLedger, UpsertLedger
from estate_analytics.sources.raw import SchemaMismatchError, verify_schemas
from estate_analytics.sources.stored import (
    IngestionTable,
    PartitionedTable,
    SnapshotTable,
)
from estate_analytics.sources.workspace import (
    IterationWorkspace,
    materialize,
    scratch_scope,
    get_shared_root,
)
from tests.comparison import collect_sorted_rows
from tests.tables import make_df, write_rows, write_tables

KEY_VALUE_SCHEMA = "k int, v string"


def test_failed_write_preserves_previous_snapshot(spark, folder):
    table = SnapshotTable(folder, KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS k", "if(id = 7, raise_error('lost'), 'new') AS v"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second")
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    assert table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]), "second")
    assert collect_sorted_rows(SnapshotTable(folder, KEY_VALUE_SCHEMA).read()) == [
        (2, "new")
    ]
    assert len(table.obsolete_folders()) == 2
    assert table.location().path not in table.obsolete_folders()


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark, folder):
    table = SnapshotTable(folder, KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "kept"), (2, "old")]))
    previous_snapshot_df = table.read()
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(2, "replaced"), (3, "added")]), "k")
    assert collect_sorted_rows(table.read()) == [
        (1, "kept"),
        (2, "replaced"),
        (3, "added"),
    ]
    assert collect_sorted_rows(previous_snapshot_df) == [(1, "kept"), (2, "old")]


def test_append_is_idempotent_per_label(spark, folder):
    table = IngestionTable(folder, "k int")
    batch_df = make_df(spark, "k int, reason string", [(1, None), (2, "bad")])
    assert [table.append(batch_df, label) for label in ("a", "a", "b")] == [
        True,
        False,
        True,
    ]
    assert collect_sorted_rows(table.read()) == [(1,), (1,)]
    assert collect_sorted_rows(table.read_quarantine("a")) == [(2, "bad")]


def test_label_with_path_traversal_is_rejected(spark, folder):
    with pytest.raises(ValueError, match="label"):
        SnapshotTable(folder, KEY_VALUE_SCHEMA).replace(
            make_df(spark, KEY_VALUE_SCHEMA, []), "../elsewhere"
        )


def test_replace_partitions_overwrites_only_affected_partitions(spark, folder):
    table = PartitionedTable(folder, KEY_VALUE_SCHEMA, "k")
    table.replace_partitions(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (2, "c")])
    )
    original_files = set(table.read().inputFiles())
    table.replace_partitions(make_df(spark, KEY_VALUE_SCHEMA, [(2, "d")]))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "d")]
    assert [
        "/k=1/" in uri for uri in original_files & set(table.read().inputFiles())
    ] == [True]
    assert table.obsolete_folders() == []


def test_ledger_writes_deltas_and_compacts_them(spark, folder, monkeypatch):
    monkeypatch.setattr("estate_analytics.sources.ledger.FAN_IN", 3)
    ledger = UpsertLedger(
        folder,
        "k bigint, v bigint",
        lambda df: df.groupBy("k").agg(expr("sum(v) AS v")),
    )
    active_write_counts = []
    ledger.merge(spark.range(1000).selectExpr("id AS k", "1 AS v"))
    for batch_id in range(10):
        assert ledger.merge(
            spark.range(1).selectExpr("0 AS k", "1 AS v"), f"batch-{batch_id}"
        )
        active_write_counts.append(len(ledger.writes()))
    assert not ledger.merge(spark.range(1).selectExpr("0 AS k", "1 AS v"), "batch-9")
    assert active_write_counts == [2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert (
        spark.read.parquet((folder / ledger.writes()[-1].subfolder).path).count() == 1
    )
    assert collect_sorted_rows(ledger.read()) == [
        (0, 11),
        *((k, 1) for k in range(1, 1000)),
    ]


def test_workspace_retains_only_latest_completed_iteration(spark):
    workspace = IterationWorkspace(spark)
    constant_df = materialize(spark.range(1))
    state_df, files = constant_df, []
    for _ in range(3):
        with workspace.next_pass():
            state_df = materialize(state_df.union(constant_df))
        files.append(Path(urlparse(state_df.inputFiles()[0]).path))
    with pytest.raises(InterruptedError), workspace.next_pass():
        raise InterruptedError
    assert [file.exists() for file in files] == [False, False, True]
    assert (state_df.count(), constant_df.count()) == (4, 1)


def test_ledger_scans_only_partitions_matching_the_batch(spark, folder):
    ledger = IngestionLedger(folder, "id bigint", expr("id DIV 100"))
    ledger.append(spark.range(1000).selectExpr("id", "string(NULL) AS reason"))
    batch_df = make_df(spark, "id bigint", [(5,), (999,), (1000,), (1000,)])
    assert sorted(
        Path(uri).parent.name for uri in ledger.near(batch_df).inputFiles()
    ) == ["part=0", "part=9"]
    assert collect_sorted_rows(ledger.unseen(batch_df, ["id"])) == [(1000,)]


def test_only_superseded_versions_of_the_same_writer_are_removed(spark, folder):
    SnapshotTable(folder, KEY_VALUE_SCHEMA).replace(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "earlier run")])
    )
    table = SnapshotTable(folder, KEY_VALUE_SCHEMA)
    previous_run_path = table.location().path
    for value in ("superseded", "current"):
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    table.remove_own_obsolete()
    assert table.obsolete_folders() == [previous_run_path]
    assert collect_sorted_rows(table.read()) == [(1, "current")]


def test_database_has_thirteen_typed_tables(spark, folder):
    database = Database(folder).create()
    assert (
        len(
            [
                table
                for table in spark.catalog.listTables(database.name)
                if not table.isTemporary
            ]
        )
        == 13
    )
    assert (
        dict(database.read("community_event").dtypes).items()
        >= {"event_date": "date", "event_time": "int"}.items()
    )
    assert dict(database.read("parking").dtypes)["parking_type"] == "boolean"
    assert "ssn" not in database.read("person").columns


def test_database_can_be_reopened_under_another_name(spark, folder):
    database = Database(folder, ["contractor"]).create()
    database.append(
        "contractor", make_df(spark, "contractor", [("Firm", date(2025, 1, 1))])
    )
    Database.at(folder, name="reopened")
    assert collect_sorted_rows(
        spark.sql("SELECT contractor_id FROM reopened.contractor")
    ) == [("Firm",)]


def test_schema_validation_reports_all_errors(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    write_rows(tmp_path / "service.parquet", "contractor", [])
    verify_schemas(spark, data_dir, ["contractor"])
    with pytest.raises(
        SchemaMismatchError, match=r"service\.service_id .* missing.*service\.cost"
    ):
        verify_schemas(spark, data_dir, ["contractor", "service"])
    with pytest.raises(SchemaMismatchError, match="cannot be read"):
        verify_schemas(spark, f"{data_dir}/nowhere", ["staff"])


def test_materialize_writes_stable_snapshot_to_shared_folder(spark):
    materialized_df = materialize(
        spark.range(5).select(
            expr("reflect('java.lang.System', 'nanoTime')").alias("now")
        )
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(materialized_df)
    assert all(
        Path(get_shared_root(spark).path).name in uri
        for uri in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_files_materialized_inside_it(spark):
    def input_files_exist(df) -> bool:
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1))
        assert input_files_exist(scoped_df)
    assert [
        input_files_exist(df)
        for df in (unscoped_df, scoped_df, materialize(spark.range(1)))
    ] == [True, False, True]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
