"""Tests for the CLI, run in-process with the test Spark session."""

from decimal import Decimal

import pytest

from estate_analytics.catalog import all_jobs
from estate_analytics.cli import STREAMING_JOBS, main
from estate_analytics.functions.crypto import Cipher
from estate_analytics.model import PERSON, to_ddl
from estate_analytics.plans.loading.bulk import copy_tables
from estate_analytics.settings import AS_OF_SETTING
from estate_analytics.sources.database import Database
from estate_analytics.sources.stored import SnapshotTable
from tests.comparison import collect_sorted_rows
from tests.tables import (
    OTHER_KEY,
    TEST_KEY,
    make_df,
    make_small_portfolio,
    write_rows,
    write_tables,
)


@pytest.fixture
def data(spark, tmp_path) -> list[str]:
    return ["--data", write_tables(tmp_path / "input", make_small_portfolio())]


def test_list_shows_every_job_and_stream(capsys):
    main(["list"])
    assert set(capsys.readouterr().out.split()) >= {*all_jobs(), *STREAMING_JOBS}


def test_run_passes_date_and_options_and_writes_result(
    spark, data, tmp_path, configured
):
    result_path = str(tmp_path / "result")
    with configured({AS_OF_SETTING: "2000-01-01"}):
        main(
            [
                "run",
                "expiring_contracts",
                *data,
                "--as-of",
                "2024-07-01",
                "--set",
                "days=200",
                "--result",
                result_path,
            ]
        )
    assert collect_sorted_rows(
        spark.read.parquet(result_path).select("days_left", "amount_last_year")
    ) == [(184, 1895)]


def test_run_encrypts_with_key_from_file(data, tmp_path, folder, cipher, capsys):
    (tmp_path / "key").write_text(f"{TEST_KEY.hex()}\n")
    output_dir = folder / "output"
    main(
        [
            "run",
            "encrypt_column",
            *data,
            "--output",
            output_dir.path,
            "--key-file",
            str(tmp_path / "key"),
        ]
    )
    stored_df = SnapshotTable(output_dir, to_ddl(PERSON.stored_types)).read()
    assert collect_sorted_rows(cipher.unseal(stored_df, "ssn").select("ssn"))[0] == (
        "900-00-0001",
    )
    assert "900-00-" not in capsys.readouterr().out


def test_stream_processes_available_files_and_shows_result(data, tmp_path, capsys):
    write_rows(
        tmp_path / "inbox" / "first.parquet",
        "monthly_bill",
        make_small_portfolio()["monthly_bill"],
    )
    main(
        [
            "stream",
            "apartment_totals",
            *data,
            "--inbox",
            str(tmp_path / "inbox"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "225.0000" in capsys.readouterr().out


def test_backfill_is_idempotent(spark, data, tmp_path):
    for run_name in ("first", "second"):
        main(
            [
                "backfill",
                *data,
                "--output",
                str(tmp_path / "bills"),
                "--result",
                str(tmp_path / run_name),
            ]
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "second")).drop("received_month")
    ) == [(14, 0, 1895)]


def test_reprice_shows_totals_before_and_after(spark, data, tmp_path):
    changes_path = tmp_path / "changes.parquet"
    result_path = str(tmp_path / "result")
    write_rows(changes_path, "service", [("s02", None, Decimal(80), None)])
    main(
        [
            "reprice",
            *data,
            "--changes",
            str(changes_path),
            "--output",
            str(tmp_path / "prices"),
            "--result",
            result_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(result_path))[0] == (
        "A101",
        225,
        230,
        1,
    )


def test_import_csv_reports_quarantined_rows(spark, tmp_path, capsys):
    csv_path = tmp_path / "firms.csv"
    csv_path.write_text("contractor_id,contract_end\nGood,2025-01-01\nBad,soon\n")
    main(
        [
            "import-csv",
            "contractor",
            "--files",
            str(csv_path),
            "--output",
            str(tmp_path / "table"),
        ]
    )
    assert "bad_contract_end" in capsys.readouterr().out


def test_rotate_key_reencrypts_database_with_new_key(spark, folder, tmp_path, cipher):
    database = Database(folder / "database", ["person"]).create()
    copy_tables(
        database,
        {"person": make_df(spark, "person", make_small_portfolio()["person"])},
        cipher,
    )
    old_key_file = tmp_path / "old"
    new_key_file = tmp_path / "new"
    old_key_file.write_text(TEST_KEY.hex())
    new_key_file.write_text(OTHER_KEY.hex())
    main(
        [
            "rotate-key",
            "--database",
            database.folder.path,
            "--key-file",
            str(old_key_file),
            "--new-key-file",
            str(new_key_file),
        ]
    )
    decrypted_df = Cipher(spark, OTHER_KEY).unseal(database.read("person"), "ssn")
    assert collect_sorted_rows(decrypted_df.select("person_id", "ssn")) == [
        row[:2] for row in make_small_portfolio()["person"]
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["load_dataset", "--output", "anywhere"], "needs --key-file"),
        (["check_phone", "--output", "anywhere"], "stores no tables"),
        (["check_phone", "--set", "colour=red"], "has no option colour"),
        (["expiring_contracts", "--set", "days=soon"], "soon"),
    ],
)
def test_invalid_arguments_fail_before_job_runs(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "unused"])
    assert complaint in capsys.readouterr().err
