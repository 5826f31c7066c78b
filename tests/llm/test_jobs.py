"""Run each job that has a SQL specification through the CLI and compare its output with the query result."""

import duckdb
import pytest

from estate_analytics.llm.__main__ import main
from estate_analytics.llm.jobs import JOBS
from estate_analytics.specifications import load_specification
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("job", [job for job in JOBS if load_specification(job)])
def test_cli_output_matches_sql_specification(spark, sample_dir, tmp_path, job):
    main([job.__name__, "--data", sample_dir, "--result", str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_specification(job))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())
