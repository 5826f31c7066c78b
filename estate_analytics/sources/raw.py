"""Readers for the raw input tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from estate_analytics.model import PLANNING_TABLES, RAW_TABLES, to_ddl

# Source column types that Spark can read losslessly as the declared type.
COMPATIBLE_TYPES = {"bigint": ("int",), "timestamp_ntz": ("timestamp",)}


class SchemaMismatchError(ValueError):
    """Raised when input files do not match the declared schema."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    schema = PLANNING_TABLES.get(name) or to_ddl(RAW_TABLES[name].raw_types)
    return spark.read.schema(schema).parquet(_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_dataset(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(RAW_TABLES)
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by table name. Defaults to all raw tables."""
    return {name: read_table(spark, data_dir, name) for name in names}


def verify_schemas(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Validate files against their declared schemas, raising :class:`SchemaMismatchError` with all mismatches.

    Reading with an explicit schema silently fills missing columns with nulls, so loads run this check first.
    """
    mismatches = [
        mismatch
        for name in names
        for mismatch in _find_schema_mismatches(spark, data_dir, name)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def _find_schema_mismatches(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    try:
        actual_types = dict(spark.read.parquet(_path(data_dir, name)).dtypes)
    except AnalysisException as error:
        return [f"{name} cannot be read ({error.getCondition()})"]
    return [
        f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in RAW_TABLES[name].raw_types.items()
        if actual_types.get(column)
        not in (expected_type, *COMPATIBLE_TYPES.get(expected_type, ()))
    ]


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
