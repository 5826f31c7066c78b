"""Import raw tables from CSV files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
)

from estate_analytics.concurrency import run_concurrently
from estate_analytics.functions.keys import with_join_keys
from estate_analytics.functions.parsing import parse_as
from estate_analytics.model import RAW_TABLES, Field, to_ddl
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv_text
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.stored import REASON_COLUMN, IngestionTable


def import_csv(
    path: str,
    name: str,
    target: Folder,
    label: str | None = None,
    line_breaks: bool = True,
) -> IngestionTable:
    """Append the CSV files of the raw table ``name`` to a typed table in ``target``.

    A record with an unparseable value is quarantined with its raw text in ``line``, rather than silently stored
    with a null. No other validation is applied. Pass ``line_breaks=False`` if there are no multiline values, so
    that a single file can be split across tasks.
    """
    table = RAW_TABLES[name]
    if table.secret:
        raise ValueError(
            f"{name} holds a secret column, which a quarantined line would expose"
        )
    lines = read_csv_text(target.spark, path, list(table.raw_types), line_breaks)
    target_table = IngestionTable(target, to_ddl(table.raw_types | {"line": "string"}))
    target_table.append(_convert_lines(lines, table.fields), label)
    return target_table


def import_billing(source: Folder, target: Folder) -> DataFrame:
    """Import the ``service`` and ``monthly_bill`` CSV folders and return the bills joined with service details."""
    import_tasks = [
        partial(import_csv, (source / name).path, name, target / name)
        for name in ("service", "monthly_bill")
    ]
    service, bill = (
        table.read() for table in run_concurrently(target.spark, import_tasks)
    )
    service_details = facts.with_service_keys(service).select(
        "service_key", "service_name", "cost"
    )
    return lookup_join(
        with_join_keys(bill, "service_id"), service_details, "service_key", "left"
    ).select(
        "receipt_no",
        "bill_date",
        "apartment_no",
        "service_id",
        "received_at",
        "service_name",
        "cost",
    )


def _convert_lines(lines: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    parsed_columns = (
        parse_as(col(field.name), field.type).alias(field.name) for field in fields
    )
    parsed = lines.select(*parsed_columns, struct("*").alias("text"))
    parse_errors = (
        when(isnotnull(f"text.{field.name}") & isnull(field.name), f"bad_{field.name}")
        for field in fields
        if not field.is_text
    )
    corrupt_record_error = when(
        isnotnull(f"text.{CORRUPT_RECORD_COLUMN}"), CORRUPT_RECORD_COLUMN
    )
    validated = parsed.withColumn(
        REASON_COLUMN, coalesce(corrupt_record_error, *parse_errors)
    )
    return validated.withColumn("line", when(isnotnull(REASON_COLUMN), to_json("text")))
