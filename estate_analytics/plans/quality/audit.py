"""Violation counts per rule, showing whether each rule could be enforced on a table's existing data."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from estate_analytics.functions.parsing import is_valid_phone
from estate_analytics.model import RAW_TABLES, Table
from estate_analytics.operators.counting import count_by
from estate_analytics.operators.integrity import any_null, normalise_for_comparison
from estate_analytics.operators.joins import union_all
from estate_analytics.plans import facts
from estate_analytics.plans.quality import rules
from estate_analytics.sources.database import Database


def audit(
    dataset: Mapping[str, DataFrame],
    as_of: date,
    tables: Mapping[str, Table] = RAW_TABLES,
) -> DataFrame:
    """Count failures per table and rule, including zeros. Rules are evaluated independently, with no cascading."""
    failure_counts = union_all(
        _audit_table(tables[name], dataset, as_of).selectExpr(
            "*", f"'{name}' AS table_name"
        )
        for name in dataset
    )
    return failure_counts.selectExpr(
        "table_name",
        "rule",
        "rows_checked",
        "rows_failing",
        "rows_failing = 0 AS can_add",
    )


def audit_database(database: Database, as_of: date) -> DataFrame:
    """Run :func:`audit` on stored tables. A bill that was valid when written fails once its contract has expired."""
    tables = {
        name: _drop_uncheckable_rules(table, database).as_stored()
        for name, table in database.tables.items()
    }
    return audit({name: database.read(name) for name in tables}, as_of, tables)


def _drop_uncheckable_rules(table: Table, database: Database) -> Table:
    """Return the table definition without the rules that depend on tables missing from the database."""
    fields = tuple(
        field if field.parent in database.tables else replace(field, parent=None)
        for field in table.fields
    )
    has_contract_tables = {"service", "contractor"} <= set(database.tables)
    return replace(
        table,
        fields=fields,
        needs_contract=table.needs_contract and has_contract_tables,
    )


def count_failures(
    df: DataFrame, failure_conditions: Mapping[str, Column], weight_col: str = "1"
) -> DataFrame:
    """Compute ``rule``, ``rows_checked`` and ``rows_failing`` for each named failure condition in a single pass.

    Pass a custom condition to test a new rule on stored rows before enforcing it. For pre-aggregated input,
    ``weight_col`` names the column holding the number of source rows that each row represents.
    """
    flagged = df.withColumns(
        {f"_fails_{rule}": condition for rule, condition in failure_conditions.items()}
    )
    map_entries = ", ".join(
        f"'{rule}', zeroifnull(sum({weight_col}) FILTER (WHERE _fails_{rule}))"
        for rule in failure_conditions
    )
    totals = flagged.selectExpr(
        f"zeroifnull(sum({weight_col})) AS rows_checked",
        f"map({map_entries}) AS counts",
    )
    return totals.selectExpr("rows_checked", "explode(counts) AS (rule, rows_failing)")


def _audit_table(
    table: Table, dataset: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Check row-level rules in one constant-memory scan, and group by the key and secret columns to find duplicates."""
    df = dataset[table.name]
    failure_conditions = {
        "required": rules.lacks_value(table.fields),
        "length": rules.is_too_long(table.fields),
        "format": rules.is_unparseable(table.fields),
        "parent": rules.any_of(map(rules.is_orphan, table.foreign_keys)),
    }
    if table.phone:
        failure_conditions["phone"] = ~is_valid_phone(col(table.phone))
    if table.needs_contract:
        failure_conditions["contract"] = ~facts.is_contract_active(as_of)
    key_cols = [field.name for field in table.key]
    is_duplicate = expr("count > 1")
    failure_counts = [
        count_failures(rules.join_parents(df, table, dataset), failure_conditions),
        count_failures(
            _count_by_value(df, key_cols),
            {"key": is_duplicate | any_null(key_cols)},
            "count",
        ),
    ]
    if secret_col := table.secret:
        failure_counts.append(
            count_failures(
                _count_by_value(df, [secret_col]),
                {secret_col: is_duplicate & isnotnull(secret_col)},
                "count",
            )
        )
    return union_all(failure_counts)


def _count_by_value(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the row ``count`` for each distinct combination of normalised values in ``columns``."""
    return count_by(
        df.select(*(normalise_for_comparison(df, name) for name in columns)), columns
    )
