"""Enable constraints on tables that already contain data."""

from collections.abc import Callable, Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from estate_analytics.functions.crypto import Cipher
from estate_analytics.functions.keys import with_join_keys
from estate_analytics.functions.parsing import is_valid_phone
from estate_analytics.operators.joins import lookup_join
from estate_analytics.plans import facts
from estate_analytics.plans.loading.bulk import RuleViolation, insert_rows
from estate_analytics.sources.database import Database
from estate_analytics.sources.stored import REASON_COLUMN

TABLE_BY_CONSTRAINT = {"phone": "person", "contract": "monthly_bill"}


class RuleRefused(ValueError):
    """Raised when a constraint cannot be enabled because existing rows violate it."""


def check_constraint(
    database: Database, rule: str, as_of: date, df: DataFrame | None = None
) -> DataFrame:
    """Add a ``reason`` column that is set on violating rows. ``df`` defaults to the constraint's stored table."""
    df = database.read(TABLE_BY_CONSTRAINT[rule]) if df is None else df
    if rule == "phone":
        return df.withColumn(
            REASON_COLUMN, when(~is_valid_phone(col("phone")), "bad_phone")
        )
    terms = facts.terms_table(
        database.read("service"), database.read("contractor"), "contract_end"
    )
    joined_df = lookup_join(
        with_join_keys(df, "service_id"), terms, "service_key", "left"
    )
    return joined_df.select(
        *df.columns,
        when(~facts.is_contract_active(as_of), "inactive_contract").alias(
            REASON_COLUMN
        ),
    )


def add_rule(database: Database, rule: str, as_of: date) -> None:
    """Enforce the constraint on all subsequent writes.

    Raises:
        RuleRefused: If an existing row violates the constraint. The database is left unchanged.
    """
    if rule not in database.rules():
        if (
            violation_count := check_constraint(database, rule, as_of)
            .filter(isnotnull(REASON_COLUMN))
            .count()
        ):
            raise RuleRefused(
                f"{violation_count} rows of {TABLE_BY_CONSTRAINT[rule]} break the {rule} rule"
            )
        database.enforce(database.rules() | {rule})


def quarantine_failing(database: Database, rule: str, as_of: date) -> None:
    """Move rows that violate the constraint to the quarantine table, which is written first to avoid data loss."""
    table_name = TABLE_BY_CONSTRAINT[rule]
    checked_df = check_constraint(database, rule, as_of)
    database.quarantine(table_name).extend(checked_df.filter(isnotnull(REASON_COLUMN)))
    database.replace(table_name, checked_df.filter(isnull(REASON_COLUMN)))


def roll_out_constraint(
    database: Database,
    rule: str,
    source_tables: Mapping[str, DataFrame],
    as_of: date,
    cipher: Cipher,
) -> Iterator[dict]:
    """Roll out a constraint in four steps, yielding the table's status after each.

    The steps are: try to add the constraint, quarantine the violating rows, add the constraint, and verify that the
    reopened database rejects the violating rows in ``source_tables``.
    """
    table_name = TABLE_BY_CONSTRAINT[rule]

    def reinsert_invalid_rows() -> None:
        invalid_df = (
            check_constraint(database, rule, as_of, source_tables[table_name])
            .filter(isnotnull(REASON_COLUMN))
            .drop(REASON_COLUMN)
        )
        insert_rows(
            Database.at(database.folder),
            table_name,
            invalid_df,
            as_of=as_of,
            cipher=cipher,
        )

    add_constraint = partial(add_rule, database, rule, as_of)
    for step, action in enumerate(
        [
            add_constraint,
            partial(quarantine_failing, database, rule, as_of),
            add_constraint,
            reinsert_invalid_rows,
        ],
        start=1,
    ):
        outcome = {
            "rule": rule,
            "step": step,
            "table_name": table_name,
            "refused": _is_rejected(action),
        }
        row_count, violation_count = (
            check_constraint(database, rule, as_of)
            .agg(count("*"), count(REASON_COLUMN))
            .first()
        )
        yield outcome | {
            "in_force": rule in database.rules(),
            "rows_stored": row_count,
            "rows_failing": violation_count,
            "rows_quarantined": database.quarantine(table_name).read().count(),
        }


def _is_rejected(action: Callable[[], None]) -> bool:
    try:
        action()
    except (RuleRefused, RuleViolation):
        return True
    return False
