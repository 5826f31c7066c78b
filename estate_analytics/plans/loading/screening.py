"""Row-level validation of incoming data.

Every step preserves all rows and populates ``reason`` with the first rule the row violates, or null if it is valid.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from estate_analytics.functions.crypto import Cipher
from estate_analytics.functions.parsing import is_valid_phone, parse_as
from estate_analytics.model import Table
from estate_analytics.operators.integrity import normalise_for_comparison
from estate_analytics.operators.joins import (
    lookup_join,
    filter_by_batch_keys,
    union_all,
)
from estate_analytics.plans import facts
from estate_analytics.plans.quality import rules
from estate_analytics.sources.stored import REASON_COLUMN
from estate_analytics.sources.workspace import materialize_and_count


def validate_rows(
    rows: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    *,
    written_on: Column | date | None = None,
    cipher: Cipher | None = None,
    waived: Collection[str] = (),
) -> DataFrame:
    """Validate each row against its column constraints and parent tables.

    Rejection reasons, in priority order, are ``missing_value``, ``too_long``, ``bad_format``, ``bad_phone``,
    ``unknown_<parent>`` and ``inactive_contract``. Foreign keys take the parent's canonical value in valid rows and
    are unchanged otherwise. A secret column is encrypted in all rows, so no downstream step can write its plaintext.

    Args:
        parents: the parent tables by name; must also include ``contractor`` for bills.
        written_on: the date on which a bill's contract must be active.
        waived: rejection reasons whose checks are skipped.
    """
    if table.secret and cipher is None:
        raise ValueError(
            f"{table.name} holds a secret column and cannot be loaded without a cipher"
        )
    if table.needs_contract and written_on is None:
        raise ValueError(f"{table.name} cannot be loaded without a day of writing")
    typed = _cast_to_declared_types(rows, table)
    failure_conditions = _build_failure_conditions(typed, table, written_on)
    reason = coalesce(
        REASON_COLUMN,
        *(
            when(condition, name)
            for name, condition in failure_conditions.items()
            if name not in waived
        ),
    )
    flagged = rules.join_parents(typed, table, parents).withColumn(
        REASON_COLUMN, reason
    )
    canonical_keys = {
        field.name: when(
            isnull(REASON_COLUMN), rules.canonical_parent_key(field)
        ).otherwise(col(field.name))
        for field in table.foreign_keys
        if field.is_text
    }
    validated = flagged.withColumns(canonical_keys).select(*rows.columns, REASON_COLUMN)
    return cipher.seal(validated, table.secret) if table.secret else validated


def _cast_to_declared_types(rows: DataFrame, table: Table) -> DataFrame:
    """Cast columns that match neither their raw nor their stored type, flagging lossy casts as ``bad_format``."""
    input_types = dict(rows.dtypes)
    stored_types = table.stored_types
    casts = {
        name: (
            parse_as(col(name), raw_type)
            if input_types[name] == "string"
            else col(name).try_cast(raw_type)
        )
        for name, raw_type in table.raw_types.items()
        if name in input_types
        and input_types[name] not in (raw_type, stored_types.get(name))
    }

    def is_lossy_cast(name: str, value: Column) -> Column:
        """Detect strings that fail strict parsing and other values that do not round-trip, such as 1.9 cast to int."""
        restored = (
            when(value.isNotNull(), col(name))
            if input_types[name] == "string"
            else value.try_cast(input_types[name])
        )
        return ~restored.eqNullSafe(col(name))

    has_lossy_cast = rules.any_of(
        is_lossy_cast(name, value) for name, value in casts.items()
    )
    return rows.withColumns(
        {**casts, REASON_COLUMN: when(has_lossy_cast, "bad_format")}
    )


def _build_failure_conditions(
    rows: DataFrame, table: Table, written_on: Column | date | None
) -> dict[str, Column]:
    types = dict(rows.dtypes)
    # An identity column is absent until generated, and an overlong phone number is reported as bad_phone.
    fields = tuple(
        field
        for field in table.fields
        if field.name in types and field.name != table.phone
    )
    conditions = {
        "missing_value": rules.lacks_value(fields),
        "too_long": rules.is_too_long(fields),
        "bad_format": rules.is_unparseable(
            tuple(field for field in fields if types[field.name] == "string")
        ),
    }
    if table.phone:
        conditions["bad_phone"] = ~is_valid_phone(col(table.phone))
    conditions |= {
        f"unknown_{field.parent}": rules.is_orphan(field)
        for field in table.foreign_keys
    }
    if table.needs_contract:
        conditions["inactive_contract"] = ~facts.is_contract_active(written_on)
    return conditions


def reject_duplicates(
    validated: DataFrame,
    unique_columns: Sequence[str],
    reason: str,
    *,
    first_by: str,
    stored: DataFrame,
) -> DataFrame:
    """Set ``reason`` on each valid row whose ``unique_columns`` duplicate a stored row or an earlier valid row.

    ``first_by`` is a column that uniquely identifies and orders the valid rows; its values must be stable across
    evaluations. Already rejected rows cause no conflicts. Only keys are shuffled, and the row to keep is selected
    with an aggregation rather than a window, so a heavily skewed key does not overload a single task.
    """
    keys = {
        f"_unique_{n}": normalise_for_comparison(validated, column)
        for n, column in enumerate(unique_columns)
    }
    keyed = validated.withColumns(keys)
    candidates = keyed.filter(isnull(REASON_COLUMN)).select(
        *keys, col(first_by).alias("_claim")
    )
    if not stored.isEmpty():
        candidates = union_all(
            [
                candidates,
                filter_by_batch_keys(
                    stored.withColumns(keys).select(*keys), candidates, list(keys)
                ),
            ]
        )
    retained_row_id = expr("if(count(_claim) = count(*), min(_claim), NULL) AS _winner")
    duplicate_keys, duplicate_count = materialize_and_count(
        candidates.groupBy(*keys)
        .agg(expr("count(*) AS _claims"), retained_row_id)
        .filter("_claims > 1")
    )
    if not duplicate_count:
        return validated
    updated_reason = coalesce(
        REASON_COLUMN,
        when(expr(f"_claims > 1 AND {first_by} IS DISTINCT FROM _winner"), reason),
    )
    return (
        lookup_join(keyed, duplicate_keys, list(keys), "left")
        .withColumn(REASON_COLUMN, updated_reason)
        .select(*validated.columns)
    )
