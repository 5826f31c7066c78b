"""Bulk database writes with constraint enforcement: insert atomically, or quarantine invalid rows."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
)

from estate_analytics.concurrency import run_in_dependency_order, run_concurrently
from estate_analytics.functions.crypto import Cipher
from estate_analytics.functions.keys import match_key
from estate_analytics.functions.parsing import parse_text_columns
from estate_analytics.model import Field, Table, encrypted_column_names
from estate_analytics.operators.integrity import (
    has_unique_integers,
    find_key_violations,
)
from estate_analytics.operators.joins import is_broadcastable, union_all
from estate_analytics.operators.numbering import next_sequence_value, number_rows
from estate_analytics.plans.loading.screening import reject_duplicates, validate_rows
from estate_analytics.sources.database import Database
from estate_analytics.sources.stored import REASON_COLUMN
from estate_analytics.sources.workspace import materialize

log = logging.getLogger(__name__)


class RuleViolation(ValueError):
    """Raised when an insert is rejected because rows violate a constraint.

    Attributes:
        counts: the number of invalid rows by reason.
        bad_rows: the invalid rows, with their ``reason``.
        good_rows: the valid rows of the rejected insert.
    """

    def __init__(self, table: str, counts: dict[str, int], validated: DataFrame):
        super().__init__(f"nothing was inserted into {table}: {counts}")
        self.counts = counts
        self.bad_rows = validated.filter(isnotnull(REASON_COLUMN))
        self.good_rows = validated.filter(isnull(REASON_COLUMN)).drop(REASON_COLUMN)


def insert_rows(
    database: Database,
    name: str,
    rows: DataFrame,
    *,
    as_of: date,
    cipher: Cipher | None = None,
    order_by: Sequence[Column | str] = (),
) -> int:
    """Append all of ``rows``, or none if any violates a constraint; return the inserted row count.

    Columns are matched by name. If omitted, ``batch_id`` defaults to the next value, ``received_at`` to the start of
    ``as_of``, and any other column to null. An omitted identity key is generated in ``order_by`` order, continuing
    from the maximum stored ID; ``order_by`` may name columns outside the table. A rejected insert consumes no IDs.

    Raises:
        RuleViolation: a row violates an enforced constraint.
    """
    table = database.declared(name)
    stored = database.read(name)
    if (
        unknown_columns := set(rows.columns)
        - set(table.raw_types)
        - {column for column in order_by if isinstance(column, str)}
    ):
        raise ValueError(f"{name} has no column {', '.join(sorted(unknown_columns))}")
    id_column = (
        table.key[0].name
        if table.identity and table.key[0].name not in rows.columns
        else None
    )
    if id_column and not order_by:
        raise ValueError(f"order_by is needed to generate {id_column}")
    missing_fields = [
        field for field in table.fields if field.name not in (*rows.columns, id_column)
    ]
    with_defaults = rows.withColumns(
        {field.name: _default_value(field, stored, as_of) for field in missing_fields}
    )
    materialized = _freeze(
        validate_against_database(database, table, with_defaults, as_of, cipher)
    )
    if id_column:
        # Generated keys are unique and greater than all stored keys, so they cannot collide.
        numbered = number_rows(
            materialized,
            id_column,
            [*order_by, "_row"],
            next_sequence_value(stored, id_column),
            drop=["_row"],
        )
        validated = _reject_duplicate_secrets(database, table, numbered)
    else:
        validated = _reject_duplicate_keys(database, table, materialized)
    counts = dict(validated.groupBy(REASON_COLUMN).count().collect())
    valid_count = counts.pop(None, 0)
    if counts:
        raise RuleViolation(name, counts, validated)
    database.append(name, parse_text_columns(validated, table))
    return valid_count


def _default_value(field: Field, stored: DataFrame, as_of: date) -> Column:
    if field.name == "batch_id":
        return lit(next_sequence_value(stored, field.name)).cast(field.type)
    return lit(as_of if field.name == "received_at" else None).cast(field.type)


def insert_valid_rows(database: Database, name: str, rows: DataFrame, **options) -> int:
    """Call :func:`insert_rows`; if rejected, quarantine invalid rows and retry the rest. Return the attempt count."""
    try:
        insert_rows(database, name, rows, **options)
    except RuleViolation as error:
        log.warning("%s", error)
        database.quarantine(name).extend(error.bad_rows)
        insert_rows(database, name, error.good_rows.select(rows.columns), **options)
        return 2
    return 1


def load_tables(
    database: Database,
    inputs: Mapping[str, DataFrame],
    as_of: date,
    cipher: Cipher | None = None,
) -> None:
    """Load tables in dependency order, appending valid rows and quarantining the rest.

    Child rows are validated against the stored parents, so rejections cascade and no orphan is ever stored.
    Independent tables are loaded concurrently.
    """
    parents = {name: database.tables[name].parents & set(inputs) for name in inputs}
    run_in_dependency_order(
        database.spark,
        lambda name: _load_table(database, name, inputs[name], as_of, cipher),
        parents,
    )


def reload(
    database: Database,
    inputs: Mapping[str, DataFrame],
    as_of: date,
    cipher: Cipher | None = None,
) -> None:
    """Run a full refresh with :func:`load_tables`. Existing data stays readable until the load completes."""
    with database.rebuilding() as staging_db:
        load_tables(staging_db, inputs, as_of, cipher)


def _load_table(
    database: Database, name: str, rows: DataFrame, as_of: date, cipher: Cipher | None
) -> None:
    """Validate and load one table, writing rows only once unless duplicate key or secret checks need stable row IDs.

    If validation needs a shuffle, its result is also materialized, which is cheaper than reshuffling for the quarantine.
    """
    table = database.declared(name)
    validated = validate_against_database(database, table, rows, as_of, cipher)
    if table.secret or _may_have_duplicate_keys(rows, database.read(name), table):
        validated = _reject_duplicate_keys(database, table, _freeze(validated))
    elif not all(is_broadcastable(database.read(parent)) for parent in table.parents):
        validated = materialize(validated)
    write_valid = partial(
        database.append,
        name,
        parse_text_columns(validated.filter(isnull(REASON_COLUMN)), table),
    )
    quarantine_invalid = partial(
        database.quarantine(name).extend, validated.filter(isnotnull(REASON_COLUMN))
    )
    run_concurrently(database.spark, [write_valid, quarantine_invalid])
    log.info("loaded %s", database.qualified(name))


def _may_have_duplicate_keys(rows: DataFrame, stored: DataFrame, table: Table) -> bool:
    key_columns = [field.name for field in table.key]
    if rows.select(key_columns).dtypes != stored.select(key_columns).dtypes:
        return True
    if table.identity:
        return not has_unique_integers(
            rows.select(key_columns).union(stored.select(key_columns)), key_columns[0]
        )
    return not find_key_violations(rows, key_columns, stored).isEmpty()


def validate_against_database(
    database: Database,
    table: Table,
    rows: DataFrame,
    as_of: date,
    cipher: Cipher | None = None,
) -> DataFrame:
    """Run :func:`validate_rows` against the stored parent tables."""
    if table.secret and cipher:
        cipher.require_own(database.read(table.name), table.secret)
    required_tables = table.parents | (
        {"contractor"} if table.needs_contract else set()
    )
    return validate_rows(
        rows,
        table,
        {name: database.read(name) for name in required_tables},
        written_on=as_of,
        cipher=cipher,
    )


def _freeze(validated: DataFrame) -> DataFrame:
    """Add a unique ``_row`` ID and materialize, so that every downstream step sees the same rows."""
    return materialize(validated.withColumn("_row", monotonically_increasing_id()))


def _reject_duplicate_keys(
    database: Database, table: Table, frozen: DataFrame
) -> DataFrame:
    stored = database.read(table.name)
    key_columns = [field.name for field in table.key]
    validated = reject_duplicates(
        frozen, key_columns, "duplicate_key", first_by="_row", stored=stored
    ).drop("_row")
    return _reject_duplicate_secrets(database, table, validated)


def _reject_duplicate_secrets(
    database: Database, table: Table, validated: DataFrame
) -> DataFrame:
    if not table.secret:
        return validated
    stored, (_, fingerprint) = database.read(table.name), encrypted_column_names(
        table.secret
    )
    return reject_duplicates(
        validated,
        [fingerprint],
        f"duplicate_{table.secret}",
        first_by=table.key[0].name,
        stored=stored,
    )


def split_room_list(room_list: DataFrame) -> dict[str, DataFrame]:
    """Normalize the raw room list into ``recreation_room`` and an ``activity`` table with one row per activity."""
    activities = (
        room_list.filter("activity_id IS NOT NULL")
        .groupBy(match_key("activity_id").alias("activity_key"))
        .agg(
            F.min("activity_id").alias("activity_id"),
            F.min("activity_name").alias("activity_name"),
        )
    )
    return {
        "activity": activities.drop("activity_key"),
        "recreation_room": room_list.drop("activity_name"),
    }


def summarize_load(database: Database, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's input (``offered``) rows, and its ``loaded`` and ``rejected`` rows as read from storage."""
    outcomes = ("offered", "loaded", "rejected")
    tagged = union_all(
        rows.selectExpr(f"'{name}' AS table_name", f"'{outcome}' AS outcome")
        for name in inputs
        for outcome, rows in zip(
            outcomes,
            (inputs[name], database.read(name), database.quarantine(name).read()),
        )
    )
    placeholder_rows = database.spark.range(1).select(
        explode(lit(list(inputs))).alias("table_name")
    )
    counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes
    )
    return union_all([tagged, placeholder_rows]).groupBy("table_name").agg(*counts)


def copy_tables(
    database: Database, inputs: Mapping[str, DataFrame], cipher: Cipher | None = None
) -> None:
    """Write tables without validation. Types are still converted and secret columns are still encrypted."""

    def copy_table(table: Table, rows: DataFrame) -> None:
        database.append(
            table.name,
            parse_text_columns(
                cipher.seal(rows, table.secret) if table.secret else rows, table
            ),
        )

    run_concurrently(
        database.spark,
        [
            partial(copy_table, database.tables[name], rows)
            for name, rows in inputs.items()
        ],
    )
