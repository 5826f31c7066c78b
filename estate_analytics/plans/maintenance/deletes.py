"""Delete rows while enforcing referential integrity. Deletes never cascade or leave orphaned rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from estate_analytics.model import STORED_TABLES, get_referencing_keys
from estate_analytics.operators.integrity import (
    normalise_for_comparison,
    count_referencing_rows,
)
from estate_analytics.operators.joins import union_all
from estate_analytics.sources.database import Database


class DeleteRestrictedError(ValueError):
    """Raised when child rows still reference the rows to delete; ``blocking_rows`` is the number of child rows."""

    def __init__(self, table: str, blocking_rows: int):
        super().__init__(
            f"nothing was deleted from {table}: {blocking_rows} rows of other tables depend on it"
        )
        self.blocking_rows = blocking_rows


def delete_from(
    database: Database, table_name: str, condition: Column | None = None
) -> int:
    """Delete the rows matching ``condition`` (all rows by default) and return the number deleted.

    Raises:
        DeleteRestrictedError: If a stored child row references any matching row. No rows are deleted.
    """
    df = database.read(table_name)
    key_column = database.tables[table_name].key[0].name
    to_delete_df = df if condition is None else df.filter(condition)
    blocking_count = sum(
        count_referencing_rows(
            database.read(child.name), field.name, to_delete_df, key_column
        )
        for child, field in get_referencing_keys(table_name, database.tables.values())
    )
    if blocking_count:
        raise DeleteRestrictedError(table_name, blocking_count)
    deleted_count = to_delete_df.count()
    if condition is None:
        database.clear(table_name)
    elif deleted_count:
        database.replace(table_name, df.filter(~coalesce(condition, lit(False))))
    return deleted_count


def delete_unreferenced(
    database: Database, table_name: str, outside: dict[str, DataFrame] | None = None
) -> None:
    """Delete the rows of a parent table that no child row references.

    References are checked in the database's own tables and in ``outside``, which holds external tables by name.
    """
    tables = {table: database.read(table) for table in database.tables} | (
        outside or {}
    )
    foreign_key_dfs = [
        tables[child.name]
        .select(normalise_for_comparison(tables[child.name], field.name))
        .toDF("_used")
        for child, field in get_referencing_keys(
            table_name, map(STORED_TABLES.get, tables)
        )
    ]
    if not foreign_key_dfs:
        raise ValueError(
            f"no table at hand points at {table_name}, so all of its rows would count as unused"
        )
    df = tables[table_name]
    key_column = database.tables[table_name].key[0].name
    referenced_df = df.withColumn(
        "_used", normalise_for_comparison(df, key_column)
    ).join(union_all(foreign_key_dfs).distinct(), "_used", "left_semi")
    database.replace(table_name, referenced_df)
