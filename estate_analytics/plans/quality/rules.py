"""Validation rules as row-level predicates, shared by the checks, the audit and the loaders."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from estate_analytics.functions.keys import significant_length
from estate_analytics.functions.parsing import PARSERS
from estate_analytics.model import STORED_TABLES, Field, Table
from estate_analytics.operators.integrity import any_null, normalise_for_comparison
from estate_analytics.operators.joins import hint_hash_join, lookup_join
from estate_analytics.plans import facts

SERVICE_TERMS = "service_terms"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning a false literal if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def lacks_value(fields: tuple[Field, ...]) -> Column:
    """Check whether any required column is null."""
    return any_null(field.name for field in fields if field.required)


def is_too_long(fields: tuple[Field, ...]) -> Column:
    """Check whether any string exceeds its column's maximum length."""
    return any_of(
        significant_length(field.name) > field.max_length
        for field in fields
        if field.max_length
    )


def is_unparseable(fields: tuple[Field, ...]) -> Column:
    """A date, time or bit is given but cannot be read."""
    column_parsers = [
        (col(field.name), PARSERS[field.text_format])
        for field in fields
        if field.text_format
    ]
    return any_of(
        column.isNotNull() & parse(column).isNull() for column, parse in column_parsers
    )


def parent_key(field: Field) -> str:
    """Return the name of the key column that a foreign key references."""
    return STORED_TABLES[field.parent].key[0].name


def canonical_parent_key(field: Field) -> Column:
    """Return the key as it appears in the parent table, or null if unmatched. Requires :func:`join_parents`."""
    return col(f"_parent_{field.name}")


def is_orphan(field: Field) -> Column:
    """Check whether a non-null foreign key has no matching parent. Requires :func:`join_parents`."""
    return col(field.name).isNotNull() & canonical_parent_key(field).isNull()


def with_service_terms(parents: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """Return the bills' parent tables plus a lookup of each service's ``contract_end``, for reuse across batches."""
    if SERVICE_TERMS in parents:
        return parents
    terms = facts.terms_table(
        parents["service"], parents["contractor"], "service_id", "contract_end"
    )
    return {**parents, SERVICE_TERMS: terms}


def join_parents(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join the parent table of each foreign key. For bills, also add the service's ``contract_end``."""
    for field in table.foreign_keys:
        parent = parents[field.parent]
        key_col = parent_key(field)
        extra_cols = []
        if table.needs_contract and field.parent == "service":
            parent = with_service_terms(parents)[SERVICE_TERMS]
            extra_cols = ["contract_end"]
        parent_lookup = parent.select(
            normalise_for_comparison(parent, key_col), key_col, *extra_cols
        ).toDF("_key", f"_parent_{field.name}", *extra_cols)
        df = lookup_join(
            df.withColumn("_key", normalise_for_comparison(df, field.name)),
            hint_hash_join(parent_lookup),
            "_key",
            "left",
        ).drop("_key")
    return df
