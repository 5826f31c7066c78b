"""Checks that list the values violating a single rule, across a dataset of raw tables keyed by name.

Row-level rules scan each table once, regardless of its number of columns, and require no shuffle.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from estate_analytics.functions.keys import significant_length, with_join_keys
from estate_analytics.functions.parsing import PARSERS, is_valid_phone
from estate_analytics.model import RAW_TABLES, Field, TextFormat
from estate_analytics.operators import integrity
from estate_analytics.operators.joins import lookup_join, union_all
from estate_analytics.plans import facts
from estate_analytics.plans.quality import rules

Dataset = Mapping[str, DataFrame]

VALUE_COLUMNS = {
    TextFormat.DATE: "date_value",
    TextFormat.TIME: "seconds_value",
    TextFormat.BIT: "bit_value",
}


def find_missing_values(dataset: Dataset) -> DataFrame:
    """Return one row for each null in a required column."""
    unpivoted = _unpivot_fields(
        dataset,
        lambda field: field.required,
        lambda field: [isnull(field.name).alias("missing")],
        rules.lacks_value,
    )
    return unpivoted.filter("missing").drop("missing")


def find_overlong_values(dataset: Dataset) -> DataFrame:
    """Return the actual and maximum length of each string over its column's limit, without exposing the value."""

    def build_length_columns(field: Field) -> list[Column]:
        return [
            significant_length(field.name).alias("actual_length"),
            lit(field.max_length).alias("max_length"),
        ]

    unpivoted = _unpivot_fields(
        dataset, lambda field: field.max_length, build_length_columns, rules.is_too_long
    )
    return unpivoted.filter("actual_length > max_length")


def check_type_conversions(dataset: Dataset) -> DataFrame:
    """Return one row per date, time or bit string, with its parsed value and a ``failed`` flag for parse errors."""

    def build_conversion_columns(field: Field) -> list[Column]:
        raw_text = col(field.name)
        parsed_values = [
            (
                PARSERS[text_format](raw_text)
                if text_format is field.text_format
                else lit(None).cast(text_format.value)
            ).alias(name)
            for text_format, name in VALUE_COLUMNS.items()
        ]
        return [raw_text.alias("raw_text"), *parsed_values]

    is_parsed = rules.any_of(isnotnull(name) for name in VALUE_COLUMNS.values())
    unpivoted = _unpivot_fields(
        dataset, lambda field: field.text_format, build_conversion_columns
    )
    return unpivoted.withColumn("failed", isnotnull("raw_text") & ~is_parsed)


def _unpivot_fields(
    dataset: Dataset,
    field_filter: Callable[[Field], object],
    build_columns: Callable[[Field], list[Column]],
    row_filter: Callable[[tuple[Field, ...]], Column] | None = None,
) -> DataFrame:
    """Unpivot matching fields into ``table_name``, ``row_key``, ``column_name`` and the ``build_columns`` output."""
    unpivoted_tables = []
    for name, df in dataset.items():
        table = RAW_TABLES[name]
        if fields := tuple(filter(field_filter, table.fields)):
            field_structs = array(
                *(
                    struct(lit(field.name).alias("column_name"), *build_columns(field))
                    for field in fields
                )
            )
            row_key = col(table.key[0].name).cast("string").alias("row_key")
            filtered = df.filter(row_filter(fields)) if row_filter else df
            unpivoted_tables.append(
                filtered.select(
                    lit(name).alias("table_name"), row_key, inline(field_structs)
                )
            )
    return union_all(unpivoted_tables)


def find_orphaned_keys(dataset: Dataset) -> DataFrame:
    """Return each foreign key value that has no matching parent, with its row count."""
    return _check_foreign_keys(dataset, integrity.missing_parents, lambda field: True)


def find_noncanonical_keys(dataset: Dataset) -> DataFrame:
    """Return each string foreign key that differs from its parent key only in case or padding."""
    return _check_foreign_keys(
        dataset, integrity.respelled_keys, lambda field: field.is_text
    )


def _check_foreign_keys(
    dataset: Dataset,
    check: Callable[..., DataFrame],
    field_filter: Callable[[Field], bool],
) -> DataFrame:
    return union_all(
        check(df, field.name, dataset[field.parent], rules.parent_key(field)).select(
            lit(name).alias("table_name"), lit(field.name).alias("column_name"), "*"
        )
        for name, df in dataset.items()
        for field in filter(field_filter, RAW_TABLES[name].foreign_keys)
    )


def find_bills_without_contract(
    bill: DataFrame, service: DataFrame, contractor: DataFrame, as_of: date
) -> DataFrame:
    """Return the bills with no active contract on ``as_of``, with the first failing check as the ``reason``.

    The rule is evaluated against the write date, not the bill date.
    """
    reason = (
        when(isnull("known_id"), "unknown_service")
        .when(isnull("contractor_id"), "unknown_contractor")
        .when(isnull("contract_end"), "no_end_date")
        .otherwise("ended")
    )
    terms = facts.terms_table(
        service, contractor, "service_id", "contractor_id", "contract_end"
    )
    terms_lookup = terms.withColumnRenamed("service_id", "known_id")
    rejected_bills = lookup_join(
        with_join_keys(bill, "service_id"), terms_lookup, "service_key", "left"
    ).filter(~facts.is_contract_active(as_of))
    return rejected_bills.select(
        "receipt_no", "service_id", "contract_end", reason.alias("reason")
    )


def find_invalid_phones(person: DataFrame) -> DataFrame:
    """Return the persons whose phone number is ``missing`` or ``malformed``."""
    reason = when(isnull("phone"), "missing").otherwise("malformed")
    return person.filter(~is_valid_phone(col("phone"))).select(
        "person_id", "phone", reason.alias("reason")
    )
