"""Gapless sequential IDs that start at 1 and continue across inserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from estate_analytics.operators.numbering import next_sequence_value, number_rows
from estate_analytics.sources.stored import REASON_COLUMN, IngestionTable


def append_with_sequential_ids(
    table: IngestionTable,
    rows: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    label: str | None = None,
) -> None:
    """Append rows, assigning IDs in ``order_by`` order that continue from the maximum stored in ``id_column``.

    Rows with a ``reason`` are quarantined and consume no ID. ``rows`` is evaluated more than once, so
    materialize it first if it is nondeterministic.
    """
    if label in table.labels():
        return
    with_reason = (
        rows
        if REASON_COLUMN in rows.columns
        else rows.withColumn(REASON_COLUMN, lit(None).cast("string"))
    )
    numbered = number_rows(
        with_reason.filter(isnull(REASON_COLUMN)),
        id_column,
        order_by,
        next_sequence_value(table.read(), id_column),
    )
    table.append(
        numbered.unionByName(
            with_reason.filter(isnotnull(REASON_COLUMN)), allowMissingColumns=True
        ),
        label,
    )
