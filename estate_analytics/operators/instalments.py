"""Split a large load into batches that can be run and retried independently."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def split_by_range(df: DataFrame, column: str, num_ranges: int) -> dict[str, Column]:
    """Return labelled predicates that split a non-null integer column into equal-width ranges, in ascending order.

    The ranges are deterministic for a given input, and each label includes its bounds. The predicates are pushed down
    to the Parquet scan, so data clustered by the column is read only once across all ranges.
    """
    if num_ranges < 1:
        raise ValueError("there must be at least one part")
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return {}
    bounds = sorted(
        {
            min_value + (max_value + 1 - min_value) * i // num_ranges
            for i in range(num_ranges + 1)
        }
    )
    return {
        f"{column}_{start}_to_{end - 1}": col(column).between(start, end - 1)
        for start, end in pairwise(bounds)
    }
