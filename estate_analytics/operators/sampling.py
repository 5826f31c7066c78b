"""Random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, sqrt, xxhash64

from estate_analytics.operators.ordering import running_totals
from estate_analytics.sources.workspace import materialize

# The probability that the pre-filter leaves a group with too few candidates is below exp(-SAFETY_MARGIN).
SAFETY_MARGIN = 60


def stratified_sample_exact(
    df: DataFrame,
    id_col: str,
    within: Sequence[str],
    *,
    size: str,
    quota: str,
    seed: int
) -> DataFrame:
    """Sample each group uniformly without replacement, taking the number of rows given by its ``quota`` column.

    Each row gets a pseudo-random key by hashing its id with the seed, and the lowest keys are selected, so the sample
    is independent of input order and partitioning. A Chernoff bound based on the group's row count in ``size`` gives
    a rejection threshold (Meng, 2013). Only the candidates below it, slightly more than the sample, are shuffled.
    """
    sample_size = col(quota)
    group_size = col(size)
    random_key = shiftrightunsigned(xxhash64(lit(seed), id_col), 11) / float(2**53)
    threshold = (
        sample_size
        + SAFETY_MARGIN
        + sqrt(SAFETY_MARGIN**2 + 2 * SAFETY_MARGIN * sample_size)
    ) / group_size
    ranked = running_totals(
        materialize(df.withColumn("_lot", random_key).filter(col("_lot") <= threshold)),
        {"_place": lit(1)},
        order_by=["_lot", id_col],
        band=floor(col("_lot") * sqrt(group_size)),
        within=within,
    )
    return ranked.filter(col("_place") <= sample_size).drop("_lot", "_place")
