"""Feature building that the models share."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, lit, zeroifnull

from estate_analytics.operators.joins import lookup_join
from estate_analytics.operators.numbering import number_rows


def with_target_encoding(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    name: str,
    *,
    prior: Column,
    weight: float
) -> DataFrame:
    """Add ``name``: the mean ``label`` of the history rows with the same keys, drawn towards ``prior``.

    The prior counts as ``weight`` rows, so a rare or unseen group gets little more than the prior. This turns
    a category with any number of values into one number.
    """
    groups = history.groupBy(*keys).agg(
        F.sum("label").alias("_sum"), count("label").alias("_rows")
    )
    mean = (zeroifnull("_sum") + weight * prior) / (zeroifnull("_rows") + weight)
    return (
        lookup_join(rows, groups, keys, "left")
        .withColumn(name, mean)
        .drop("_sum", "_rows")
    )


def to_feature_vector(features: Sequence[Column]) -> Column:
    """The features as the ``features`` column that MLlib expects."""
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")


def linear_score(features: Sequence[Column], model) -> Column:
    """A fitted linear model's score as a plain expression, which stays inside generated code."""
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(float(model.intercept)))


def rank_service_types_by_popularity(usage: DataFrame) -> DataFrame:
    """From one row per apartment and ``kind``: each kind's ``takers`` and its ``place``, 1 for the most taken."""
    takers = usage.groupBy("kind").agg(count("*").alias("takers"))
    return number_rows(takers, "place", [desc("takers"), "kind"])
