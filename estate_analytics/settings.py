"""Job settings read from the Spark session configuration."""

from datetime import date

from pyspark.sql import SparkSession

AS_OF_SETTING = "spark.estate.asOf"
DEFAULT_AS_OF = date(2024, 1, 1)


def get_business_date(spark: SparkSession) -> date:
    """Return the business (as-of) date.

    The date comes from configuration, never the system clock, so contract evaluation is reproducible across reruns.
    """
    return date.fromisoformat(spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF.isoformat()))
