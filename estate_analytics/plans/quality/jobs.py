"""Entry points for the data-quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from estate_analytics.functions.crypto import Cipher
from estate_analytics.functions.periods import is_before
from estate_analytics.operators import integrity
from estate_analytics.plans.quality import checks
from estate_analytics.plans.quality.audit import audit
from estate_analytics.settings import get_business_date
from estate_analytics.sources.raw import read_dataset, read_table, read_tables


def audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per table and rule, and report whether the rule could be enforced on the business date."""
    return audit(read_dataset(spark, data_dir), get_business_date(spark))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of all tables."""
    return checks.find_missing_values(read_dataset(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length."""
    return checks.find_overlong_values(read_dataset(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date, time and bit text with its typed value, flagged where it cannot be read."""
    return checks.check_type_conversions(
        read_dataset(spark, data_dir, ("community_event", "recreation_room", "parking"))
    )


def check_primary_key(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Find primary key violations in new parking rows, treating assignments before ``cutoff`` as existing rows."""
    parking = read_table(spark, data_dir, "parking")
    is_existing = is_before("assigned_at", cutoff)
    violations = integrity.find_key_violations(
        parking.filter(~is_existing), ["parking_id"], parking.filter(is_existing)
    )
    return violations.withColumnRenamed("parking_id", "parking_key")


def check_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendance records that are duplicated or have a null person or event ID."""
    violations = integrity.find_key_violations(
        read_table(spark, data_dir, "event_attendee"), ["person_id", "event_id"]
    )
    return violations.replace("repeated_in_batch", "repeated_key", "rule").selectExpr(
        "person_id", "event_id AS event_key", "rule", "batch_rows AS row_count"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find residents with duplicate SSNs. The scan outputs only their fingerprints, computed with an ephemeral key."""
    fingerprint = Cipher(spark).fingerprint(col("ssn")).alias("fingerprint")
    person_fingerprints = read_table(spark, data_dir, "person").select(
        "person_id", fingerprint
    )
    duplicates = integrity.find_duplicate_values(
        person_fingerprints, "fingerprint", "person_id"
    )
    return duplicates.selectExpr("person_id", "first_id AS first_person_id", "holders")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row, across all tables."""
    return checks.find_orphaned_keys(read_dataset(spark, data_dir))


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that differ from their parent key only in case or padding, along with the canonical value."""
    parent_tables = ("apartment", "contractor", "service", "community_event")
    child_tables = ("monthly_bill", "person", "parking", "event_attendee")
    return checks.find_noncanonical_keys(
        read_dataset(spark, data_dir, parent_tables + child_tables)
    )


def check_active_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that would be rejected because they have no active contract on the business date."""
    tables = read_tables(spark, data_dir, "monthly_bill", "service", "contractor")
    return checks.find_bills_without_contract(*tables, get_business_date(spark))


def check_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find residents whose phone number is missing or malformed."""
    return checks.find_invalid_phones(read_table(spark, data_dir, "person"))
