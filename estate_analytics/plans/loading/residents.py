"""Bulk resident registration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, right, rtrim

from estate_analytics.functions.crypto import Cipher
from estate_analytics.model import PERSON, to_ddl
from estate_analytics.plans.loading.identity import append_with_sequential_ids
from estate_analytics.plans.loading.screening import reject_duplicates, validate_rows
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.stored import REASON_COLUMN, IngestionTable
from estate_analytics.sources.workspace import materialize


def get_resident_table(folder: Folder) -> IngestionTable:
    """Return the resident table, with sequential IDs, encrypted SSNs and a quarantine for rejected registrations."""
    return IngestionTable(
        folder, to_ddl({"resident_no": "bigint", **PERSON.stored_types})
    )


def register_residents(
    table: IngestionTable,
    person: DataFrame,
    apartment: DataFrame,
    cipher: Cipher,
    label: str | None = None,
) -> None:
    """Validate, encrypt and store registrations, assigning sequential IDs in ``person_id`` order.

    An SSN is a duplicate if a stored resident or an earlier valid registration has it. Encryption is
    nondeterministic, so duplicates are detected by comparing keyed fingerprints rather than ciphertexts.
    """
    cipher.require_own(table.read(), "ssn")
    validated = materialize(
        validate_rows(person, PERSON, {"apartment": apartment}, cipher=cipher)
    )
    flagged = reject_duplicates(
        validated,
        ["ssn_fingerprint"],
        "duplicate_ssn",
        first_by="person_id",
        stored=table.read(),
    )
    append_with_sequential_ids(table, flagged, "resident_no", ["person_id"], label)


def get_registration_statuses(table: IngestionTable, cipher: Cipher) -> DataFrame:
    """Return the ``status`` of every registration, with the last four SSN characters for stored residents."""
    ssn_last4 = right(rtrim(cipher.decrypt(col("ssn_cipher"))), lit(4)).alias(
        "ssn_last4"
    )
    stored = table.read().select(
        "person_id",
        lit("stored").alias("status"),
        "resident_no",
        "apartment_no",
        ssn_last4,
    )
    rejected = table.read_quarantine().select(
        "person_id", col(REASON_COLUMN).alias("status")
    )
    return stored.unionByName(rejected, allowMissingColumns=True)
