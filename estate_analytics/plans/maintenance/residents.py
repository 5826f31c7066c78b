"""Maintain encrypted resident records: upsert registrations and rotate the encryption key."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from estate_analytics.functions.crypto import Cipher
from estate_analytics.model import PERSON, to_ddl, encrypted_column_names
from estate_analytics.plans.loading.screening import validate_rows
from estate_analytics.sources.database import Database
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.ledger import (
    IngestionLedger,
    UpsertLedger,
    id_range_partition,
)
from estate_analytics.sources.stored import SnapshotTable

LATEST_VALUE_COLUMNS = ("ssn_cipher", "person_name", "phone", "apartment_no")
# A registration requires an SSN and an apartment; the name is optional and field lengths are not validated.
REGISTRATION = replace(
    PERSON,
    fields=tuple(
        replace(field, required=field.name in ("ssn", "apartment_no"), max_length=None)
        for field in PERSON.fields
    ),
)


class ResidentRegistry:
    """Stores one current record per SSN, along with the full registration log."""

    def __init__(self, folder: Folder, cipher: Cipher):
        self.cipher = cipher
        self.registrations = IngestionLedger(
            folder / "registrations",
            to_ddl(PERSON.stored_types),
            id_range_partition("person_id"),
        )
        aggregate_types = dict.fromkeys(
            ("first_person_id", "last_person_id", "registrations"), "bigint"
        )
        attribute_types = {
            column: PERSON.stored_types[column]
            for column in ("ssn_fingerprint", *LATEST_VALUE_COLUMNS)
        }
        self.records = UpsertLedger(
            folder / "records",
            to_ddl(aggregate_types | attribute_types),
            _deduplicate_residents,
        )
        cipher.require_own(self.registrations.read(), "ssn")

    def merge(self, person: DataFrame, apartment: DataFrame) -> None:
        """Log a batch of registrations and upsert the valid ones; a resident's highest ``person_id`` is the latest.

        Already logged ``person_id`` values are skipped and the merge is associative, so the result does not depend on
        how batches are split, ordered or replayed.
        """
        self._merge_latest_logged()
        validated_df = validate_rows(
            person, REGISTRATION, {"apartment": apartment}, cipher=self.cipher
        )
        self.registrations.append(
            self.registrations.unseen(validated_df, ["person_id"])
        )
        self._merge_latest_logged()

    def _merge_latest_logged(self) -> None:
        """Merge the latest logged batch if it is pending. This also recovers a run that failed between its two writes."""
        initial_aggregates = {
            "first_person_id": col("person_id"),
            "last_person_id": col("person_id"),
            "registrations": lit(1),
        }
        for label in set(self.registrations.labels()[-1:]) - set(self.records.labels()):
            self.records.merge(
                self.registrations.read(label).withColumns(initial_aggregates), label
            )


def _deduplicate_residents(records: DataFrame) -> DataFrame:
    merged_df = records.groupBy("ssn_fingerprint").agg(
        F.min("first_person_id").alias("first_person_id"),
        F.max("last_person_id").alias("last_person_id"),
        F.sum("registrations").alias("registrations"),
        max_by(struct(*LATEST_VALUE_COLUMNS), "last_person_id").alias("latest"),
    )
    return merged_df.select("*", "latest.*").drop("latest")


def rotate_key(table: SnapshotTable, column: str, old: Cipher, new: Cipher) -> None:
    """Rewrite a table with ``column`` re-encrypted and fingerprinted under a new key.

    Plaintext exists only within a single projection and is never shuffled or written. The old version stays current
    until the new one is complete, and an incorrect old key fails the job before anything is changed.
    """
    table.replace(new.seal(old.unseal(table.read(), column), column))


def rotate_database_key(database: Database, old: Cipher, new: Cipher) -> None:
    """Rotate the key of a loaded database's person table and its quarantine table; see :func:`rotate_key`.

    The quarantine is processed first and skipped if already rotated, so an interrupted rotation can be retried.
    """
    quarantine_table = database.quarantine(PERSON.name)
    if not new.owns(quarantine_table.read(), PERSON.secret):
        rotate_key(quarantine_table, PERSON.secret, old, new)
    database.replace(
        PERSON.name,
        new.seal(old.unseal(database.read(PERSON.name), PERSON.secret), PERSON.secret),
    )


def verify_key_rotation(
    table: SnapshotTable, column: str, old: Cipher, new: Cipher
) -> DataFrame:
    """Return the stored rows with ``<column>_restored``, decrypted with the new key, and an ``old_key_works`` flag."""
    ciphertext = col(encrypted_column_names(column)[0])
    verification_columns = {
        f"{column}_restored": new.decrypt(ciphertext),
        "old_key_works": old.can_decrypt(ciphertext),
    }
    return table.read().withColumns(verification_columns)
