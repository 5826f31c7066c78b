"""Column-level encryption, with HMAC fingerprints for equality checks on encrypted values."""

import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    col,
    concat,
    lit,
    sha2,
    try_aes_decrypt,
    unhex,
    when,
)

from estate_analytics.functions.keys import match_key
from estate_analytics.model import encrypted_column_names

KEY_BYTES = 16
# Inner and outer padding bytes of HMAC (RFC 2104).
INNER_PAD, OUTER_PAD = 0x36, 0x5C


def generate_key() -> bytes:
    """Generate a random AES-128 key."""
    return secrets.token_bytes(KEY_BYTES)


class Cipher:
    """Builds encryption, decryption and fingerprint expressions for a single AES-128 key.

    The key is passed to the executors through a scalar subquery. A literal would appear in query
    plans and leak into event logs and error messages.

    If no key is given, a random one is generated, which suits jobs that do not need to decrypt after the run.
    """

    def __init__(self, spark: SparkSession, key: bytes | None = None):
        key = generate_key() if key is None else key
        if len(key) != KEY_BYTES:
            raise ValueError(f"an AES-128 key has {KEY_BYTES} bytes, not {len(key)}")
        hmac_key = hmac.digest(key, b"fingerprint", "sha256").ljust(
            hashlib.sha256().block_size, b"\0"
        )
        key_material = {
            "aes": [key],
            "inner": [bytes(byte ^ INNER_PAD for byte in hmac_key)],
            "outer": [bytes(byte ^ OUTER_PAD for byte in hmac_key)],
        }
        self._material = spark.createDataFrame(pa.table(key_material))

    def encrypt(self, plaintext: Column) -> Column:
        """Encrypt with AES-GCM and a new nonce per row, so equal values produce different ciphertexts."""
        return aes_encrypt(plaintext.cast("binary"), self._key("aes"), lit("GCM"))

    def decrypt(self, ciphertext: Column) -> Column:
        """Decrypt to a string. A wrong key or corrupt ciphertext fails the job."""
        return aes_decrypt(ciphertext, self._key("aes"), lit("GCM")).cast("string")

    def can_decrypt(self, ciphertext: Column) -> Column:
        """Check whether the value was encrypted with this key. Returns null for null input."""
        decrypted = try_aes_decrypt(ciphertext, self._key("aes"), lit("GCM"))
        return when(ciphertext.isNotNull(), decrypted.isNotNull())

    def fingerprint(self, plaintext: Column) -> Column:
        """Compute the HMAC-SHA-256 of the value's match key.

        An unkeyed hash of a nine-digit value can be brute-forced; an HMAC cannot without the key.
        """
        inner_hash = unhex(
            sha2(concat(self._key("inner"), match_key(plaintext).cast("binary")), 256)
        )
        return unhex(sha2(concat(self._key("outer"), inner_hash), 256))

    def seal(self, df: DataFrame, column: str) -> DataFrame:
        """Replace a sensitive column with ciphertext and fingerprint columns."""
        ciphertext_col, fingerprint_col = encrypted_column_names(column)
        plaintext = col(column)
        encrypted_columns = {
            ciphertext_col: self.encrypt(plaintext),
            fingerprint_col: self.fingerprint(plaintext),
        }
        return df.withColumns(encrypted_columns).drop(column)

    def unseal(self, df: DataFrame, column: str) -> DataFrame:
        """Restore the plaintext column that :meth:`seal` replaced."""
        ciphertext_col, fingerprint_col = encrypted_column_names(column)
        return df.withColumn(column, self.decrypt(col(ciphertext_col))).drop(
            ciphertext_col, fingerprint_col
        )

    def owns(self, encrypted_df: DataFrame, column: str) -> bool:
        """Check whether the column is encrypted with this key or has no encrypted values yet.

        Each table uses a single key, so checking one row is enough.
        """
        ciphertext = col(encrypted_column_names(column)[0])
        sample_row = (
            encrypted_df.filter(ciphertext.isNotNull())
            .select(self.can_decrypt(ciphertext))
            .first()
        )
        return sample_row is None or sample_row[0]

    def require_own(self, encrypted_df: DataFrame, column: str) -> None:
        """Raise ``ValueError`` if the table uses a different key, since new fingerprints would never match it."""
        if not self.owns(encrypted_df, column):
            raise ValueError(
                f"the stored {column} values were encrypted under another key"
            )

    def _key(self, name: str) -> Column:
        return self._material.select(name).scalar()
