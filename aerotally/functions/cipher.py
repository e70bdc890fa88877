"""AES-256 column encryption that keeps the key out of query plans and logs."""

from __future__ import annotations

import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEY_BYTES = 32


class Cipher:
    """Randomised, authenticated encryption (AES-256-GCM) of string columns with a single key.

    Spark prints literals in query plans and event logs, so the key is passed to the executors
    through a scalar subquery instead.
    """

    def __init__(self, spark: SparkSession, key: bytes) -> None:
        if not isinstance(key, bytes | bytearray) or len(key) != KEY_BYTES:
            raise ValueError(f"an AES-256 key is exactly {KEY_BYTES} bytes")
        self._holder = spark.createDataFrame(pa.table({"secret": [bytes(key)]}))
        # Identifies the key without exposing any key material.
        self.fingerprint = hmac.digest(key, b"key fingerprint", "sha256")[:8].hex()

    @classmethod
    def random(cls, spark: SparkSession) -> Cipher:
        """Create a cipher with a newly generated random key."""
        return cls(spark, secrets.token_bytes(KEY_BYTES))

    def encrypt(self, plaintext: Column) -> Column:
        """Cast a column to string and encrypt it. Equal values produce different ciphertexts."""
        return F.aes_encrypt(plaintext.cast("string"), self._holder.scalar())

    def decrypt(self, ciphertext: Column) -> Column:
        """Decrypt to a string, returning null if the key is wrong or the ciphertext is corrupt."""
        return F.try_aes_decrypt(ciphertext, self._holder.scalar()).cast("string")

    def decrypt_or_fail(self, ciphertext: Column) -> Column:
        """Decrypt to a string, preserving nulls. A wrong key or corrupt ciphertext fails the job."""
        decrypt_error = F.raise_error(
            "a stored value does not decrypt under the key given"
        )
        return F.when(
            ciphertext.isNotNull(), F.coalesce(self.decrypt(ciphertext), decrypt_error)
        )
