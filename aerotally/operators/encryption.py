"""Encryption at rest for passenger birth dates.

Birth dates appear in ticket rows and in the raw values of ticket lines. In a malformed line the
birth date may be at any position, so all of the line's values are encrypted together.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.cipher import Cipher
from aerotally.sources.dataset import Dataset, Frames, OverlayDataset
from aerotally.sources.files import StoragePath
from aerotally.sources.schema import TICKETS
from aerotally.sources.store import Transaction, Snapshot, Store

PLAINTEXT_DOB_COLUMN = "birth_dt"
ENCRYPTED_DOB_COLUMN = "encrypted_dob"
ENCRYPTED_VALUES_COLUMN = "sealed_values"

_KEY_FINGERPRINT_PROPERTY = "key_fingerprint"


class KeyMismatchError(ValueError):
    """Raised when the store is not encrypted with the given key."""


def get_cipher(
    spark: SparkSession, key: bytes | None, store_root: str | None
) -> Cipher:
    """Return a cipher for ``key``. Only a temporary store may omit the key and use a random one."""
    if key is None and store_root is not None:
        raise ValueError("a key is required to encrypt a store that is kept")
    return Cipher.random(spark) if key is None else Cipher(spark, key)


def get_optional_cipher(spark: SparkSession, key: bytes | None) -> Cipher | None:
    """Return a cipher for ``key``, or None without one, for jobs that allow unencrypted stores."""
    return None if key is None else Cipher(spark, key)


def encrypt_tickets(tickets: DataFrame, cipher: Cipher | None) -> DataFrame:
    """Drop ``birth_dt`` and append ``encrypted_dob``. No-op if the column or cipher is missing."""
    if cipher is None or PLAINTEXT_DOB_COLUMN not in tickets.columns:
        return tickets
    return tickets.withColumns(_encrypted_dob_columns(cipher)).drop(
        PLAINTEXT_DOB_COLUMN
    )


def decrypt_birth_date(cipher: Cipher) -> Column:
    """Decrypt a ticket's birth date, returning null for a wrong key or corrupt ciphertext."""
    return cipher.decrypt(F.col(ENCRYPTED_DOB_COLUMN)).try_cast("date")


def encrypt_ticket_lines(lines: DataFrame, cipher: Cipher) -> DataFrame:
    """Encrypt the values of ticket lines into ``sealed_values`` and null out the plaintext."""
    return lines.withColumns(_encrypted_line_columns(cipher))


def decrypt_ticket_lines(lines: DataFrame, cipher: Cipher) -> DataFrame:
    """Reverse ``encrypt_ticket_lines``, for example to correct and resubmit a line."""
    decrypted_values = F.from_json(
        cipher.decrypt_or_fail(F.col(ENCRYPTED_VALUES_COLUMN)), "array<string>"
    )
    return lines.withColumn(
        "field_values", F.coalesce("field_values", decrypted_values)
    ).drop(ENCRYPTED_VALUES_COLUMN)


def is_encrypted(snapshot: Snapshot) -> bool:
    """Return whether the store's birth dates are encrypted."""
    return snapshot.note(_KEY_FINGERPRINT_PROPERTY) is not None


def matches_encryption_key(snapshot: Snapshot, cipher: Cipher | None) -> bool:
    """Return whether the store is encrypted with ``cipher``, or unencrypted if it is None."""
    return snapshot.note(_KEY_FINGERPRINT_PROPERTY) == (
        cipher.fingerprint if cipher else None
    )


def decrypted(snapshot: Snapshot, key: bytes) -> Dataset:
    """Return a view of an encrypted store that decrypts ``birth_dt`` on read."""
    cipher = Cipher(snapshot.spark, key)
    if not matches_encryption_key(snapshot, cipher):
        raise KeyMismatchError(f"{snapshot} is not encrypted under the key given")
    tickets = snapshot.table(TICKETS.name).withColumn(
        PLAINTEXT_DOB_COLUMN, decrypt_birth_date(cipher)
    )
    return OverlayDataset(
        Frames(snapshot.spark, {TICKETS.name: tickets.select(TICKETS.columns)}),
        snapshot,
    )


def record_encryption_key(txn: Transaction, cipher: Cipher | None) -> None:
    """Record the fingerprint of the store's current encryption key, or None if unencrypted."""
    txn.set_note(_KEY_FINGERPRINT_PROPERTY, cipher.fingerprint if cipher else None)


def ensure_encryption_key(txn: Transaction, cipher: Cipher | None) -> None:
    """Ensure that writing with ``cipher`` will not mix encryption keys in the store.

    An unencrypted store is encrypted first if a cipher is given. Raises `KeyMismatchError` if the
    store is encrypted and ``cipher`` is None or uses a different key.
    """
    if matches_encryption_key(txn, cipher):
        return
    if is_encrypted(txn):
        raise KeyMismatchError(f"{txn} is encrypted, and not under the key given")
    for table_name in txn.originals():
        columns = txn.schema(table_name).names
        if PLAINTEXT_DOB_COLUMN in columns:
            txn.rewrite_columns(
                table_name, _encrypted_dob_columns(cipher), drop=[PLAINTEXT_DOB_COLUMN]
            )
        elif "field_values" in columns:
            txn.rewrite_columns(table_name, _encrypted_line_columns(cipher))
    record_encryption_key(txn, cipher)


def rotate_key(txn: Transaction, old_cipher: Cipher, new_cipher: Cipher) -> None:
    """Re-encrypt every ciphertext in the store. Any decryption failure fails the transaction.

    The plaintext exists only within a single expression, so it is never shuffled or written.
    """
    if matches_encryption_key(txn, new_cipher):
        return
    if not matches_encryption_key(txn, old_cipher):
        raise KeyMismatchError(f"{txn} is not encrypted under the old key")
    for table_name in txn.originals():
        if encrypted_columns := {
            ENCRYPTED_DOB_COLUMN,
            ENCRYPTED_VALUES_COLUMN,
        }.intersection(txn.schema(table_name).names):
            reencrypted = {
                column: new_cipher.encrypt(old_cipher.decrypt_or_fail(F.col(column)))
                for column in encrypted_columns
            }
            txn.rewrite_columns(table_name, reencrypted)
    record_encryption_key(txn, new_cipher)


def purge_plaintext_folders(store: Store) -> list[str]:
    """Delete this run's unused folders with plaintext birth dates; return those of earlier runs."""

    def may_contain_plaintext(folder: str) -> bool:
        try:
            columns = store.spark.read.parquet(folder).columns
        except AnalysisException:
            # Either an empty bucketed write, or an interrupted write with unknown contents.
            return any(
                name != "_SUCCESS"
                for name in StoragePath(store.spark, folder).children()
            )
        return PLAINTEXT_DOB_COLUMN in columns or (
            "field_values" in columns and ENCRYPTED_VALUES_COLUMN not in columns
        )

    return store.retire(may_contain_plaintext)


def _encrypted_dob_columns(cipher: Cipher) -> dict[str, Column]:
    return {ENCRYPTED_DOB_COLUMN: cipher.encrypt(F.col(PLAINTEXT_DOB_COLUMN))}


def _encrypted_line_columns(cipher: Cipher) -> dict[str, Column]:
    is_ticket = F.col("target_table") == TICKETS.name
    return {
        ENCRYPTED_VALUES_COLUMN: F.when(
            is_ticket, cipher.encrypt(F.to_json("field_values"))
        ),
        "field_values": F.when(~is_ticket, F.col("field_values")),
    }
