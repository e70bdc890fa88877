"""Jobs that encrypt birth dates in the store and query the encrypted data.

Each job first ensures that the store holds the tickets encrypted with the key, loading them from
the source if they are missing. Keys are optional in a dry run (no ``store_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.cipher import Cipher
from aerotally.functions.temporal import completed_years, month_start
from aerotally.operators.encryption import (
    decrypt_birth_date,
    ensure_encryption_key,
    get_cipher,
    is_encrypted,
    rotate_key,
)
from aerotally.operators.flights import join_flights
from aerotally.operators.loading import copy_missing_tables
from aerotally.operators.sales import aggregate_sales
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.store import Store

AGE_BAND_YEARS = 10
FUTURE_BIRTH_AGE_BAND = -1


def encrypt_birth_dates(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Store the tickets with each birth date replaced by its AES-256 ciphertext, and return them.

    The job is idempotent. If the store previously held plaintext tickets, their old files remain
    in ``Store.unused_folders`` until they are purged with ``Store.retire``.
    """
    store = open_store(spark, store_root)
    _ensure_encrypted(store, source, get_cipher(spark, key, store_root))
    return store.table("tickets")


def decrypt_birth_dates(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Return each passenger's birth date, decrypted from the encrypted ticket table.

    A wrong key or corrupt ciphertext yields null. ``wrong_key_dob`` is decrypted with a random key
    and is always null, demonstrating that the dates are unreadable without the correct key.
    """
    store = open_store(spark, store_root)
    cipher = get_cipher(spark, key, store_root)
    if not is_encrypted(store):
        _ensure_encrypted(store, source, cipher)
    return store.table("tickets").select(
        "ticket_number",
        "f_name",
        "l_name",
        decrypt_birth_date(cipher).alias("decrypted_dob"),
        decrypt_birth_date(Cipher.random(spark)).alias("wrong_key_dob"),
    )


def rotate_birth_date_key(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
    new_key: bytes | None = None,
) -> DataFrame:
    """Rotate the store from ``key`` to ``new_key`` without writing any plaintext birth date.

    The rotation is atomic. Returns each ticket's birth date decrypted with the new key and with
    the old key; the latter is always null.
    """
    store = open_store(spark, store_root)
    old_cipher = get_cipher(spark, key, store_root)
    new_cipher = get_cipher(spark, new_key, store_root)
    if not is_encrypted(store):
        _ensure_encrypted(store, source, old_cipher)
    with store.change() as txn:
        rotate_key(txn, old_cipher, new_cipher)
    return store.table("tickets").select(
        "ticket_number",
        "flight",
        "price",
        "reservation",
        decrypt_birth_date(new_cipher).alias("new_key_dob"),
        decrypt_birth_date(old_cipher).alias("old_key_dob"),
    )


def passenger_age_bands(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Aggregate tickets and revenue by month and passenger age from the encrypted ticket table.

    ``age_band`` is the age at departure rounded down to a decade, or -1 if born after departure.
    Dates are decrypted between the join and the aggregation, so no shuffle file holds plaintext.
    """
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    cipher = get_cipher(spark, key, store_root)
    _ensure_encrypted(store, dataset, cipher)
    age = F.col("age")
    age_band = F.when(age < 0, FUTURE_BIRTH_AGE_BAND).otherwise(
        age - age % AGE_BAND_YEARS
    )
    passengers = (
        join_flights(store.table("tickets"), dataset.table("flights"))
        .withColumn("born", decrypt_birth_date(cipher))
        .withColumn("age", completed_years("born", "departure_dt_tm"))
    )
    month = month_start("departure_dt_tm").alias("departure_month")
    return aggregate_sales(passengers, month, age_band.alias("age_band"))


def _ensure_encrypted(store: Store, source: Source, cipher: Cipher) -> None:
    with store.change() as txn:
        ensure_encryption_key(txn, cipher)
        copy_missing_tables(txn, open_dataset(store.spark, source), ["tickets"], cipher)
