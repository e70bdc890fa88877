"""Erasure of personal data (PII) that is past its retention period."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.temporal import SNAPSHOT_TIME, Moment, moment, year_before
from aerotally.operators.combine import union_by_name
from aerotally.operators.encryption import (
    ENCRYPTED_DOB_COLUMN,
    PLAINTEXT_DOB_COLUMN,
    decrypt_birth_date,
    ensure_encryption_key,
    encrypt_tickets,
    get_optional_cipher,
)
from aerotally.operators.sales import with_customer_id
from aerotally.operators.skew import skewed_join
from aerotally.sources.dataset import Dataset, OverlayDataset
from aerotally.sources.layouts import FLIGHTS_BY_ARRIVAL, TICKETS_BY_FLIGHT
from aerotally.sources.opening import Source, open_dataset, open_store
from aerotally.sources.schema import CUSTOMER_ACCOUNTS, TICKETS
from aerotally.sources.scratch import materialize
from aerotally.sources.store import IncompletePurgeError

# Placeholder values for erased names, birth dates and e-mail domains.
ERASED_NAME = "ERASED"
ERASED_BIRTH_DATE = "1900-01-01"
ERASED_DOMAIN = "@erased.invalid"

_PII_TABLES = (TICKETS.name, CUSTOMER_ACCOUNTS.name, TICKETS_BY_FLIGHT.name)


def erase_expired_personal_data(
    spark: SparkSession,
    source: Source,
    *,
    store_root: str | None = None,
    key: bytes | None = None,
    cutoff: Moment | None = None,
    now: Moment | None = SNAPSHOT_TIME,
) -> DataFrame:
    """Mask the PII of expired tickets and accounts in the store, preserving all keys and amounts.

    A ticket expires if its flight arrived before ``cutoff`` (default: one year before ``now``). An
    account expires if it has tickets and all of them have expired. Returns the PII columns of every
    ticket and account after masking. Rejected and quarantined lines are not modified.

    Superseded versions and layouts of the two tables are purged if this run wrote them. If any
    remain from an earlier run, the job raises `IncompletePurgeError` listing their folders.
    """
    dataset = open_dataset(spark, source)
    store = open_store(spark, store_root)
    cipher = get_optional_cipher(spark, key)
    cutoff_time = year_before(moment(now)) if cutoff is None else moment(cutoff)
    expired_keys = _find_expired_keys(OverlayDataset(store, dataset), cutoff_time)

    name_masks = dict.fromkeys(["f_name", "l_name"], F.lit(ERASED_NAME))
    masked_dob = F.lit(ERASED_BIRTH_DATE).cast("date")
    ticket_masks = (
        {ENCRYPTED_DOB_COLUMN: cipher.encrypt(masked_dob)}
        if cipher
        else {PLAINTEXT_DOB_COLUMN: masked_dob}
    )
    account_masks = {
        "email": F.concat("customer_id", F.lit(ERASED_DOMAIN)),
        "phone_country_code": F.lit(None),
        "phone_subscriber_number": F.lit(None),
    }
    with store.change() as txn:
        ensure_encryption_key(txn, cipher)
        for table, masks in (
            (TICKETS.name, ticket_masks),
            (CUSTOMER_ACCOUNTS.name, account_masks),
        ):
            mask_pii = partial(
                _mask_expired_rows, keys=expired_keys[table], values=name_masks | masks
            )
            if txn.has(table):
                txn.rewrite(table, mask_pii)
            else:
                txn.replace(
                    table, mask_pii(encrypt_tickets(dataset.table(table), cipher))
                )
    if unpurged_folders := store.retire(
        lambda folder: folder.split("/")[-2] in _PII_TABLES
    ):
        raise IncompletePurgeError(
            "personal data that is to be erased", unpurged_folders
        )

    def build_report(df: DataFrame, table: str, *pii_cols: str) -> DataFrame:
        key_cols = [
            F.lit(table).alias("table_name"),
            F.col(df.columns[0]).alias("row_key"),
        ]
        return _with_expired_flag(df, expired_keys[table]).select(
            *key_cols, "expired", *name_masks, *pii_cols
        )

    tickets = store.table(TICKETS.name)
    accounts = store.table(CUSTOMER_ACCOUNTS.name)
    if cipher:
        tickets = tickets.withColumn(PLAINTEXT_DOB_COLUMN, decrypt_birth_date(cipher))
    return union_by_name(
        [
            build_report(tickets, TICKETS.name, PLAINTEXT_DOB_COLUMN),
            build_report(accounts, CUSTOMER_ACCOUNTS.name, *account_masks),
        ]
    )


def _find_expired_keys(dataset: Dataset, cutoff_time: Column) -> dict[str, DataFrame]:
    """Return the expired keys by table: ``flight`` for tickets and ``customer_id`` for accounts."""
    expired_flights = dataset.around(FLIGHTS_BY_ARRIVAL, None, cutoff_time).where(
        F.col("arrival_dt_tm") < cutoff_time
    )
    expired_flights = materialize(
        expired_flights.select(F.col("flight_number").alias("flight"))
    )
    all_expired = F.bool_and("expired").alias("expired")
    tickets = (
        dataset.scan(TICKETS.name)
        .select("flight", "reservation")
        .dropna(subset="reservation")
    )
    reservations = (
        _with_expired_flag(tickets, expired_flights)
        .groupBy("reservation")
        .agg(all_expired)
    )
    by_customer = with_customer_id(reservations, dataset.table("reservations")).groupBy(
        "customer_id"
    )
    expired_accounts = materialize(
        by_customer.agg(all_expired).where("expired").select("customer_id")
    )
    return {TICKETS.name: expired_flights, CUSTOMER_ACCOUNTS.name: expired_accounts}


def _with_expired_flag(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a boolean ``expired`` column that is true for rows matching ``keys``."""
    flagged = skewed_join(
        rows, keys.withColumn("expired", F.lit(True)), keys.columns, "left"
    )
    return flagged.fillna({"expired": False})


def _mask_expired_rows(
    rows: DataFrame, keys: DataFrame, values: dict[str, Column]
) -> DataFrame:
    masked_cols = {
        c: F.when(F.col("expired"), value).otherwise(F.col(c))
        for c, value in values.items()
    }
    return _with_expired_flag(rows, keys).withColumns(masked_cols).select(rows.columns)
