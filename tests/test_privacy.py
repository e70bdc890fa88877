"""Tests for birth date encryption and key leakage. All keys and passenger data are synthetic."""

import base64
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerotally import Store, decrypted
from aerotally.functions.cipher import Cipher
from aerotally.operators.encryption import (
    KeyMismatchError,
    decrypt_birth_date,
    decrypt_ticket_lines,
)
from aerotally.operators.loading import REJECTED_LINES
from aerotally.plans.loading.batches import build_and_report, load_tickets
from aerotally.plans.privacy.birth_dates import (
    decrypt_birth_dates,
    encrypt_birth_dates,
    rotate_birth_date_key,
)
from aerotally.plans.sales.passengers import duplicate_bookings
from aerotally.sources.store import IncompletePurgeError
from aerotally.streaming.intake import stream_ticket_intake
from tests.compare import assert_matches_reference_sql, collect_sorted_rows
from tests.extracts import KEY, OTHER_KEY, make_load_lines, rows, write_extract
from tests.failures import stopped_after_writing

VALID_LINE = ["1", "5", "Ada", "Vane", "1961-07-23"]
MISALIGNED_LINE = ["1", "Ada", None, "1961-07-23"]
KEY_ENCODINGS = [
    KEY,
    KEY.hex().encode(),
    KEY.hex().upper().encode(),
    base64.b64encode(KEY),
]


@pytest.fixture
def extract(tmp_path):
    return write_extract(
        tmp_path / "in",
        flights=rows("flight_number", (1,)),
        tickets=rows("ticket_number birth_dt", (1, "1961-07-23"), (2, "1961-07-23")),
        load_lines=make_load_lines(
            ("tickets", VALID_LINE), ("tickets", MISALIGNED_LINE)
        ),
    )


def birth_dates(spark, store_root, key):
    tickets = Store(spark, store_root).table("tickets").orderBy("ticket_number")
    return [
        dob
        for (dob,) in tickets.select(decrypt_birth_date(Cipher(spark, key))).collect()
    ]


def corrupt_second_ticket(spark, store_root):
    corrupted_dob = F.expr(
        "if(ticket_number = 2, substring(encrypted_dob, 1, 5), encrypted_dob)"
    )
    with Store(spark, store_root).change() as draft:
        draft.rewrite_columns("tickets", {"encrypted_dob": corrupted_dob})


def test_birth_date_ciphertexts_are_unique_and_round_trip(spark, awkward):
    encrypted_df = encrypt_birth_dates(spark, awkward, key=KEY)
    assert encrypted_df.columns[-2:] == ["reservation", "encrypted_dob"]
    ciphertexts = [row[-1] for row in collect_sorted_rows(encrypted_df)]
    assert len(set(ciphertexts)) == len(ciphertexts)
    assert max(map(len, ciphertexts)) <= 128

    plaintext_df = spark.read.parquet(f"{awkward}/tickets.parquet").distinct()
    decrypted_dob = F.aes_decrypt("encrypted_dob", F.lit(KEY)).cast("string")
    decrypted_df = encrypted_df.withColumn("birth_dt", decrypted_dob).select(
        plaintext_df.columns
    )
    expected_df = plaintext_df.withColumn("birth_dt", F.col("birth_dt").cast("string"))
    assert collect_sorted_rows(decrypted_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("key", [b"", KEY[:16], KEY[:24], KEY + b"x", "k" * 32, None])
def test_persistent_store_requires_32_byte_key(spark, extract, store_root, key):
    with pytest.raises(ValueError, match="key"):
        encrypt_birth_dates(spark, extract, store_root=store_root, key=key)


def test_query_plans_do_not_leak_key(spark, extract):
    decrypted_df = decrypt_birth_dates(spark, extract, key=KEY)
    decrypted_df.collect()
    plans = decrypted_df._jdf.queryExecution().toString().encode()
    assert b"aesDecrypt" in plans
    assert not any(encoded_key in plans for encoded_key in KEY_ENCODINGS)


@pytest.mark.parametrize(
    ("job", "was_plain"),
    [
        (build_and_report, False),
        (build_and_report, True),
        (stream_ticket_intake, False),
    ],
)
def test_files_do_not_leak_key_or_plaintext_birth_dates(
    spark, extract, store_root, job, was_plain
):
    if was_plain:
        load_tickets(spark, extract, store_root=store_root)
    job(spark, extract, store_root=store_root, key=KEY)
    rotate_birth_date_key(
        spark, extract, store_root=store_root, key=KEY, new_key=OTHER_KEY
    )
    assert set(birth_dates(spark, store_root, OTHER_KEY)) == {date(1961, 7, 23)}
    for path in filter(Path.is_file, Path(store_root).rglob("*")):
        assert not any(
            encoded_key in path.read_bytes() for encoded_key in KEY_ENCODINGS
        )
        if path.suffix == ".parquet":
            stored_table = pq.read_table(path)
            assert "birth_dt" not in stored_table.column_names
            assert "1961-07-23" not in str(stored_table.to_pylist())


def test_build_reports_plaintext_folders_from_previous_run(
    spark, extract, store_root, monkeypatch
):
    load_tickets(spark, extract, store_root=store_root)
    plaintext_store = Store(spark, store_root)
    monkeypatch.setattr("aerotally.sources.store._made_in_this_run", {})
    with pytest.raises(IncompletePurgeError) as exc_info:
        build_and_report(spark, extract, store_root=store_root, key=KEY)
    assert exc_info.value.folders == sorted(
        plaintext_store.folders("tickets") + plaintext_store.folders(REJECTED_LINES)
    )
    assert plaintext_store.scan("tickets").count() == 3


def test_encrypting_plaintext_store_is_atomic_and_idempotent(
    spark, extract, store_root
):
    load_tickets(spark, extract, store_root=store_root)
    with stopped_after_writing("tickets"):
        encrypt_birth_dates(spark, extract, store_root=store_root, key=KEY)
    assert Store(spark, store_root).table("tickets", "birth_dt").count() == 3

    first_result = collect_sorted_rows(
        encrypt_birth_dates(spark, extract, store_root=store_root, key=KEY)
    )
    assert (
        collect_sorted_rows(
            encrypt_birth_dates(spark, extract, store_root=store_root, key=KEY)
        )
        == first_result
    )
    assert birth_dates(spark, store_root, KEY) == [date(1961, 7, 23)] * 3
    loaded_df = load_tickets(spark, extract, store_root=store_root, key=KEY)
    assert collect_sorted_rows(loaded_df.select("ticket_number", "line_id")) == [(3, 1)]
    rejected_df = Store(spark, store_root).scan(REJECTED_LINES)
    assert rejected_df.head().field_values is None
    assert (
        decrypt_ticket_lines(rejected_df, Cipher(spark, KEY)).head().field_values
        == MISALIGNED_LINE
    )


@pytest.mark.parametrize("key", [None, OTHER_KEY])
def test_encrypted_store_rejects_load_with_missing_or_wrong_key(
    spark, extract, store_root, key
):
    encrypt_birth_dates(spark, extract, store_root=store_root, key=KEY)
    with pytest.raises(KeyMismatchError):
        load_tickets(spark, extract, store_root=store_root, key=key)


def test_decrypt_returns_null_for_wrong_key_or_corrupt_ciphertext(
    spark, extract, store_root
):
    encrypt_birth_dates(spark, extract, store_root=store_root, key=KEY)
    corrupt_second_ticket(spark, store_root)
    for key, expected in ((KEY, date(1961, 7, 23)), (OTHER_KEY, None)):
        decrypted_df = decrypt_birth_dates(
            spark, extract, store_root=store_root, key=key
        )
        actual = collect_sorted_rows(
            decrypted_df.select("ticket_number", "decrypted_dob")
        )
        assert actual == [(1, expected), (2, None)]


def test_key_rotation_aborts_if_any_row_fails_to_decrypt(spark, extract, store_root):
    encrypt_birth_dates(spark, extract, store_root=store_root, key=KEY)
    corrupt_second_ticket(spark, store_root)
    version = Store(spark, store_root).version
    with pytest.raises(Exception, match="does not decrypt"):
        rotate_birth_date_key(
            spark, extract, store_root=store_root, key=KEY, new_key=OTHER_KEY
        )
    assert Store(spark, store_root).version == version
    assert birth_dates(spark, store_root, KEY) == [date(1961, 7, 23), None]


def test_key_rotation_recovers_from_failure_and_is_idempotent(
    spark, awkward, store_root
):
    options = {"store_root": store_root, "key": KEY, "new_key": OTHER_KEY}
    with stopped_after_writing("tickets", times=2):
        rotate_birth_date_key(spark, awkward, **options)
    assert None not in birth_dates(spark, store_root, KEY)
    for _ in range(2):
        rotated_df = rotate_birth_date_key(spark, awkward, **options)
        assert_matches_reference_sql(rotated_df, "rotate_birth_date_key", awkward)


def test_jobs_read_encrypted_birth_dates_only_with_matching_key(
    spark, awkward, store_root
):
    encrypt_birth_dates(spark, awkward, store_root=store_root, key=KEY)
    store = Store(spark, store_root)
    duplicates_df = duplicate_bookings(spark, decrypted(store, KEY))
    assert_matches_reference_sql(duplicates_df, "duplicate_bookings", awkward)
    with pytest.raises(KeyMismatchError):
        decrypted(store, OTHER_KEY)
