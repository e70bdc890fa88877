"""Tests for WARC archive round trips and the global sort order of the capture index."""

import gzip
import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerotally.llm import warc
from aerotally.llm.capture_index import build_capture_index, kway_merge_order, url_key
from aerotally.llm.jobs import archived_pages
from tests.compare import assert_matches_reference_sql, collect_sorted_rows

BODY = "<p>é</p>\r\n\r\nWARC/1.1\r\n" + "x" * 77
PAGES = [
    (9, "http://example.org/a", BODY),
    (3, "http://example.org/b c\r\nWARC-Type: forged", BODY),
    (3, "http://example.org/b c\r\nWARC-Type: forged", BODY),
    (4, None, BODY),
    (5, "http://example.org/a", BODY[:-1]),
    (6, "http://example.org/a", BODY[:-1]),
    (7, "", None),
    (-8, "no address", ""),
    (10, "http://example.org/long", random.Random(0).randbytes(2_000_000).hex()),
    (None, "http://example.org/", BODY),
]


def pages(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.selectExpr(
        "*", "1 AS digest", "2 AS original", "'soon' AS fetched_at"
    )


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    warc.write_archives(pages(spark, PAGES), str(tmp_path), file_bytes=1200)
    (tmp_path / "of-a-lost-task.warc.gz").write_bytes(b"half written")
    records_df = warc.resolve_revisits(
        warc.read_archives(warc.list_archive_files(spark, str(tmp_path)))
    )
    records_by_id = {record.page_id: record for record in records_df.collect()}
    assert records_df.count() == len(records_by_id) == 8
    assert {
        n: r.refers_to for n, r in records_by_id.items() if r.record_type == "revisit"
    } == {4: 3, 9: 3}
    assert records_by_id[3].url == "http://example.org/b%20c%0D%0AWARC-Type:%20forged"
    for page_id, _, html in PAGES[:-1]:
        stored = records_by_id[records_by_id[page_id].refers_to or page_id]
        fetched = warc.read_record(stored.file, stored.offset, stored.length)
        assert fetched["payload"] == stored.payload == (html or "").encode()
        assert records_by_id[page_id].payload_bytes == len(stored.payload)
    decompressed = gzip.decompress(
        (tmp_path / records_by_id[9].file.rpartition("/")[2]).read_bytes()
    )
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")


def test_truncated_archive_raises(spark, tmp_path):
    warc.write_archives(pages(spark, PAGES[:1]), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupted for the test.
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside"):
        warc.read_archives(warc.list_archive_files(spark, str(tmp_path))).collect()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted), max_size=11))
def test_kway_merge_is_sorted_and_stable(runs):
    expected = sorted(
        (key, run_index) for run_index, run in enumerate(runs) for key in run
    )
    assert list(kway_merge_order([iter(run) for run in runs])) == [
        run_index for _, run_index in expected
    ]


def test_url_variants_normalize_to_same_key(spark):
    expected_keys = {
        "https://www.Example.org:443/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user@example.org/a?x=1&y=2": "org,example)/a?x=1&y=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "No address": "no address",
        None: "",
    }
    urls_df = spark.createDataFrame(list(zip(expected_keys)), "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_capture_index_is_sorted_and_numbered_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (
            f"http://example.org/{rng.choice(['hot', n % 50])}",
            str(rng.randrange(10, 30)),
            n - 300,
            "f",
            0,
        )
        for n in range(900)
    ]
    schema = "url string, timestamp string, page_id long, file string, offset long"
    captures_df = spark.createDataFrame(
        [*rows, rows[0], (None,) * 5], schema
    ).repartition(7)
    index_df = build_capture_index(
        captures_df.selectExpr("*", "1 AS key", "2 AS position"), range_rows=60
    )
    null_row, *index_rows = index_df.orderBy("position").collect()
    assert [row.position for row in (null_row, *index_rows)] == list(range(902))
    sort_keys = [(row.url_key, row.timestamp, row.page_id) for row in index_rows]
    assert sort_keys == sorted(sort_keys)
    seen = Counter()
    totals = Counter(row.url_key for row in index_rows)
    for row in index_rows:
        seen[row.url_key] += 1
        assert (row.capture_number, row.n_captures) == (
            seen[row.url_key],
            totals[row.url_key],
        )


def test_captures_are_ordered_by_fetch_time(spark, tmp_path):
    rows = [
        (n, "http://example.org/", str(n), datetime(2024, 3, 10, 2, 9 - n))
        for n in range(3)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, fetched_at timestamp_ntz"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    history_df = archived_pages(spark, str(tmp_path)).select(
        "capture_number", "page_id", "timestamp"
    )
    assert collect_sorted_rows(history_df) == [
        (1 + n, 2 - n, f"20240310020{7 + n}00") for n in range(3)
    ]


@pytest.mark.parametrize("rows", [[], PAGES[2:-1] + PAGES[:1]])
def test_archived_pages_handles_empty_input_and_revisits(spark, tmp_path, rows):
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = archived_pages(spark, str(tmp_path))
    assert_matches_reference_sql(
        result_df.select(result_df.columns[:5]), "page_records", tmp_path
    )


def test_archived_pages_matches_reference_sql_on_sample_data(spark, medium):
    result_df = archived_pages(spark, medium)
    assert_matches_reference_sql(
        result_df.select(result_df.columns[:5]), "page_records", medium
    )
