"""Write and read WARC 1.1 web archives (ISO 28500), with one gzip member per record.

Each task attempt writes to a unique file name, and only files listed in the folder's Parquet
``manifest`` are considered committed, so partial output from lost executors is ignored.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm.tables import deduplicate_by_key, repartition_one_per_row, settle
from aerotally.llm.tasks import Batches, create_file, map_batches, open_file
from aerotally.operators.skew import broadcast_if_small, skewed_join
from aerotally.sources.files import StoragePath
from aerotally.sources.scratch import release

UNKNOWN_TIME = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

_GZIP, _GZIP_LEVEL = 16 + zlib.MAX_WBITS, 1
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BYTES_PER_READ = 16 << 10
_BYTES_PER_BATCH = 8 << 20
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["page_id", "offset", "length", "payload_bytes"], pa.int64())
    | dict.fromkeys(
        ["file", "url", "timestamp", "record_type", "payload_digest"], pa.string()
    )
    | dict.fromkeys(["record_id", "refers_to_record"], pa.string())
    | {"payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
    written as a response and the others as revisits of it. Record dates come from ``fetched_at``
    (``timestamp_ntz`` in UTC) and default to `UNKNOWN_TIME`. Output rolls over to a new file once
    the current one reaches ``file_bytes``.

    Null html becomes an empty payload, a null URL becomes `UNKNOWN_URL`, and spaces and control
    characters in URLs are percent-encoded. Rows with a null id are dropped, and for duplicate ids
    the row whose html sorts last is kept. Empty input produces an empty manifest.
    """
    output_path = StoragePath(pages.sparkSession, folder)
    if (output_path / "manifest").exists():
        raise FileExistsError(f"{output_path} already holds archives")
    has_fetched_at = dict(pages.dtypes).get("fetched_at") == "timestamp_ntz"
    fetched_at = (F.col("fetched_at") if has_fetched_at else F.lit(None)).cast("string")
    warc_date = F.concat(
        F.translate(F.substring(fetched_at, 1, 19), " ", "T"), F.lit("Z")
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit(UNKNOWN_URL)).alias("url"),
        F.coalesce(warc_date, F.lit(UNKNOWN_TIME)).alias("date"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    captures = deduplicate_by_key(
        captures, "page_id", F.struct("payload", "url", "date")
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))

    original = F.min_by(F.struct("page_id", "url", "date"), "page_id").alias("original")
    large_captures = captures.where(F.length("payload") >= min_revisit_bytes)
    duplicates = (
        large_captures.groupBy("digest")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = settle(duplicates.drop("n"))
    with_originals = skewed_join(
        captures, broadcast_if_small(duplicates, duplicates.count()), "digest", "left"
    )
    manifest = map_batches(
        with_originals,
        _write_files,
        "file string, n_records long",
        folder=str(output_path),
        limit=file_bytes,
    )
    manifest.write.parquet(str(output_path / "manifest"))
    release(duplicates)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every archive that `write_archives` wrote to ``folder``."""
    input_path = StoragePath(spark, folder)
    manifest = spark.read.parquet(str(input_path / "manifest"))
    return manifest.select(F.concat(F.lit(f"{input_path}/"), "file").alias("path"))


def read_archives(files: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records of each archive ``path``, skipping other types.

    ``file``, ``offset`` and ``length`` locate a record for `read_record`. For responses,
    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the payload as read. For
    revisits, ``payload`` is null, as are those two columns until `resolve_revisits` fills them in.
    A corrupt archive raises an error.
    """
    schema_ddl = ", ".join(
        f"{field.name} {field.type}".replace("int64", "long")
        for field in _RECORD_SCHEMA
    )
    return map_batches(
        repartition_one_per_row(files.select("path"), "path"),
        _read_files,
        schema_ddl,
        keep=payloads,
    )


def read_record(file: str, offset: int, length: int) -> dict:
    """Read a single record by its indexed offset and length, without scanning the archive."""
    with open_file(file) as archive:
        content = zlib.decompress(archive.read_at(length, offset), _GZIP)
    return {**_parse_record(content), "file": file, "offset": offset, "length": length}


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size, digest and ``refers_to`` page id from its response.

    These columns stay null if the referenced response is not in ``records``.
    """
    response_fields = F.struct("page_id", "payload_bytes", "payload_digest")
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(response_fields).alias("response"))
    )
    is_revisit = F.col("refers_to_record").isNotNull()
    revisits = skewed_join(
        records.where(is_revisit), responses, "refers_to_record", "left"
    )
    payload_columns = {
        name: F.col("response")[name] for name in ("payload_bytes", "payload_digest")
    }
    revisits = revisits.withColumns(
        {**payload_columns, "refers_to": F.col("response.page_id")}
    )
    return records.where(~is_revisit).unionByName(revisits.drop("response"), True)


def _write_files(batches: Batches, folder: str, limit: int) -> Batches:
    captures = (
        capture
        for batch in batches
        for offset in range(0, len(batch), 256)
        for capture in batch.slice(offset, 256).to_pylist()
    )
    for first_capture in captures:
        file_name = f"{uuid4().hex}.warc.gz"
        record_count = 0
        with create_file(f"{folder}/{file_name}") as archive:
            archive.write(_build_warcinfo_record(file_name, first_capture["date"]))
            for capture in chain([first_capture], captures):
                archive.write(_build_capture_record(capture))
                record_count += 1
                if archive.tell() >= limit:
                    break
        yield pa.record_batch({"file": [file_name], "n_records": [record_count]})


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: aerotally\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(capture: Mapping) -> bytes:
    def build_record_id(page: Mapping) -> str:
        identity = f"{page['url']} {page['date']} {page['page_id']} {capture['digest']}"
        return f"<{uuid5(NAMESPACE_URL, identity).urn}>"

    def encode_url(page: Mapping) -> str:
        return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"])

    original = capture["original"]
    http_header = _HTTP_HEADER_TEMPLATE.format(len(capture["payload"])).encode()
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": encode_url(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return _compress_record(fields, http_header + capture["payload"])
    fields |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": encode_url(original),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return _compress_record(fields, http_header)


def _compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), _GZIP_LEVEL, _GZIP
    )


def _read_files(batches: Batches, keep: bool) -> Batches:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        records, batch_bytes = [], 0
        with open_file(path) as archive:
            stream = pa.BufferedInputStream(archive, _BYTES_PER_BATCH)
            for offset, length, content in _iter_gzip_members(
                iter(lambda: stream.read(_BYTES_PER_READ), b"")
            ):
                if record := _parse_record(content):
                    location = {"file": path, "offset": offset, "length": length}
                    records.append(
                        record | location | ({} if keep else {"payload": None})
                    )
                if (batch_bytes := batch_bytes + len(content)) > _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    start = position = 0
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    for chunk in chunks:
        while chunk:
            parts.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield start, position - start, b"".join(parts)
                start = position
                decompressor = zlib.decompressobj(_GZIP)
                parts = []
    if position > start:
        raise ValueError(f"the archive ends inside the record at byte {start}")


def _parse_record(content: bytes) -> dict:
    """Parse a response or revisit record into columns; return an empty dict for other types."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (x.partition(":") for x in lines)
    }
    content_length = int(fields.get("content-length", 0))
    if not version.startswith("WARC/1.") or body[content_length:] != _BLANK_LINE:
        raise ValueError("a gzip member does not hold exactly one WARC record")
    if fields["warc-type"] not in ("response", "revisit"):
        return {}
    page_id = fields.get("warc-page-id", "")
    record = {
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]+", page_id) else None,
        "url": fields["warc-target-uri"],
        "timestamp": re.sub(r"[^0-9]", "", fields["warc-date"])[:14],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
    }
    if fields["warc-type"] == "revisit":
        return record | {"refers_to_record": fields.get("warc-refers-to")}
    payload = body[:content_length].partition(_BLANK_LINE)[2]
    digest = hashlib.sha256(payload).hexdigest()
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
