"""Read and write a corpus as Huffman-coded token files, sorted by ascending document ID.

A folder contains shard files and a Parquet ``manifest`` that lists them. Each task attempt writes
to a unique file name and only files in the manifest are read, so executor loss is safe.

A shard consists of a header (the magic bytes ``HUFTOK01``, vocabulary size, tokens per block and
one code length per token ID) followed by frames of whole documents. A frame header holds the
document count, block count, bitstream size in bytes and CRC-32 of the body. The body holds the
document IDs, the token count of each document, the bit offset of each block and the bitstream.
Integers are little-endian, and codes are packed most significant bit first.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_list_array,
)
from aerotally.llm.huffman import HuffmanCode, compute_code_lengths
from aerotally.llm.tables import (
    deduplicate_documents,
    repartition_one_per_row,
    settle,
    total_text_bytes,
)
from aerotally.llm.tasks import (
    SLICE_BYTES,
    Batches,
    create_file,
    map_batches,
    open_file,
    slice_text_batches,
)
from aerotally.llm.tokens import broadcast_tokenizer, encoder_for
from aerotally.operators.skew import get_shuffle_partitions
from aerotally.sources.files import StoragePath
from aerotally.sources.scratch import release, create_scratch_folder

MAGIC = b"HUFTOK01"
_FILE_HEADER = struct.Struct("<8sII")
_FRAME_HEADER = struct.Struct("<IIQI")
_SHARDS_PER_PARTIAL_SUM = 128


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    shard_bytes: int = 1 << 30,
) -> None:
    """Tokenize ``docs`` and write them to a new ``folder`` using one corpus-wide Huffman code.

    Every document ends with ``end_id``, the only token of a null or empty text. Rows with a null ID
    are dropped, and the greatest text is kept for duplicate IDs. Each shard covers at most about
    ``shard_bytes`` of text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    docs = deduplicate_documents(docs)
    output_dir = StoragePath(spark, folder)
    staging_dir = create_scratch_folder(spark, "tokens")
    if (output_dir / "manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    total_bytes = total_text_bytes(docs)
    n_shards = 1 + max(
        total_bytes // shard_bytes,
        min(total_bytes // SLICE_BYTES, get_shuffle_partitions(spark) - 1),
    )
    sorted_docs = docs.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )

    # The Huffman code needs global counts, so stage the token IDs to avoid tokenizing twice.
    staged = map_batches(
        sorted_docs,
        _stage_shard,
        "shard int, path string, n_docs long, n_tokens long, counts binary",
        tokenizer=broadcast_tokenizer(spark, tokenizer_path),
        end_id=end_id,
        folder=str(staging_dir),
    )
    staged = settle(staged)
    code_lengths = compute_code_lengths(
        _collect_token_counts(staged, n_shards), max_code_bits
    )
    manifest = map_batches(
        repartition_one_per_row(staged.drop("counts"), "shard"),
        _compress_shards,
        "shard int, file string, n_docs long, n_tokens long, n_bytes long",
        lengths=code_lengths,
        block_tokens=block_tokens,
        folder=str(output_dir),
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest.withColumn("start", token_offset).write.parquet(
        str(output_dir / "manifest")
    )
    release(staged)
    staging_dir.remove()


def read_token_files(
    spark: SparkSession, folder: str, *, first: int = 0, end: int | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit).

    ``start`` is the document's token offset in the corpus. If ``first`` or ``end`` is given, only
    documents starting in ``[first, end)`` are returned, and only their blocks are decoded. A
    corrupt frame raises an error.
    """
    input_dir = StoragePath(spark, folder)
    end = np.iinfo(np.int64).max if end is None else end
    manifest = spark.read.parquet(str(input_dir / "manifest"))
    overlapping_shards = manifest.where(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > first)
    )
    return map_batches(
        repartition_one_per_row(overlapping_shards, "shard"),
        _read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
        folder=str(input_dir),
        wanted=(first, end),
    )


def _stage_shard(
    batches: Batches, tokenizer: Broadcast, end_id: int, folder: str
) -> Batches:
    encoder = encoder_for(tokenizer.value)
    counts = np.zeros(max(encoder.vocabulary_size, end_id + 1), np.int64)
    token_dtype = np.min_scalar_type(len(counts) - 1)
    schema = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.list_(pa.from_numpy_dtype(token_dtype))}
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    path, n_docs = f"{folder}/{uuid4().hex}.arrows", 0
    with create_file(path) as file, pa.ipc.new_stream(
        file, schema, options=options
    ) as writer:
        for docs in slice_text_batches(batches):
            token_ids, offsets = encoder.encode(docs["text"], end_id)
            counts += np.bincount(token_ids, minlength=len(counts))
            n_docs += len(docs)
            writer.write(
                pa.record_batch(
                    [
                        docs["doc_id"],
                        to_list_array(token_ids.astype(token_dtype), offsets),
                    ],
                    schema,
                )
            )
    if n_docs:
        shard = {
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "path": [path],
        }
        totals = {"n_docs": [n_docs], "n_tokens": [counts.sum()]}
        yield pa.record_batch({**shard, **totals, "counts": [counts.tobytes()]})


def _collect_token_counts(staged: DataFrame, n_shards: int) -> np.ndarray:
    """Count each token ID across the corpus, collecting at most one row per vocabulary entry."""
    shard_counts = staged.select("counts").coalesce(
        -(-n_shards // _SHARDS_PER_PARTIAL_SUM)
    )
    partial_sums = map_batches(shard_counts, _sum_token_counts, "id long, n long")
    token_ids, totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("id").sum("n").toArrow().columns
    )
    counts = np.zeros(token_ids.max(initial=0) + 1, np.int64)
    counts[token_ids] = totals
    return counts


def _sum_token_counts(batches: Batches) -> Batches:
    buffers = (counts.as_buffer() for batch in batches for counts in batch["counts"])
    total = np.atleast_1d(sum(np.frombuffer(counts, np.int64) for counts in buffers))
    yield pa.record_batch({"id": np.flatnonzero(total), "n": total[total > 0]})


def _compress_shards(
    batches: Batches, lengths: np.ndarray, block_tokens: int, folder: str
) -> Batches:
    code = HuffmanCode(lengths)
    for shards in batches:
        file_names, file_sizes = [], []
        for shard in shards.to_pylist():
            file_names.append(f"shard-{shard['shard']:07d}-{uuid4().hex}.huf")
            with open_file(shard["path"]) as staged_file, create_file(
                f"{folder}/{file_names[-1]}"
            ) as file:
                file.write(
                    _FILE_HEADER.pack(MAGIC, len(lengths), block_tokens)
                    + lengths.tobytes()
                )
                for docs in pa.ipc.open_stream(staged_file):
                    file.write(_encode_frame(docs, code, block_tokens))
                file_sizes.append(file.tell())
        manifest_entries = shards.set_column(
            1, "file", pa.array(file_names, pa.string())
        )
        yield manifest_entries.append_column(
            "n_bytes", pa.array(file_sizes, pa.int64())
        )


def _encode_frame(docs: pa.RecordBatch, code: HuffmanCode, block_tokens: int) -> bytes:
    token_ids, offsets = from_list_array(docs["ids"])
    bitstream, block_offsets = code.encode(token_ids, block_tokens)
    index = np.concatenate([docs["doc_id"].to_numpy(), np.diff(offsets), block_offsets])
    body = index.astype("<i8").tobytes() + bitstream
    return (
        _FRAME_HEADER.pack(
            len(docs), len(block_offsets), len(bitstream), zlib.crc32(body)
        )
        + body
    )


def _read_shards(batches: Batches, folder: str, wanted: tuple[int, int]) -> Batches:
    for shards in batches:
        for shard in shards.to_pylist():
            with open_file(f"{folder}/{shard['file']}") as file:
                if file.size() != shard["n_bytes"]:
                    raise ValueError(
                        f"{shard['file']} is damaged: its size has changed"
                    )
                yield from _read_frames(file, shard["start"], wanted)


def _read_frames(
    file: pa.NativeFile, start: int, wanted: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    magic, vocabulary_size, block_tokens = _FILE_HEADER.unpack(
        file.read(_FILE_HEADER.size)
    )
    if magic != MAGIC:
        raise ValueError("not a token file")
    code = HuffmanCode(np.frombuffer(file.read(vocabulary_size), np.uint8))
    while start < wanted[1] and (header := file.read(_FRAME_HEADER.size)):
        n_docs, n_blocks, n_bytes, checksum = _FRAME_HEADER.unpack(header)
        body = file.read(8 * (2 * n_docs + n_blocks) + n_bytes)
        if zlib.crc32(body) != checksum:
            raise ValueError(f"the frame at token {start} is damaged")
        index = np.frombuffer(body, "<i8", 2 * n_docs + n_blocks)
        doc_ids, lengths, block_offsets = np.split(index, [n_docs, 2 * n_docs])
        offsets = lengths_to_offsets(lengths)
        low, high = np.searchsorted(start + offsets[:-1], wanted)
        if low < high:
            blocks = slice(
                offsets[low] // block_tokens, -(-offsets[high] // block_tokens)
            )
            token_ids = code.decode(
                body[-n_bytes:], block_offsets[blocks], block_tokens
            )
            relative_offsets = offsets[low : high + 1] - blocks.start * block_tokens
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[low:high],
                    "start": start + offsets[low:high],
                    "n_tokens": lengths[low:high],
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), relative_offsets
                    ).cast(pa.binary()),
                }
            )
        start += int(offsets[-1])
