"""Jobs that run each operator with its production settings on the full tables of a corpus.

The corpus directory contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import license_templates, warc
from aerotally.llm.capture_index import build_capture_index
from aerotally.llm.decontamination import flag_contaminated
from aerotally.llm.jaccard_join import jaccard_join
from aerotally.llm.licenses import scan_licenses
from aerotally.llm.packing import pack_documents
from aerotally.llm.pii import replace_personal_data
from aerotally.llm.quality import fit_quality, score_quality
from aerotally.llm.tables import read_table
from aerotally.llm.token_files import read_token_files, write_token_files
from aerotally.llm.top_k import quantize, top_k
from aerotally.llm.toxicity import fit_toxicity, score_toxicity
from aerotally.llm.training import is_held_out
from aerotally.sources.scratch import create_scratch_folder


def load_training_labels(spark: SparkSession, corpus: str) -> DataFrame:
    """Load the training labels, excluding the 20% holdout set."""
    return read_table(spark, corpus, "labels").where(~is_held_out())


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return jaccard_join(read_table(spark, corpus, "documents"), width=5, percent=75)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity score and the number of abusive clauses it is based on."""
    docs = read_table(spark, corpus, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, load_training_labels(spark, corpus))
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.size("toxicity.clauses").alias("n_clauses"),
    )


def archived_pages(
    spark: SparkSession, corpus: str, *, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back and return their capture index.

    If ``folder`` is not set, the archives are deleted when the application exits.
    """
    folder = folder or str(create_scratch_folder(spark, "archives"))
    warc.write_archives(
        read_table(spark, corpus, "pages"), folder, min_revisit_bytes=100
    )
    records = warc.read_archives(warc.list_archive_files(spark, folder), payloads=False)
    return warc.resolve_revisits(build_capture_index(records)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "position",
        "capture_number",
        "n_captures",
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality score, scaled so that 0.3 is the threshold for keeping it."""
    docs = read_table(spark, corpus, "documents")
    scored = score_quality(
        docs, fit_quality(docs, load_training_labels(spark, corpus)), pass_mark=0.3
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "utility"
    )


def pseudonymised_documents(
    spark: SparkSession, corpus: str, *, key: bytes | None = None
) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key=key).select(
        "doc_id",
        "text",
        F.size("replacements").alias("n_replaced"),
        _join_distinct_sorted(F.col("replacements.kind")).alias("kinds"),
    )


def coded_documents(
    spark: SparkSession, corpus: str, *, folder: str | None = None
) -> DataFrame:
    """Write the documents as Huffman-coded token files and read them back.

    If ``folder`` is not set, the files are deleted when the application exits.
    """
    folder = folder or str(create_scratch_folder(spark, "token-files"))
    write_token_files(read_table(spark, corpus, "documents"), folder, end_id=2)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licenses detected in each document from a phrase, notice or full license text.

    The score is ``1 - 0.5 ** (n / 4)``, where ``n`` is the highest required word count of any match.
    """
    docs = read_table(spark, corpus, "documents")
    matches = F.col("licenses.matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] == license_templates.BASE_TEMPLATE_NAME
    )
    max_required_words = F.coalesce(F.array_max(matches["n_fixed"]), F.lit(0))
    return scan_licenses(docs, license_templates.TEMPLATES).select(
        "doc_id",
        "licenses.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _join_distinct_sorted(base_matches["label"]).alias("base_labels"),
        _join_distinct_sorted(matches["label"]).alias("labels"),
        (1 - F.pow(0.5, max_required_words / 4)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = quantize(read_table(spark, corpus, "embeddings"), scale=64)
    return top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item and locate each one's closest match."""
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of up to 1,024 tokens."""
    chunks = pack_documents(read_table(spark, corpus, "documents"), end_id=0)
    placement_cols = [
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_id",
        "rank",
    ]
    return chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *placement_cols
    )


JOBS = (
    near_duplicate_groups,
    toxicity_scores,
    archived_pages,
    quality_scores,
    pseudonymised_documents,
    coded_documents,
    license_findings,
    nearest_vectors,
    benchmark_leaks,
    packed_pieces,
)


def _join_distinct_sorted(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
