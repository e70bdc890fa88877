"""Corpus table reader and DataFrame helpers shared by most operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.skew import broadcast_if_small
from aerotally.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table on shared storage and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def valid_utf8_text() -> Column:
    """Return the ``text`` column as a string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value for each non-null ``key``.

    Only the keys are shuffled to find duplicates, followed by just the rows with duplicate keys.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    if not (n_duplicate_keys := duplicate_keys.count()):
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys, n_duplicate_keys)
    max_row = F.max_by(F.struct("*"), F.struct(order_by)).alias("winner")
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("winner.*")
    )
    return deduplicated.unionByName(df.join(duplicate_keys, key, "left_anti")).select(
        *quoted_columns(df)
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, dropping null IDs and keeping the greatest text per ID."""
    normalized = docs.select(F.col("doc_id").cast("long"), valid_utf8_text())
    return deduplicate_by_key(normalized, "doc_id", "text")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, plus one byte per row."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, backtick-quoted to handle special characters in their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def repartition_one_per_row(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame of files or shards into as many partitions as it has rows."""
    return df.repartitionByRange(max(df.count(), 1), key)
