"""Turn raw documents into packed training sequences in five materialized stages.

Each stage takes the session, the previous stage's output and the corpus directory, from which it
can read labels or benchmark items. Every stage except the last preserves its input columns.
See the operators' docstrings for how null IDs, null texts and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm.decontamination import drop_contaminated
from aerotally.llm.jaccard_join import drop_near_duplicates
from aerotally.llm.jobs import load_training_labels
from aerotally.llm.packing import pack_documents
from aerotally.llm.pii import replace_personal_data
from aerotally.llm.tables import read_table, settle
from aerotally.llm.toxicity import drop_toxic, fit_toxicity
from aerotally.sources.scratch import release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the corpus labels and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, load_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Drops null IDs."""
    return drop_near_duplicates(docs, width=5, percent=75)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that reproduce a benchmark item, along with rows that have a null ID."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified documents."""
    passthrough = F.struct("*").withField("text", F.lit("")).alias("given")
    replaced_df = replace_personal_data(docs.select("text", passthrough))
    row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        has_replacements = F.size("replacements") > 0
        row = row.withField(
            "n_chars",
            F.when(has_replacements, text_length).otherwise(F.col("given.n_chars")),
        )
    return replaced_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence segment, with its token IDs and their checksum."""
    return pack_documents(docs, end_id=0).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
