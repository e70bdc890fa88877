"""Test the pipeline end to end on a synthetic corpus with one injected case per stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerotally.llm.jobs import quality_scores, toxicity_scores
from aerotally.llm.training import is_held_out
from aerotally.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    encode_text,
    tokenizer,
)

BENCHMARK_ITEM = generate_text(50, 25)
INJECTED_ROWS = [
    (20, generate_text(20, 90)),
    (21, generate_text(20, 90) + " indeed"),
    (22, "You are a pathetic idiot. I will hurt you."),
    (23, f"{generate_text(23, 40)} {BENCHMARK_ITEM} {generate_text(24, 40)}"),
    (24, f"{generate_text(25, 30)} ada@acme.test"),
]
EXPECTED_RETAINED_IDS = [-8, 1, 2, 3, 4, 5, 7, 9, 20, 24, 2**62]


def write_corpus(spark, output_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    items = spark.createDataFrame([(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_removes_its_injected_case_and_preserves_schema(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS + INJECTED_ROWS)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_removed_ids = {
        "toxicity": {22},
        "near_duplicates": {None, 6, 21},
        "decontamination": {23},
        "pii": set(),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").subtract(docs.select("doc_id"))
        assert {doc_id for (doc_id,) in removed_df.collect()} == expected_removed_ids[
            name
        ]
    assert docs.where(
        "n_chars != length(text) OR contains(text, 'acme.test')"
    ).isEmpty()

    token_bytes_by_doc = dict.fromkeys(EXPECTED_RETAINED_IDS, b"")
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        token_bytes_by_doc[piece.doc_id] += piece.ids
    for doc_id, text in docs.select("doc_id", "text").collect():
        tokens = np.frombuffer(token_bytes_by_doc.pop(doc_id), "<u4")[:-1].tolist()
        assert tokenizer().decode(tokens, skip_special_tokens=False) == (text or "")
    assert not token_bytes_by_doc


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [])
    # The text deliberately contains invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'6F6B20FFC3' AS STRING) AS text")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    assert np.frombuffer(docs.head().ids, "<u4").tolist() == encode_text(
        "ok \ufffd\ufffd", 0
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("job", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, medium, tmp_path, job, label
):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels = spark.read.parquet(f"{medium}/labels.parquet").withColumn(
        label, flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(job(spark, str(tmp_path))) == collect_sorted_rows(
        job(spark, medium)
    )
