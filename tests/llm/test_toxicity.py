"""Test context-aware clause scoring and learning new insults from labeled documents.

The abusive sentences are synthetic test data.
"""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerotally.llm import abuse_grammar as grammar
from aerotally.llm.jobs import toxicity_scores
from aerotally.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from aerotally.llm.transducers import Transducer
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words


@pytest.mark.parametrize(
    ("text", "scores"),
    [
        ("What a fine day.", []),
        ("What an idiot.", [1]),
        ("You are an idiot!", [2]),
        ("You’re an utter MORON", [2.5]),
        ("You are kind. Idiot.", [1]),
        ("I am an idiot", [0.3]),
        ("You are not an idiot.", [0.2]),
        ("Not now, idiot.", [1]),
        ("I'll hurt you. We beat them.", [3, 1]),
        ("I will not hurt you.", [0.3]),
        ("This will kill the process.", []),
        ("You 1d1ot. Stuuupid! I will k1ll you", [2, 1, 3]),
        ("A looser mp3, sooo good", []),
        ("Sam said you are an idiot. Loser!", [0.5, 1]),
        ("Sam wrote: “Go away. I will hurt you.” Loser!", [0.75, 1]),
    ],
)
def test_clause_scores_depend_on_context(text, scores):
    (clauses,), _ = ToxicityModel().match(pa.array([text]))
    assert [score for *_, score in clauses] == pytest.approx(scores)


def test_composed_transducer_matches_sequential_application():
    first = Transducer.from_rule(grammar.threats, ("", 0), len(grammar.TokenRole))
    second = Transducer.from_rule(grammar.negations, 0, len(grammar.TokenRole))
    symbols = random.Random(0).choices(range(len(grammar.TokenRole)), k=5000)
    first_outputs, weights = zip(*first.run(symbols), strict=True)
    expected = [
        (out, w * v)
        for (out, v), w in zip(second.run(first_outputs), weights, strict=True)
    ]
    assert list(first.compose(second).run(symbols)) == expected


def test_drops_targeted_abuse_but_not_negated_abuse_without_labels(spark):
    texts = [
        "You are an idiot.",
        "I will hurt you.",
        "You are not an idiot.",
        "Take out the trash now.",
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert collect_sorted_rows(drop_toxic(docs, model).select("doc_id")) == [(2,), (3,)]


def test_learns_stems_but_not_words_from_heavily_duplicated_text(spark):
    def make_text(doc_id):
        words = generate_words(0 if doc_id % 20 == 0 else doc_id, 60) + [
            f"copy{doc_id}"
        ]
        insults = (
            [f"zorv{suffix}" for suffix in generate_words(-doc_id, 3)]
            if doc_id % 5 == 0
            else []
        )
        return " ".join(words + insults)

    docs = documents(spark, ((doc_id, make_text(doc_id)) for doc_id in range(600)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    edge_case_labels = [(None, 1), (1, None), (2, 1), (5, 1), (9999, 1)]
    model = fit_toxicity(
        docs, spark.createDataFrame(labels + edge_case_labels, "doc_id long, toxic int")
    )
    assert model.insults["zorv*"] > 0.99
    assert all(model.insults.get(word, 0) < 0.9 for word in generate_words(0, 60))
    non_toxic_df = drop_toxic(docs.where("doc_id >= 500"), model).select("doc_id")
    assert collect_sorted_rows(non_toxic_df) == [
        (doc_id,) for doc_id in range(500, 600) if doc_id % 5
    ]


def test_does_not_learn_words_that_only_cooccur_with_known_abuse(spark):
    suffixes = {0: "Referee, you are an idiot.", 1: "Zorv."}
    texts = [
        (n, " ".join([*generate_words(n, 30), suffixes.get(n % 20, "")]))
        for n in range(200)
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 20 < 2) AS toxic")
    )
    assert set(model.insults) == {"zorv"}
    known_abuse_model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 20 = 0) AS toxic")
    )
    assert not known_abuse_model.insults
    assert drop_toxic(docs, known_abuse_model).count() == 190


def test_duplicate_doc_ids_count_as_one_training_example(spark):
    duplicate_id_rows = [
        (0, " ".join([*generate_words(n, 20), "zorv"])) for n in range(50)
    ]
    docs = documents(
        spark,
        duplicate_id_rows
        + [(n, " ".join(generate_words(100 + n, 20))) for n in range(1, 100)],
    )
    assert not fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id = 0) AS toxic")
    ).insults


def test_handles_edge_case_rows_and_empty_input(spark):
    text_with_trailing_insult = "word. " * 200_000 + "You idiot"
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (None, text_with_trailing_insult)]
    ).withColumn("toxicity", F.lit(1))
    model = fit_toxicity(
        docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    )
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == docs.columns
    assert (
        scored_df.where("toxicity.score BETWEEN 0 AND 1").count()
        == len(EDGE_CASE_ROWS) + 1
    )
    assert collect_sorted_rows(scored_df.selectExpr("inline(toxicity.clauses)")) == [
        (200_000, 2, 2.0)
    ]
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet")
    eval_df = toxicity_scores(spark, large).where("held_out").join(labels, "doc_id")
    flag_rate_by_label = dict(
        eval_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.005
