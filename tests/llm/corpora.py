"""Small test corpora and reference implementations for checking the operators."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerotally.llm.tokens import DEFAULT_TOKENIZER

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score count row key size digest names kind value label fold region position rank utility "
    "leader first mentions gaps given winner a.b"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words. Sequences from different seeds share no 5-gram."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdgklmnprsaeiouñ", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, generate_text(1, 40)),
    (5, generate_text(1, 40)),
    (6, generate_text(1, 40)),
    (7, "a lesser text"),
    (7, "the greater text"),
    (None, generate_text(2, 30)),
    (-8, "𠃆𠂪 É \x00 <|endoftext|>"),
    (2**62, generate_text(3, 120_000)),
    (9, "x" * 30_000),
]
# Expected text per ID for operators that deduplicate by ID.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, plus columns with conflicting names."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(
    text: str | None, end_id: int, name: str = DEFAULT_TOKENIZER
) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
