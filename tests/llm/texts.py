"""Synthetic test documents, covering typical text and edge cases."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "12 34 !!",
    "\x00 nul \x00",
    "Ünï \u212a İ ß\u00a0wide\u2003space \U0001f30a",
    "水质监测 mixed水with漢字",
    "x" * 70_000,
    "again " * 20_000,
]

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLS = "row node root data words score tokens spans key term start length count rank text_key item width".split()


def random_text(
    seed: int | str, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs or auto-numbered texts, adding columns to test name collisions."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string").repartition(n_partitions)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLS})
