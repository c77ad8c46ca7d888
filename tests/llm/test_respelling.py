"""Respelled texts against a plain substitution in Python. The misspellings are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarncast.llm.respelling import normalize_spelling
from tarncast.llm.spelling import extract_words, group_variants
from tarncast.llm.tables import read_table
from tarncast.operators.skew import BROADCAST_BYTES
from tests.tables import make_df

DOCS_SCHEMA = "doc_id long, text string"
CORRECTIONS = [
    ("resevoir", "reservoir"),
    ("resevoi", "reservoir"),
    ("reservoir", "reservoir"),
    ("éclses", "écluses"),
]
RESPELLING_CASES = [
    ("resevoir", "reservoir"),
    (
        "Resevoir, RESEVOI\n\U0001f30aresevoir's 2resevoi  ",
        "Reservoir, RESERVOIR\n\U0001f30areservoir's 2reservoir  ",
    ),
    (
        " resevoirs aresevoir resevoiré resevoi",
        " resevoirs aresevoir resevoiré reservoir",
    ),
    ("ReserVoir éclses Éclses", "ReserVoir écluses Éclses"),
    ("a resevoir. " * 100_000, "a reservoir. " * 100_000),
    *((text, text) for text in (None, "", " \n", "nothing to mend")),
]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_replaces_only_whole_words_and_preserves_rows_and_columns(
    spark, broadcast_bytes
):
    conflicting_cols = {
        name: F.lit(name) for name in ("key", "row", "word", "root", "roots", "salt")
    }
    docs = make_df(
        spark,
        [(n or None, text) for n, (text, _) in enumerate(RESPELLING_CASES)] * 2,
        DOCS_SCHEMA,
    ).withColumns(conflicting_cols)
    result = normalize_spelling(
        docs,
        make_df(spark, CORRECTIONS, "word string, root string"),
        broadcast_bytes=broadcast_bytes,
    )
    assert result.columns == docs.columns
    expected = [
        (n or None, text, *conflicting_cols)
        for n, (_, text) in enumerate(RESPELLING_CASES)
    ] * 2
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_shuffle_join_preserves_map_column(spark):
    docs = make_df(spark, [(1, "resevoir")], DOCS_SCHEMA).withColumn(
        "headers", F.create_map(F.lit("a"), F.lit("b"))
    )
    result = normalize_spelling(
        docs, make_df(spark, CORRECTIONS, "word string, root string"), broadcast_bytes=0
    )
    assert result.collect() == [(1, "reservoir", {"a": "b"})]


def test_handles_empty_documents_or_corrections(spark):
    docs = make_df(spark, [(1, "resevoir")], DOCS_SCHEMA)
    corrections = make_df(spark, CORRECTIONS, "word string, root string")
    assert normalize_spelling(docs, corrections.limit(0)).collect() == docs.collect()
    assert normalize_spelling(docs.limit(0), corrections).isEmpty()


def test_sample_normalization_matches_regex_substitution(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    variants = group_variants(extract_words(docs), min_count=1)
    corrections = dict(variants.select("word", "root").collect())
    before = dict(docs.collect())
    after = dict(normalize_spelling(docs, variants).collect())
    assert after.keys() == before.keys() and after != before
    for doc_id, text in before.items():
        expected = re.sub(
            "[a-zÀ-ÿ]+",
            lambda match: corrections.get(match[0], match[0]),
            text.encode().lower().decode(),
        )
        assert after[doc_id].encode().lower().decode() == expected
