"""Test quality signals against a Python reference, and the label model against known accuracies and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tarncast.llm.quality import (
    RULES,
    LabelModel,
    Rule,
    fit_label_model,
    score_quality,
    filter_by_quality,
    measure,
)
from tarncast.llm.queries import quality_verdicts
from tarncast.llm.tables import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.tables import make_df

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def naive_quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(words) < 20 or 100 * len(
        repeated
    ) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def make_sentences(seed: int) -> str:
    return "\n".join(
        f"{random_text(f'{seed}-{line}', 25).capitalize()}." for line in range(4)
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    token_pools = ["a", "a", "a", "a", "é\U0001f30a", "#<", " "], [
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t\v",
        "\n \n",
    ]
    texts = [
        "".join(rng.choice(pool) for _ in range(n % 60) for pool in token_pools)
        for n in range(300)
    ]
    # 18 repeated words out of 60 is exactly at the threshold; 18 out of 59 exceeds it.
    texts += [
        f"{random_text(1, 9)} {random_text(2, n)} {random_text(1, 9)}" for n in (42, 41)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(3, 19),
        random_text(3, 20),
        "a " * 8,
        "a " * 9,
        f"{random_text(4, 60_000)} {random_text(4, 10)}",
    ]
    rows = (
        score_quality(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(*COUNTS, "kept")
        .collect()
    )
    assert [row[:-1] for row in rows] == [naive_quality_counts(text) for text in texts]
    assert [row.base_failed for row in rows[300:302]] == [False, True]
    assert not any(row.kept and row.base_failed for row in rows)


def test_remaining_signals_match_hand_computed_values(spark):
    text = 'The the the NASA probe, 42 | left!!\n\n  \nIs it "gone?"\r\nmenu'
    row = measure(make_documents_df(spark, [text])).first()
    assert (
        row.n_words,
        row.n_distinct_words,
        row.n_short_words,
        row.n_letterless_words,
    ) == (12, 11, 7, 2)
    assert (row.n_stutters, row.n_marks, row.n_capitals, row.n_exclamations) == (
        1,
        9,
        1,
        2,
    )
    assert (row.n_lines, row.n_sentence_lines) == (3, 1)


def test_sample_predictions_match_held_out_labels(spark, sample_dir):
    predictions = quality_verdicts(spark, sample_dir)
    docs = read_table(spark, sample_dir, "documents")
    expected = sorted(
        (row.doc_id, *naive_quality_counts(row.text)) for row in docs.collect()
    )
    assert sorted(predictions.select("doc_id", *COUNTS).collect()) == expected
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")
    )
    joined = predictions.filter("NOT base_failed").join(labels, "doc_id")
    pass_rates = dict(
        joined.groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def test_label_model_recovers_rule_accuracies_and_overrides_majority_vote(spark):
    accuracy_good = np.array([0.99, 0.9, 0.7, 0.7, 0.95, 0.4])
    accuracy_bad = np.array([0.95, 0.6, 0.6, 0.6, 0.8, 0.3])
    rng = np.random.default_rng(0)
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 6)) < np.where(
        is_good, accuracy_good, accuracy_bad
    )
    vote_matrix = np.where(is_correct == is_good, 1, -1) * (
        rng.random((60_000, 6)) < 0.8
    )
    rules = [
        Rule(f"rule{n}", f"ballot[{n}]", good=(1, 1), tolerated=(0, 1))
        for n in range(6)
    ]
    schema = "ballot array<int>, n_words long, n_repeat_words long"
    model = fit_label_model(
        make_df(spark, [(votes, 99, 0) for votes in vote_matrix], schema),
        rules,
        tolerance=1e-4,
    )
    np.testing.assert_allclose(
        [model.good_share, *model.on_good[:5]], [0.7, *accuracy_good[:5]], atol=0.015
    )
    np.testing.assert_allclose(model.on_bad[:5], accuracy_bad[:5], atol=0.015)
    assert model.on_good[5] + model.on_bad[5] == pytest.approx(1)

    vote_rows = [([1, 0, -1, -1, 0, -1], 99, 0), ([-1, 0, 1, 1, 0, 1], 99, 0)]
    accepted, rejected = model.judge(make_df(spark, vote_rows, schema)).collect()
    assert (accepted.kept, accepted.objections) == (True, "rule2,rule3,rule5")
    assert (rejected.kept, rejected.objections) == (False, "rule0")
    p_good = (
        model.good_share * (1 - model.on_good[0]) * model.on_good[2] * model.on_good[3]
    )
    p_bad = (
        (1 - model.good_share)
        * model.on_bad[0]
        * (1 - model.on_bad[2])
        * (1 - model.on_bad[3])
    )
    assert rejected.quality == pytest.approx(p_good / (p_good + p_bad))
    assert (
        model.judge(make_df(spark, vote_rows[1:], schema), min_quality=rejected.quality)
        .first()
        .kept
    )


@pytest.mark.parametrize("n_copies", [0, 100])
def test_filter_keeps_clean_texts_with_or_without_low_quality_rows(spark, n_copies):
    # The low-quality rows are synthetic.
    low_quality_rows = [
        (None, make_sentences(0).replace(" ", " | ")),
        (7, make_sentences(1).upper().replace(" ", "!! ")),
    ] * n_copies
    clean_rows = [(n % 150, make_sentences(n)) for n in range(200)]
    docs = make_documents_df(spark, [*clean_rows, *low_quality_rows, (1, None)])
    filtered = filter_by_quality(docs, fit_label_model(measure(docs)))
    assert filtered.columns == docs.columns
    assert sorted(row[:2] for row in filtered.collect()) == sorted(clean_rows)


def test_empty_corpus_keeps_priors_and_filter_uses_no_python_udfs(spark):
    docs = make_documents_df(spark, [make_sentences(0)])
    model = fit_label_model(measure(docs.limit(0)))
    assert (model.good_share, model.on_bad) == (0.8, (0.3,) * len(RULES))
    filtered = filter_by_quality(docs, model)
    assert filtered.count() == 1
    assert not re.search(
        "Python|MapIn", filtered._jdf.queryExecution().executedPlan().toString()
    )


def test_report_counts_sole_and_overridden_negative_votes(spark):
    rules = tuple(
        Rule(name, name, good=(1, 1), tolerated=(0, 1))
        for name in ("trusted", "doubted")
    )
    model = LabelModel(rules, 0.8, on_good=(0.99, 0.6), on_bad=(0.9, 0.6))
    vote_matrix = [
        (1, 1),
        (1, -1),
        (0, -1),
        (-1, -1),
        (-1, 1),
        (None, 0),
        (0, 1),
        (1, 1),
    ]
    schema = "trusted int, doubted int, n_words long, n_repeat_words long"
    signals = make_df(spark, [(*votes, 99, 0) for votes in vote_matrix], schema)
    assert sorted(model.report(signals).collect()) == [
        ("doubted", 0.6, 0.6, 7 / 8, 3, 2, 2),
        ("trusted", 0.99, 0.9, 5 / 8, 2, 1, 0),
    ]
    assert model.report(signals.limit(0)).isEmpty()


def test_model_save_round_trips_and_rejects_overwrite(spark, tmp_path):
    model = fit_label_model(
        measure(make_documents_df(spark, [make_sentences(0), "short"]))
    )
    path = f"{tmp_path}/model"
    model.save(spark, path)
    assert LabelModel.load(spark, path) == model
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)
