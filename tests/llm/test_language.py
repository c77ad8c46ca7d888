"""Tests for language identification: held-out accuracy, kernel correctness and label leakage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarncast.llm.language import (
    Spectrum,
    assign_languages,
    fit_language_model,
    filter_by_language,
)
from tarncast.llm.queries import language_predictions
from tarncast.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.texts import make_documents_df, random_text
from tests.tables import make_df

ALPHABETS = {"first": "abcdefgh", "second": "efghijkl", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, random_text(f"{lang}{n}", 5 + n, letters))
        for lang, letters in ALPHABETS.items()
        for n in range(60)
    ]
    edge_cases = [
        (None, "no label"),
        ("first", None),
        ("digits", "123"),
        *rows[:1] * 100,
    ]
    return make_df(spark, rows + edge_cases, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_per_language=40)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents")
    predictions = language_predictions(spark, sample_dir)
    joined = docs.join(predictions, "doc_id")
    assert (
        joined.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )
    assert predictions.filter("score BETWEEN 0 AND 1").count() == docs.count()

    overrides = {
        "lang": F.when(F.col("held_out"), "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    joined.withColumns(overrides).select(docs.columns).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        language_predictions(spark, str(tmp_path)), predictions, tolerance=0
    )


def test_presence_dot_products_match_blended_spectrum_kernel():
    texts = ["Abab", "baba cé", "水"]
    padded = [f"    {text.lower()}    " for text in texts]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    features = Spectrum(bits=22).presence(texts)
    np.testing.assert_array_equal(
        features @ features.T,
        [[len(left & right) for right in ngrams] for left in ngrams],
    )


def test_predict_handles_edge_cases_and_uses_full_text(spark, model):
    mostly_greek = f"{random_text(1, 2000, ALPHABETS['first'])} {random_text(2, 20_000, ALPHABETS['greek'])}"
    texts = [None, "", "12 + 34 \U0001f30a", "ABCD", "ijkl lkji", mostly_greek, "ABCD"]
    rows = model.predict(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert model.languages == ("first", "greek", "second")
    assert [row.lang_pred for row in rows] == ["und"] * 3 + [
        "first",
        "second",
        "greek",
        "first",
    ]
    assert [row.score for row in rows[:3]] == [0] * 3
    assert rows[3].score == rows[6].score


def test_filter_preserves_columns_and_drops_unknown_and_unwanted_languages(
    spark, model
):
    texts = [
        random_text(0, 30, letters) for letters in (*ALPHABETS.values(), "жщюяфцчш")
    ]
    docs = make_documents_df(spark, [*texts, None])
    assert_same_rows(filter_by_language(docs, model), docs.filter("doc_id < 3"))
    assert_same_rows(
        filter_by_language(docs, model, wanted=["greek"]), docs.filter("doc_id = 2")
    )


def test_fit_handles_no_labels_and_respects_max_languages(spark, labelled):
    empty_model = fit_language_model(labelled.filter("lang IS NULL"))
    docs = make_documents_df(spark, ["words", "1"])
    assert {row.lang_pred for row in empty_model.predict(docs).collect()} == {"und"}
    assert filter_by_language(docs, empty_model).count() == 1
    assert fit_language_model(
        labelled, n_landmarks=2, max_languages=2
    ).weights.shape == (2**15, 2 + 1)


def test_classifies_three_hundred_languages(spark):
    scripts = {
        f"lang{n}": "".join(map(chr, range(0x4E00 + 4 * n, 0x4E06 + 4 * n)))
        for n in range(300)
    }
    rows = [
        (n, lang, random_text(f"{lang}-{n}", 30, letters))
        for lang, letters in scripts.items()
        for n in range(5)
    ]
    docs = make_df(spark, rows, "n int, lang string, text string")
    predictions = fit_language_model(docs.filter("n > 0")).predict(docs.filter("n = 0"))
    assert predictions.filter("lang = lang_pred").count() >= 297


def test_fit_matches_dense_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark,
):
    # Each text is short enough that its snippet is the full text, so it counts twice in training.
    rows = [
        (lang, random_text(f"{lang}{n}", 3, letters)[:12])
        for lang, letters in ALPHABETS.items()
        for n in range(8)
    ]
    test_texts = [random_text(n, 4, "abefijαβ") for n in range(20)]
    spectrum = Spectrum()
    model = fit_language_model(
        make_df(spark, rows, "lang string, text string"), ridge=0.5
    )
    features = spectrum.presence([text for _, text in rows] + test_texts).astype(float)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    kernel = features @ features[:24].T
    targets = np.equal.outer([lang for lang, _ in rows], model.languages)
    outputs = kernel[24:] @ np.linalg.solve(kernel[:24] + 0.5 / 2 * np.eye(24), targets)
    languages, scores, _ = zip(*model.classify([text.encode() for text in test_texts]))
    assert list(languages) == [model.languages[best] for best in outputs.argmax(axis=1)]
    np.testing.assert_allclose(scores, outputs.max(axis=1), atol=1e-4)


def test_classify_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        make_df(
            spark, [("b", "same text"), ("a", "same text")], "lang string, text string"
        )
    )
    assert model.classify([b"same text"]) == [
        ("a", pytest.approx(0.5, abs=0.01), pytest.approx(1, abs=0.01))
    ]


def test_fills_missing_labels_and_marks_or_drops_unseen_languages(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").withColumn("truth", F.col("lang"))
    docs = docs.withColumn(
        "lang",
        F.when((F.col("lang") != "de") & (F.col("doc_id") % 3 > 0), F.col("lang")),
    )
    cyrillic_docs = make_documents_df(
        spark, [random_text(n, 5 + 10 * n, "жщюяфцчш") for n in range(20)]
    ).select("text")
    all_docs = docs.unionByName(cyrillic_docs, allowMissingColumns=True)
    rows = assign_languages(all_docs, fit_language_model(docs)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        row.doc_id for row in docs.collect()
    )
    assert np.mean([row.lang == "und" for row in rows if row.truth == "de"]) > 0.9
    assert (
        np.mean(
            [
                row.lang == row.truth
                for row in rows
                if row.truth != "de" and row.doc_id % 3 == 0
            ]
        )
        > 0.95
    )
