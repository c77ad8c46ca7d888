"""Test whitening and its eigensolver against NumPy's dense eigendecomposition."""

from __future__ import annotations

import math
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tarncast.llm import feast
from tarncast.llm.queries import whitened_embeddings
from tarncast.llm.tables import SCHEMAS, read_table
from tarncast.llm.whitening import (
    Whitening,
    deduplicate_vectors,
    exact_squared_deviation,
    fit_whitening,
    compute_moments,
    is_valid_vector,
)
from tests.tables import make_df

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_matrix_with_spectrum(eigenvalues: list[float]) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def assert_matches_dense_reference(spark, data_dir: str) -> None:
    vectors = dict(read_table(spark, data_dir, "embeddings").collect())
    finite = {
        key: v
        for key, v in sorted(vectors.items())
        if v is not None and np.isfinite(np.array(v, float)).all()
    }
    dim = max(map(len, finite.values()))
    quantized = np.array(
        [
            [math.floor(256 * entry) for entry in v] + [0] * (dim - len(v))
            for v in finite.values()
        ]
    )
    distinct = np.unique(quantized, axis=0)
    eigvals, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    whitened = (
        (quantized - distinct.mean(axis=0))
        @ components[:, :-5:-1]
        / np.sqrt(eigvals[:-5:-1])
    )
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)

    rows = sorted(whitened_embeddings(spark, data_dir).collect())
    expected = [
        (key, k, len(distinct), deviation)
        for key, deviation in zip(finite, deviations)
        for k in (1, 2, 3, 4)
    ]
    assert [row[:4] for row in rows] == expected
    actual = np.array([row.whitened for row in rows]).reshape(-1, 4)
    np.testing.assert_allclose(
        actual * np.sign((actual * whitened).sum(axis=0)), whitened, atol=1e-10
    )
    np.testing.assert_allclose(
        [row.explained for row in rows[:4]],
        eigvals[:-5:-1] / eigvals.sum(),
        rtol=0,
        atol=1e-14,
    )
    # Covariance rounding error scales with the largest eigenvalue, and whitening divides it by the smallest retained.
    (error,) = {row.identity_error for row in rows}
    assert error < 1e-13 * eigvals[-1] / eigvals[-4]


def test_sample_embeddings_match_dense_reference(spark, sample_dir):
    assert_matches_dense_reference(spark, sample_dir)


def test_duplicate_short_and_invalid_vectors_match_dense_reference(spark, tmp_path):
    vectors = (np.random.default_rng(1).standard_normal((40, 6)) + 1000).tolist()
    vectors += [*INVALID_VECTORS, [], [0.0, -0.0], [-0.001, 3.0], *[vectors[0]] * 30]
    df = make_df(spark, enumerate(vectors), "vec_id long, embedding array<float>")
    df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_dense_reference(spark, str(tmp_path))


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    df = make_df(spark, [(1, [3e38]), (2, [1.0]), (3, [2.0])], SCHEMAS["embeddings"])
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(whitened_embeddings(spark, str(tmp_path)).collect())
    assert [row.deviation for row in actual] == [None] * 3
    assert [row.whitened for row in actual] == pytest.approx(
        [2**0.5, -(0.5**0.5), -(0.5**0.5)]
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([0, 1e-8, 1e-4, 1, 1 + 1e-12, 1 + 1e-5, 50])
        | st.floats(0.01, 2),
        max_size=30,
    )
)
def test_intervals_cover_all_nonzero_eigenpairs_with_repeated_tiny_or_zero_eigenvalues(
    spectrum,
):
    matrix = make_matrix_with_spectrum([1, *spectrum])
    matrix /= np.linalg.norm(matrix)
    pairs = [
        feast.compute_interval_eigenpairs(matrix, interval)
        for interval in feast.partition_spectrum(feast.Inertia(matrix), 99, 4)
    ]
    eigvals, eigvecs = (np.concatenate(parts, axis=-1) for parts in zip(*pairs))
    np.testing.assert_allclose(
        np.sort(eigvals), np.linalg.eigvalsh(matrix)[spectrum.count(0) :], atol=1e-14
    )
    np.testing.assert_allclose(matrix @ eigvecs, eigvecs * eigvals, atol=1e-13)
    np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(len(eigvals)), atol=1e-8)


def test_drops_eigenvalues_below_rounding_tolerance(spark):
    eigvals, _ = feast.compute_top_eigenpairs(
        spark, make_matrix_with_spectrum([1, 2e-11, 0.9e-11, 0]), 4
    )
    np.testing.assert_allclose(eigvals, [1, 2e-11], rtol=1e-4)


def test_inertia_counts_eigenvalues_above_any_shift():
    for matrix in (
        make_matrix_with_spectrum([3, 3, 1, 0, -2]),
        np.diag([3.0, 1, 0, -2, 3]),
    ):
        assert feast.Inertia(matrix).above(np.array([4, 2, 0.5, -1, -3])).tolist() == [
            0,
            2,
            3,
            4,
            5,
        ]
    assert feast.Inertia(np.array([[1.0, 1], [1, 1]])).above(
        np.array([1.0])
    ).tolist() == [1]


def test_contour_filter_passes_eigenvalues_in_interval_and_attenuates_others():
    gains = np.diag(
        feast.project(
            np.diag([0.1, 0.3, 0.45, 0.5, 0.7, 0.9]),
            np.eye(6),
            feast.Interval(0.4, 0.6, 2, 2),
        )
    )
    np.testing.assert_allclose(gains, [0, 0, 1, 1, 0, 0], atol=1e-4)


def test_undersized_subspace_grows_and_wrong_eigenvalue_count_raises():
    matrix = make_matrix_with_spectrum(np.linspace(0.01, 0.2, 40).tolist())
    assert (
        len(
            feast.compute_interval_eigenpairs(matrix, feast.Interval(0.1, 0.21, 21, 1))[
                0
            ]
        )
        == 21
    )
    with pytest.raises(ArithmeticError):
        feast.compute_interval_eigenpairs(matrix, feast.Interval(0.1, 0.21, 22, 30))


def test_distributed_intervals_return_top_eigenpairs_in_order(spark):
    matrix = make_matrix_with_spectrum((1000 / np.arange(1, 201) ** 1.5).tolist())
    eigvals, eigvecs = feast.compute_top_eigenpairs(spark, matrix, 50, interval_pairs=8)
    np.testing.assert_allclose(eigvals, 1000 / np.arange(1, 51) ** 1.5, rtol=1e-12)
    np.testing.assert_allclose(
        eigvecs.T @ matrix @ eigvecs, np.diag(eigvals), atol=1e-10
    )


def test_transform_preserves_rows_and_columns_and_drops_zero_variance_components(spark):
    square = [[1.0, 1, 5], [1, -1, 5], [-1, 1, 5], [-1, -1, 5]]
    df = make_df(
        spark,
        [(None, v) for v in [*square, square[0], *INVALID_VECTORS]],
        SCHEMAS["embeddings"],
    )
    df = df.withColumns(
        {name: F.lit(name) for name in ("vector", "row", "sums", "whitened")}
    )
    model = fit_whitening(deduplicate_vectors(df))
    assert (model.n, model.explained.tolist()) == (4, pytest.approx([0.5, 0.5]))
    actual = model.transform(df).collect()
    assert {(row.vector, row.sums) for row in actual} == {("vector", "sums")}
    assert [row.whitened for row in actual[4:]] == [
        actual[0].whitened,
        None,
        None,
        None,
        None,
    ]
    covariance = np.cov([row.whitened for row in actual[:4]], rowvar=False, bias=True)
    np.testing.assert_allclose(covariance, np.eye(2), atol=1e-14)
    oversized_df = model.transform(
        make_df(spark, [(1, [*square[0], 7.0] * 50_000)], SCHEMAS["embeddings"])
    )
    assert oversized_df.first().whitened == actual[0].whitened

    for degenerate_df in (df.limit(0), df.limit(1)):
        assert (
            fit_whitening(deduplicate_vectors(degenerate_df))
            .transform(df)
            .first()
            .whitened
            == []
        )


def test_covariance_keeps_precision_with_large_mean(spark):
    df = make_df(
        spark, [([1e12 + offset],) for offset in (-1, 0, 1)], "vector array<double>"
    )
    assert compute_moments(df.repartition(5)).covariance.item() == pytest.approx(
        2 / 3, rel=1e-15
    )


@pytest.mark.parametrize("centre", [0, -(2**60)])
def test_deviations_are_exact_up_to_int64_max(spark, centre):
    training = [[centre - 1, 0], [centre, 5], [centre + 2, -1]]
    limit = math.isqrt(2**63) // 3
    inputs = [
        [centre + offset, 7]
        for offset in (
            0,
            1,
            limit - 1,
            limit,
            limit + 1,
            limit + 2,
            -limit,
            2**32,
            2**62,
        )
    ]
    inputs += [[2**63 - 1, 0], [-(2**63), 0], [centre], []]
    sums = [sum(entries) for entries in zip(*training)]
    exact = [
        sum((3 * entry - total) ** 2 for entry, total in zip([*vector, 0, 0], sums))
        for vector in inputs
    ]

    deviation = exact_squared_deviation(
        make_df(spark, zip(training), "vector array<long>"), 3
    )
    actual = (
        make_df(spark, zip(inputs), "embedding array<long>").select(deviation).collect()
    )
    assert [value for (value,) in actual] == [
        value if value < 2**63 else None for value in exact
    ]


@pytest.mark.parametrize("entry_type", ["float", "double"])
def test_only_finite_vectors_are_valid(spark, entry_type):
    vectors = [
        [],
        [0.0],
        [3e38, -0.0, 1.0, 2.0],
        *INVALID_VECTORS,
        [None],
        [math.inf],
        [1.0] * 9 + [None],
        [math.nan] * 9,
    ]
    df = make_df(spark, zip(vectors), f"embedding array<{entry_type}>")
    assert [
        value for (value,) in df.select(is_valid_vector("embedding")).collect()
    ] == [True] * 3 + [False] * 8


def test_identity_error_is_computed_from_input_vectors(spark):
    df = make_df(
        spark,
        zip(np.random.default_rng(2).standard_normal((50, 3)).tolist()),
        "vector array<double>",
    )
    model = fit_whitening(df.repartition(3))
    assert model.identity_error(df) < 1e-14
    assert replace(model, mean=model.mean + 1).identity_error(df) < 1e-13
    assert replace(model, variances=model.variances * [1, 4, 1]).identity_error(
        df
    ) == pytest.approx(0.75)


def test_model_unpickles_on_executor_without_tarncast_installed(tmp_path):
    pickled = cloudpickle.dumps(Whitening(2, np.zeros(1), np.ones(1), np.eye(1), 1.0))
    script = "import pickle, sys; sys.modules['tarncast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


@pytest.mark.parametrize("n_fitted", [0, 1, 30])
def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path, n_fitted):
    vectors = np.random.default_rng(3).standard_normal((40, 5)).tolist()
    df = make_df(spark, enumerate([*vectors, None]), SCHEMAS["embeddings"])
    model = fit_whitening(
        deduplicate_vectors(df.filter(F.col("vec_id") < n_fitted)), n_components=3
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = Whitening.load(spark, f"{tmp_path}/model")
    assert (loaded.n, loaded.explained.tolist()) == (n_fitted, model.explained.tolist())
    assert loaded.transform(df).collect() == model.transform(df).collect()


def test_plan_has_single_python_udf_evaluation(spark, sample_dir):
    plan = (
        whitened_embeddings(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[1.0, 2.0]] * 3])
def test_zero_variance_table_has_no_components(spark, tmp_path, vectors):
    make_df(spark, enumerate(vectors), SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
