"""PCA whitening for embeddings: centre the vectors and scale their principal components to unit variance.

Spark sums the deduplicated vectors, then their centred outer products. Only the mean and covariance, whose sizes
depend on the dimension alone, are collected to the driver. `feast` computes the components, and a final pass applies
them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.llm import feast
from tarncast.llm.tasks import broadcast, map_rows
from tarncast.sources.workspace import materialise_as_parquet

# The covariance matrix is collected and broadcast, and takes 512 MiB at this dimension.
MAX_DIMENSIONS = 8192

_DOUBLE_LIST_TYPE = pa.list_(pa.float64())


class Moments(NamedTuple):
    """The count, mean and population covariance (divisor `n`) of a set of vectors."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model.

    Each column of `components` is a unit eigenvector of the covariance matrix, in descending order of `variances`.
    """

    n: int
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def transform(
        self, df: DataFrame, input_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add each row's whitened vector as `output_col`, replacing any existing column of that name.

        Vectors that fail `is_valid_vector` produce null. Others are zero-padded or truncated to the fitted dimension.
        Equal vectors produce bitwise-identical results.
        """
        model = broadcast(df.sparkSession, self)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            vectors = vectors.cast(_DOUBLE_LIST_TYPE, safe=False)
            with np.errstate(invalid="ignore"):
                values = model.value.apply(_to_matrix(vectors, len(model.value.mean)))
            offsets = np.arange(len(values) + 1) * values.shape[1]
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=pa.array(_invalid_vector_mask(vectors))
            )

        return df.withColumn(output_col, whiten(input_col))

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix. Unlike `matmul`, `vecdot` rounds each row the same way in any batch."""
        return np.vecdot(
            (vectors - self.mean)[:, None], self.components.T.copy()
        ) / np.sqrt(self.variances)

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        `vectors` is the output of `deduplicate_vectors`.
        """
        if not self.variances.size:
            return 0.0
        model = broadcast(vectors.sparkSession, self)

        # Whitened vectors are already centred. The column of ones captures any residual mean due to rounding error.
        def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
            whitened = np.column_stack([np.ones(len(block)), model.value.apply(block)])
            return whitened.T @ whitened

        gram = _sum_over_blocks(vectors, len(self.mean), compute_gram_matrix)
        mean = gram[0, 1:] / gram[0, 0]
        second_moments = gram[1:, 1:] / gram[0, 0]
        return float(
            np.abs(second_moments - np.outer(mean, mean) - np.eye(len(mean))).max()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new Parquet directory so that future vectors can be whitened into the same space.

        There is one row per `component`, numbered from 1. Row 0 holds the mean and the total variance.
        """
        vectors = pa.array(
            [self.mean, *self.components.T.copy()], pa.list_(pa.float64())
        )
        component_ids = np.arange(len(vectors))
        variances = np.append(self.total_variance, self.variances)
        columns = {
            "component": component_ids,
            "n": np.full(len(vectors), self.n),
            "variance": variances,
            "vector": vectors,
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a saved model. Its results are bitwise identical to the original's."""
        table = spark.read.parquet(path).toArrow().sort_by("component")
        vectors = np.stack(table["vector"].to_numpy())
        variances = table["variance"].to_numpy()
        return cls(
            table["n"][0].as_py(),
            vectors[0],
            variances[1:],
            vectors[1:].T,
            variances[0],
        )


def is_valid_vector(vector: str | Column) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    # Unlike a higher-order function, `arrays_overlap` supports codegen. It returns null if an element is null.
    return F.arrays_overlap(vector, F.lit([math.nan, math.inf, -math.inf])).eqNullSafe(
        False
    )


def deduplicate_vectors(df: DataFrame, input_col: str = "embedding") -> DataFrame:
    """Materialise the distinct valid vectors as a `vector` column, so duplicate documents cannot bias the components.

    Shorter vectors are zero-padded to the maximum length before the final deduplication.
    """
    vectors = materialise_as_parquet(
        df.filter(is_valid_vector(input_col))
        .select(F.col(input_col).alias("vector"))
        .distinct(),
        "vectors",
    )
    min_length, max_length = vectors.agg(
        F.min(F.size("vector")), F.max(F.size("vector"))
    ).first()
    if min_length == max_length:
        return vectors
    padding = F.array_repeat(
        F.lit(0), _validate_dimensions(max_length) - F.size("vector")
    ).cast(vectors.schema["vector"].dataType)
    return materialise_as_parquet(
        vectors.select(F.concat("vector", padding).alias("vector")).distinct(),
        "vectors",
    )


def fit_whitening(vectors: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit a model with the top `n_components` (all by default) to the output of `deduplicate_vectors`.

    Zero-variance directions cannot be whitened, so there may be fewer components than requested, and none for a
    single vector or an empty table. Components with equal variance are returned in an arbitrary but fixed order.
    """
    n, mean, covariance = compute_moments(vectors)
    n_requested = len(mean) if n_components is None else n_components
    return Whitening(
        n,
        mean,
        *feast.compute_top_eigenpairs(vectors.sparkSession, covariance, n_requested),
        covariance.trace(),
    )


def compute_moments(vectors: DataFrame) -> Moments:
    """Compute the moments of the `vector` column, zero-padding short vectors and centring before taking products."""
    n, n_dims = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    if not _validate_dimensions(n_dims):
        return Moments(n, np.zeros(0), np.zeros((0, 0)))
    mean = (
        _sum_over_blocks(
            vectors, n_dims, lambda block: block.sum(axis=0, keepdims=True)
        )[0]
        / n
    )
    return Moments(
        n,
        mean,
        _sum_over_blocks(
            vectors, n_dims, lambda block: (block - mean).T @ (block - mean)
        )
        / n,
    )


def exact_squared_deviation(
    vectors: DataFrame, n: int, input_col: str = "embedding"
) -> Column:
    """Compute an integer vector's squared distance from the mean of `vectors`, scaled by `n` squared.

    `vectors` holds the `n` rows returned by `deduplicate_vectors`. The result is an exact integer, or null if it or
    the sum of the vectors overflows 64 bits. `input_col` must satisfy `is_valid_vector`. Short vectors are zero-padded.
    """
    entries = vectors.select(F.posexplode("vector").alias("place", "entry"))
    sums = [
        total
        for _, total in sorted(
            entries.groupBy("place").agg(F.try_sum("entry")).collect()
        )
    ]
    if None in sums:
        return F.lit(None).cast("long")
    floor_mean, remainder = np.divmod(np.array(sums, np.int64), max(n, 1))

    @F.arrow_udf("long")
    def deviation(block: pa.Array) -> pa.Array:
        matrix = _to_matrix(block, len(floor_mean))
        centred = matrix - floor_mean
        scaled_diffs = n * centred - remainder
        approx_scaled_diffs = float(n) * centred - remainder
        # int64 arithmetic wraps on overflow. Floats are too imprecise for the result, but can detect the overflow.
        squared_norms = np.vecdot(scaled_diffs, scaled_diffs)
        approx_squared_norms = np.vecdot(approx_scaled_diffs, approx_scaled_diffs)
        overflowed = (
            (squared_norms < 0)
            | (approx_squared_norms > 1.5 * 2**63)
            | ((centred < 0) != (matrix < floor_mean)).any(axis=1)
        )
        return pa.array(squared_norms, mask=overflowed)

    return deviation(F.col(input_col).cast("array<long>"))


def _validate_dimensions(n_dims: int) -> int:
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of {n_dims} dimensions are more than the {MAX_DIMENSIONS} that can be whitened"
        )
    return n_dims


def _sum_over_blocks(
    vectors: DataFrame, n_dims: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `block_fn` over all blocks of vectors. Per-partition sums are merged by matrix row on the executors."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(_to_matrix(batch[0].cast(_DOUBLE_LIST_TYPE, safe=False), n_dims))
            for batch in batches
        )
        if np.ndim(total):
            partition_ids = [TaskContext.get().partitionId()] * len(total)
            yield pa.record_batch(
                {
                    "row": range(len(total)),
                    "task": partition_ids,
                    "sums": [row.tobytes() for row in total],
                }
            )

    def merge_partial_sums(partial_sums: Iterator[tuple]) -> Iterator[tuple]:
        for row_index, group in groupby(partial_sums, lambda row: row[0]):
            yield row_index, sum(np.frombuffer(sums) for *_, sums in group).tobytes()

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "row long, task long, sums binary"
    )
    rows = map_rows(
        partial_sums.repartition("row").sortWithinPartitions("row", "task"),
        merge_partial_sums,
        "row long, sums binary",
    )
    return np.stack([np.frombuffer(sums) for _, sums in sorted(rows.collect())])


def _invalid_vector_mask(vectors: pa.ListArray) -> np.ndarray:
    end_offsets = np.cumsum(vectors.value_lengths().fill_null(0).to_numpy())
    non_finite_indices = np.flatnonzero(
        ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    )
    is_invalid = vectors.is_null().to_numpy(zero_copy_only=False)
    is_invalid[np.searchsorted(end_offsets, non_finite_indices, "right")] = True
    return is_invalid


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == n_dims).all():
        return entries.reshape(len(lengths), n_dims)
    col_indices = np.arange(len(entries)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    matrix = np.zeros((len(lengths), n_dims), entries.dtype)
    matrix[np.arange(n_dims) < lengths[:, None]] = entries[col_indices < n_dims]
    return matrix
