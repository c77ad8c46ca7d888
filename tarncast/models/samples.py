"""Binomial samples and helpers for applying numpy functions to batches of groups.

Each sample row has a `terms` array with the value of each model term, and `n` labels of which `n_events` are 1.
Groups passed to `map_sample_groups` must be bounded in size, as a site's daily rows are by the date range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tarncast.functions.values import sum_columns, as_column
from tarncast.models.newton import LikelihoodEvaluation
from tarncast.settings import PREDICTORS

# Groups are batched until they reach this many rows: large enough to amortise numpy call overhead,
# small enough to fit in the CPU cache.
BATCH_ROWS = 20_000


def model_terms(predictors: Iterable[Column | str] = PREDICTORS) -> list[Column]:
    """Return the model's term columns: a constant 1 for the intercept, followed by the predictors."""
    return [
        F.lit(1.0),
        *(as_column(predictor).cast("double") for predictor in predictors),
    ]


def with_terms(
    df: DataFrame, predictors: Iterable[Column | str] = PREDICTORS
) -> DataFrame:
    """Add the `terms` array column, turning rows of label counts into sample rows."""
    return df.withColumn("terms", F.array(*model_terms(predictors)))


def linear_predictor(
    coef: Column | Sequence[Column], predictors: Iterable[Column | str] = PREDICTORS
) -> Column:
    """Return the dot product of coefficients and terms, unrolled because higher-order functions do not use codegen."""
    return sum_columns(coef[i] * term for i, term in enumerate(model_terms(predictors)))


class Samples:
    """The sample rows of several groups, stored contiguously by group.

    Attributes:
        terms: term values, with shape (n_terms, n_rows).
        trials, events: the number of labels and of positive labels in each row.
        sizes: the number of rows in each group.
    """

    def __init__(
        self,
        terms: np.ndarray,
        trials: np.ndarray,
        events: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.terms = np.ascontiguousarray(terms)
        self.trials = trials
        self.events = events
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes

    def total(self, row_values: np.ndarray) -> np.ndarray:
        """Sum `row_values` within each group."""
        return np.add.reduceat(row_values, self.starts, axis=-1).T

    def greatest(self, row_values: np.ndarray) -> np.ndarray:
        """Return the maximum of `row_values` within each group."""
        return np.maximum.reduceat(row_values, self.starts, axis=-1).T

    def least_row(self, row_values: np.ndarray) -> np.ndarray:
        """Return the index into `row_values` of each group's minimum."""
        is_min = ~(row_values > self.per_row(-self.greatest(-row_values)))
        return self.greatest(np.arange(len(row_values)) * is_min)

    def per_row(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's values for every row in that group."""
        return np.repeat(group_values.T, self.sizes, axis=-1)

    def only(self, group_mask: np.ndarray) -> Samples:
        """Return the groups selected by a boolean mask."""
        if group_mask.all():
            return self
        row_mask = self.per_row(group_mask)
        return Samples(
            self.terms.compress(row_mask, axis=1),
            self.trials[row_mask],
            self.events[row_mask],
            self.sizes[group_mask],
        )

    def group(self, index: int) -> Samples:
        """Return the group at `index`."""
        row_slice = slice(self.starts[index], self.starts[index] + self.sizes[index])
        return Samples(
            self.terms[:, row_slice],
            self.trials[row_slice],
            self.events[row_slice],
            self.sizes[index : index + 1],
        )

    def logit(self, coef: np.ndarray) -> np.ndarray:
        """Compute each row's logit using its group's coefficients."""
        return (self.terms * self.per_row(coef)).sum(axis=0)

    def likelihood(
        self, logit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each row's log-likelihood, residual and variance.

        Neither probability is computed as 1 minus the other, so residuals do not cancel to 0 for probabilities
        near 0 or 1. Those residuals are needed to distinguish separation from convergence.
        """
        abs_logit = np.abs(logit)
        odds = np.exp(-abs_logit)
        p_predicted_class = 1.0 / (1.0 + odds)
        expected_misclassified = self.trials * odds * p_predicted_class
        misclassified = np.where(
            np.signbit(logit), self.events, self.trials - self.events
        )
        log_likelihood = -misclassified * abs_logit - self.trials * np.log1p(odds)
        return (
            log_likelihood,
            (expected_misclassified - misclassified) * np.copysign(1.0, logit),
            expected_misclassified * p_predicted_class,
        )

    def curve(self, coef: np.ndarray) -> LikelihoodEvaluation:
        """Evaluate each group's log-likelihood and derivatives at its coefficients."""
        log_likelihood, residual, variance = self.likelihood(self.logit(coef))
        weighted = self.terms * variance
        information = np.empty((*coef.shape, len(self.terms)))
        for i, j in combinations_with_replacement(range(len(self.terms)), 2):
            information[:, i, j] = information[:, j, i] = self.total(
                weighted[i] * self.terms[j]
            )
        max_magnitudes = self.greatest(abs(self.terms) * (variance > 0))
        return LikelihoodEvaluation(
            self.total(log_likelihood),
            self.total(self.terms * residual),
            information,
            max_magnitudes,
        )


GroupFunction = Callable[[Samples, pa.StructArray], Mapping[str, np.ndarray]]


def map_sample_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    result_schema: str,
    order_by: str = "datetime",
) -> DataFrame:
    """Apply `func(samples, group_keys)` to batches of groups, returning one row per group with its keys and results.

    For each column in `result_schema`, `func` returns an array with one entry or row per group; NaN becomes null.
    Rows are sorted by `order_by`. If it is unique within a group, results do not depend on input order or partitioning.
    """
    return map_marked_groups(mark_groups(df, keys, order_by), func, result_schema)


def map_marked_groups(
    marked_samples: DataFrame, func: GroupFunction, result_schema: str
) -> DataFrame:
    """Like `map_sample_groups`, but takes the output of `mark_groups` so multi-pass jobs only mark groups once."""
    schema = StructType(
        [marked_samples.schema["key"], *DataType.fromDDL(result_schema)]
    )
    result_columns = schema.names[1:]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for samples, group_keys in iter_sample_batches(batches):
            with np.errstate(all="ignore"):
                results = func(samples, group_keys)
            yield pa.record_batch(
                {"key": group_keys}
                | {name: _to_arrow(results[name]) for name in result_columns}
            )

    return marked_samples.mapInArrow(process_partition, schema).select(
        "key.*", *result_columns
    )


def mark_groups(
    df: DataFrame, keys: Sequence[str], order_by: str = "datetime"
) -> DataFrame:
    """Arrange sample rows by group and set `key` on each group's first row. Without keys, each row is its own group."""
    key = F.lit(True)
    if keys:
        key = F.when(
            F.row_number().over(Window.partitionBy(*keys).orderBy(order_by)) == 1,
            F.struct(*keys),
        )
    return df.select(key.alias("key"), "terms", "n", "n_events")


def iter_sample_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Samples, pa.Array]]:
    """Yield batches of complete groups and their keys from one partition of `mark_groups` output."""
    for batch in _align_batches_to_groups(batches):
        yield _batch_to_samples(batch), batch["key"].drop_null()


def repartition_by_site(days: DataFrame) -> DataFrame:
    """Repartition days by site, so model variants exploded afterwards need no further shuffle."""
    return days.repartition("site_id")


def _group_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["key"].is_valid().to_numpy(zero_copy_only=False))


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch ends on a group boundary."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if (last_start := _group_starts(pending)[-1]) >= BATCH_ROWS:
            yield pending.slice(0, last_start)
            pending = pending.slice(last_start)
    if pending is not None:
        yield pending


def _batch_to_samples(batch: pa.RecordBatch) -> Samples:
    terms = batch["terms"].flatten().to_numpy().reshape(batch.num_rows, -1).T
    trials, events = (
        batch[name].to_numpy().astype(float) for name in ("n", "n_events")
    )
    return Samples(
        terms, trials, events, np.diff(_group_starts(batch), append=batch.num_rows)
    )


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, from_pandas=True)
    rows = values.reshape(len(values), -1)
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, rows.ravel(), mask=pa.array(np.isnan(rows).any(axis=1))
    )
