"""Local and distributed aggregation over the samples of a single fit.

A scan applies an aggregator to every batch of samples and merges the partial results. Each result holds only a few
values per model term, so the amount of data collected does not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tarncast.models.samples import Samples, iter_sample_batches

_QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
_SCAN_RESULT_SCHEMA = StructType().add("report", ArrayType(ArrayType(DoubleType())))


class ScanResult(NamedTuple):
    """A partial aggregate. Merging adds `sums`, takes the element-wise max of `maxima` and keeps the largest `peak`.

    `peak` holds a score followed by the row that produced it.
    """

    sums: np.ndarray = np.empty(0)
    maxima: np.ndarray = np.empty(0)
    peak: np.ndarray = np.empty(0)


BatchAggregator = Callable[[Samples], ScanResult]
Scan = Callable[[BatchAggregator], ScanResult]


def make_local_scan(*batches: Samples) -> Scan:
    """Create a scan over in-memory batches."""
    return lambda aggregator: _merge_scan_results(map(aggregator, batches))


def make_distributed_scan(marked_samples: DataFrame) -> Scan:
    """Create a scan over the materialised output of `mark_groups` that runs as one Spark stage with no shuffle.

    Each task returns one partial result, as in a global aggregation. Results are merged in partition order, so the
    output is bitwise reproducible regardless of task completion order. Empty input yields an empty result.
    """

    def scan(aggregator: BatchAggregator) -> ScanResult:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with np.errstate(all="ignore"):
                result = _merge_scan_results(
                    aggregator(batch) for batch, _ in iter_sample_batches(batches)
                )
            if result is not None:
                yield pa.record_batch(
                    {
                        "report": pa.array(
                            [list(result)], pa.list_(pa.list_(pa.float64()))
                        )
                    }
                )

        partial_results = marked_samples.mapInArrow(
            aggregate_partition, _SCAN_RESULT_SCHEMA
        ).collect()
        with np.errstate(all="ignore"):
            return (
                _merge_scan_results(
                    ScanResult(*map(np.array, result)) for (result,) in partial_results
                )
                or ScanResult()
            )

    return scan


def compute_quartiles(terms: np.ndarray) -> np.ndarray:
    """Return the min, quartiles and max of each term's distinct values, so a frequent fill value counts only once."""
    distinct_values = map(np.unique, terms)
    return np.array(
        [
            values[
                np.ceil(np.multiply(_QUARTILES, len(values))).astype(int).clip(1) - 1
            ]
            for values in distinct_values
        ]
    )


def compute_approx_quartiles(samples: DataFrame) -> np.ndarray:
    """Approximate `compute_quartiles` with sketches. Used only for scaling, so the error does not affect estimates."""
    distinct_values = samples.select(
        F.posexplode("terms").alias("place", "value")
    ).distinct()
    quartiles_by_term = distinct_values.groupBy("place").agg(
        F.percentile_approx("value", _QUARTILES, 100)
    )
    return np.array([quartiles for _, quartiles in sorted(quartiles_by_term.collect())])


def _merge_scan_results(results: Iterable[ScanResult]) -> ScanResult | None:
    merged = None
    for result in results:
        if merged is not None:
            peak = max(merged.peak, result.peak, key=tuple)
            result = ScanResult(
                merged.sums + result.sums,
                np.maximum(merged.maxima, result.maxima),
                peak,
            )
        merged = result
    return merged
