"""Prefix filtering for Jaccard similarity (Bayardo, Ma and Srikant, 2007; Xiao et al., 2008).

Shingles are ordered globally by ascending frequency. Two sufficiently similar sets have few shingles outside their
intersection, so their first shared shingle falls in a short prefix of both, and an even shorter prefix of the smaller
set. Boilerplate shared by many documents sorts last, so it generates no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarncast.llm.tasks import map_rows
from tarncast.operators.skew import SkewAwareLookup


def extract_prefix_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Explode (set_id, node, group, shingles) rows into one row per prefix `shingle`, with the set's `size`.

    Any two sets with a similarity of at least `percent` share a prefix shingle marked `is_indexed` in the smaller set.
    """

    def decode_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*ids, len(shingles) // 8, np.frombuffer(shingles, np.int64))
            for *ids, shingles in rows
        )

    def prefilter_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Prune before the shuffle: a shingle ranked past the prefix within a batch is also past it in the full set."""
        for batch in batches:
            batch = batch.sort_by(
                [(name, "ascending") for name in ("set_id", "n_sets", "shingle")]
            )
            set_ids = batch["set_id"].to_numpy()
            sizes = batch["size"].to_numpy()
            local_rank = np.arange(len(batch)) - np.searchsorted(set_ids, set_ids)
            yield batch.filter(100 * (sizes - local_rank) >= percent * sizes)

    schema = "set_id long, node long, group long, size long, shingle array<long>"
    shingles = map_rows(
        shingle_sets.select("set_id", "node", "group", "shingles"),
        decode_shingles,
        schema,
    )
    shingles = shingles.withColumn("shingle", F.explode("shingle"))
    shared_counts = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    with_counts = (
        SkewAwareLookup(shared_counts, "shingle")
        .attach(shingles, "left")
        .fillna(1, ["n_sets"])
    )

    # `n_left` is an upper bound on the overlap of two sets whose first shared shingle is this one.
    size = F.col("size")
    rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy("n_sets", "shingle")
    )
    ranked = with_counts.mapInArrow(prefilter_batches, with_counts.schema).withColumn(
        "n_left", size - rank + 1
    )
    is_indexed = ((100 + percent) * F.col("n_left") >= 2 * percent * size).alias(
        "is_indexed"
    )
    prefixes = ranked.filter(100 * F.col("n_left") >= percent * size)
    return prefixes.select("set_id", "node", "group", "size", "shingle", is_indexed)
