"""Group near-duplicate documents using MinHash LSH with sequential Bayesian screening and exact verification.

1. Deduplicate documents with identical shingle sets.
2. Bucket documents by each band of their signatures, and split oversized buckets into blocks.
3. Screen each block's signatures in one task, and compare full shingle sets only for the pairs that pass.
4. Split blocks differently in each band, so a few bands connect a large cluster of near-identical documents.
5. Apply an exact prefix filter to buckets that still span several groups, such as pages from one template: two
   members can match only if they share one of their rarest shingles. Screen and verify those candidates too.

Buckets are never truncated and candidate pairs are never materialised as a table: each tile (a set of documents
compared in one task) returns at most one edge per member.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarncast.functions.values import sum_where
from tarncast.llm.columns import utf8
from tarncast.llm.components import EDGE_SCHEMA, find_connected_components
from tarncast.llm.minhash import HASH_BYTES, MinHash
from tarncast.llm.prefixes import extract_prefix_shingles
from tarncast.llm.tasks import map_groups, map_rows
from tarncast.operators.skew import SkewAwareLookup
from tarncast.sources.workspace import materialise_as_parquet

BLOCK_CAPACITY = 512

# A long document uses several slots of a block's capacity, which bounds the block's size in bytes.
_SHINGLES_PER_SLOT = 1024
# The first pass sends a document to this many blocks of oversized buckets, not one per band. Results are unaffected.
_FIRST_PASS_BLOCKS = 4


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_capacity: int = BLOCK_CAPACITY
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each (doc_id, text) row.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts as one shingle; a
    null or blank text has none and never matches. `component_id` is the smallest id in the connected component, and
    `kept` flags that document. Rows that share an id are treated as one document, which matches if any of them does.
    Rows with a null id never match and are always kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    sketches = map_rows(
        texts,
        minhash.sketches,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )
    sketches = materialise_as_parquet(sketches, "sketches")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_digest = sketches.filter(is_eligible).groupBy(
        "digest", "n_shingles", "signature"
    )
    unique_sketches = materialise_as_parquet(
        by_digest.agg(F.min("doc_id").alias("node"), F.count("*").alias("n_copies")),
        "originals",
    )

    members = materialise_as_parquet(
        _assign_lsh_buckets(unique_sketches, minhash, block_capacity), "buckets"
    )
    shingle_sets = materialise_as_parquet(
        _build_candidate_shingle_sets(
            texts.withColumnRenamed("doc_id", "node"), members, minhash
        ),
        "shingles",
    )
    roots = find_connected_components(
        _verify_candidate_pairs(
            _build_intra_block_tiles(members, block_capacity), shingle_sets, minhash
        )
    )
    unresolved = SkewAwareLookup(
        _find_unresolved_nodes(members.filter(F.col("load") > block_capacity), roots),
        "node",
    )
    if not unresolved.is_empty:
        prefixes = extract_prefix_shingles(
            unresolved.attach(shingle_sets.drop("signature")), minhash.percent
        )
        tiles = _build_cross_block_tiles(
            materialise_as_parquet(prefixes, "prefixes"), block_capacity
        )
        roots = find_connected_components(
            roots.union(_verify_candidate_pairs(tiles, shingle_sets, minhash))
        )

    groups = unique_sketches.join(roots, "node", "left").filter(
        "root IS NOT NULL OR n_copies > 1"
    )
    groups = SkewAwareLookup(
        groups.select("digest", F.coalesce("root", "node").alias("root")), "digest"
    )
    component = F.coalesce(F.when(is_eligible, F.col("root")), "doc_id")
    return groups.attach(sketches.drop("signature"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by `group_near_duplicates`, with all columns and one row per non-null id."""
    groups = group_near_duplicates(docs, minhash).filter(F.col("doc_id").isNotNull())
    doc_status = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    doc_status = materialise_as_parquet(
        doc_status.filter("NOT kept OR n_rows > 1"), "duplicates"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = SkewAwareLookup(doc_status.select("doc_id"), "doc_id").exclude(rows)
    duplicate_ids = SkewAwareLookup(
        doc_status.filter("kept").select("doc_id"), "doc_id"
    )
    if not duplicate_ids.is_empty:
        rank = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.desc("row.text"), F.to_json("row"))
        )
        deduped = deduped.union(
            duplicate_ids.select(rows)
            .withColumn("place", rank)
            .filter("place = 1")
            .drop("place")
        )
    return deduped.select("row.*")


def _assign_lsh_buckets(
    unique_sketches: DataFrame, minhash: MinHash, block_capacity: int
) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with slot counts per member (`seats`) and bucket (`load`).

    `choice` ranks a member's buckets from 1. Oversized buckets come first, in hash order, so they are sampled evenly.
    """
    band_bytes = minhash.band_hashes * HASH_BYTES
    band = F.explode(F.sequence(F.lit(0), F.lit(minhash.n_bands - 1)))
    banded = unique_sketches.withColumn("band", band).select(
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "node",
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("seats"),
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.sum("seats").alias("load"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    # The same few documents collide in most bands, so deduplicate buckets with identical membership.
    buckets = (
        bucket_stats.filter("size > 1")
        .groupBy("roster", "size", "load")
        .agg(F.min("bucket").alias("bucket"))
    )
    window = Window.partitionBy("node").orderBy(
        F.col("load") <= block_capacity, F.hash("node", "bucket"), "bucket"
    )
    return banded.join(buckets.select("bucket", "load"), "bucket").withColumn(
        "choice", F.row_number().over(window)
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute shingle sets for the few candidates, since storing every set would take more space than the texts."""
    candidates = SkewAwareLookup(
        members.filter("choice = 1").select("node"), "node"
    ).select(texts)
    shingle_sets = map_rows(
        candidates, minhash.signed_sets, "node long, signature binary, shingles binary"
    )
    return shingle_sets.filter(F.octet_length("shingles") > 0).withColumn(
        "set_id", F.monotonically_increasing_id()
    )


def _build_intra_block_tiles(members: DataFrame, block_capacity: int) -> DataFrame:
    """Build one tile per small bucket or block, assigning each member to only its top-ranked oversized buckets."""
    selected = members.filter(
        (F.col("load") <= block_capacity) | (F.col("choice") <= _FIRST_PASS_BLOCKS)
    )
    tile = F.xxhash64("bucket", _block_id(F.ceil(F.col("load") / block_capacity)))
    return selected.withColumns(
        {"tile": tile, "group": F.col("node"), "side": F.lit(0)}
    )


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `node` and current `group` of every member of a bucket that spans multiple groups."""
    members = members.join(roots, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        SkewAwareLookup(mixed_buckets, "bucket")
        .select(members)
        .select("node", "group")
        .distinct()
    )


def _build_prefix_buckets(prefixes: DataFrame, block_capacity: int) -> DataFrame:
    """Return the members of a `bucket` for each prefix shingle that could connect two groups.

    `passive` members need not be compared with each other. In an oversized bucket, they are either the largest group
    or the members that only probe for the shingle.
    """
    prefixes = prefixes.withColumn("seats", F.ceil(F.col("size") / _SHINGLES_PER_SLOT))
    group_stats = prefixes.groupBy("shingle", "group").agg(
        F.sum("seats").alias("seats"),
        sum_where(~F.col("is_indexed"), "seats").alias("probing"),
        F.bit_xor(F.xxhash64("set_id")).alias("roster"),
    )
    shingles = group_stats.groupBy("shingle").agg(
        F.max(F.struct("seats", "group")).alias("largest"),
        F.sum("seats").alias("load"),
        F.sum("probing").alias("probing"),
        F.bit_xor("roster").alias("roster"),
    )
    members = SkewAwareLookup(
        shingles.filter("largest.seats < load AND probing < load"), "shingle"
    ).attach(prefixes)
    by_group = F.col("largest.seats") >= F.col("probing")
    is_oversized = F.col("load") > block_capacity
    passive = is_oversized & F.when(
        by_group, F.col("group") == F.col("largest.group")
    ).otherwise(~F.col("is_indexed"))
    # Shingles in the same sets share a bucket. So do all shingles of one large group, so it is shuffled only once.
    is_large_group = by_group & (F.col("largest.seats") > block_capacity)
    bucket = (
        F.when(is_large_group, F.col("largest.group"))
        .otherwise(F.col("roster"))
        .alias("bucket")
    )
    return members.groupBy(bucket, "node", "group").agg(
        F.max("seats").alias("seats"), F.bool_and(passive).alias("passive")
    )


def _build_cross_block_tiles(prefixes: DataFrame, block_capacity: int) -> DataFrame:
    """Build tiles covering every pair from `_build_prefix_buckets` that has at least one non-passive member."""
    members = materialise_as_parquet(
        _build_prefix_buckets(prefixes, block_capacity), "crowds"
    )
    is_passive = F.col("passive")
    buckets = members.groupBy("bucket").agg(
        F.ceil(sum_where(is_passive, "seats") / block_capacity).alias("n_inner"),
        F.ceil(sum_where(~is_passive, "seats") / block_capacity).alias("n_outer"),
    )
    members = SkewAwareLookup(buckets, "bucket").attach(members)
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    block_pairs = members.select(
        "*",
        F.when(is_passive, n_outer + _block_id(n_inner))
        .otherwise(_block_id(n_outer))
        .alias("own"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(is_passive, n_outer).otherwise(n_outer + n_inner) - 1
            )
        ).alias("other"),
    )
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.withColumns(
        {"tile": tile, "side": F.sign(F.col("own") - F.col("other")).cast("int")}
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), n_blocks)


def _verify_candidate_pairs(
    tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each tile's near-duplicate edges, skipping pairs in the same group or on the same non-zero side."""

    def find_edges(
        _: int,
        ids: tuple,
        groups: tuple,
        sides: tuple,
        signatures: tuple,
        shingles: tuple,
    ) -> list[tuple]:
        candidates = np.not_equal.outer(groups, groups) & (
            np.multiply.outer(sides, sides) <= 0
        )
        return minhash.verify(ids, shingles, *minhash.screen(candidates, signatures))

    tile_members = tiles.join(shingle_sets, "node").select(
        "tile", "node", "group", "side", "signature", "shingles"
    )
    return map_groups(tile_members, ["tile"], find_edges, EDGE_SCHEMA, ["node"])
