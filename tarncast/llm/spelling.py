"""Group rare spelling variants under a more frequent word at edit distance 1.

1. Each word is reduced to its *bag* (multiset) of letters, which is shared by all its anagrams.
2. Bags of each length are indexed in a k-d tree over their letter counts. The top levels are built from a sample and
   partition the bags into cells. Each cell's subtree is then built within a single task.
3. Each bag queries the trees for its own length and one shorter, pruning cells and subtrees whose bounding boxes are
   out of range. Each match yields a *swap*: a letter to remove and, optionally, a letter to add.
4. Letter order is verified last. A bag's swaps are applied to its words at every position with the removed letter,
   and the results are joined with the vocabulary. This avoids a cross join between large groups of anagrams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.llm.columns import lower_ascii
from tarncast.llm.letter_tree import LetterTree, extract_code_points
from tarncast.llm.tasks import iter_blocks, broadcast, map_rows
from tarncast.llm.words import KARP_RABIN_BASE, run_start_mask, mix64
from tarncast.operators.skew import SkewAwareLookup, estimate_partition_count
from tarncast.sources.workspace import materialise_as_parquet

LATIN_LETTERS = r"a-zÀ-ÿ"
MIN_LENGTH = 6
BAGS_PER_CELL = 20_000

# Sample size for building the top tree levels: bags per cell, and an approximate cap on total bytes. The sample
# affects only load balancing across tasks.
_SAMPLED_PER_CELL = 64
_SAMPLE_BYTES = 2**24
_SEARCH_BYTES = 2**17
# A swap is packed from code points as (removed << _CODE_BITS) + added + 1. The low bits are 0 for a deletion.
_CODE_BITS = 21


def extract_words(
    docs: DataFrame, letters: str = LATIN_LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` letters, with A-Z lower-cased.

    `letters` is the body of a regex character class. Null texts yield no words, and rows are not deduplicated.
    """
    words = F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    ratio: int = 5,
    cell_bags: int = BAGS_PER_CELL,
) -> DataFrame:
    """Return `form`, `root`, `n`, `n_near` and `form_n` for each distinct `word` meeting `min_length` and `min_count`.

    `n` is the word's row count, and `n_near` counts the words that differ by one inserted, deleted or substituted
    code point. `form` is the most frequent such neighbour, provided it is at least `ratio` times as frequent as the
    word; ties go to the first in code-point order. `root` is the end of the chain of forms, or the word itself if it
    has no form. Null and empty words are skipped. Runtime is linear in the word length.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, so the ratio must be over 1"
        )
    words = occurrences.select("word").filter(F.length("word") >= max(min_length, 1))
    words = materialise_as_parquet(
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count),
        "vocabulary",
    )
    pairs = find_one_edit_pairs(words, cell_bags)
    directed_edges = (
        F.struct(
            F.col(f"{src}.word"),
            F.struct((-F.col(f"{dst}.n")).alias("rank"), f"{dst}.word").alias("near"),
        )
        for src, dst in (("first", "second"), ("second", "first"))
    )
    neighbours = pairs.select(F.inline(F.array(*directed_edges))).unionByName(
        words, allowMissingColumns=True
    )
    word_stats = neighbours.groupBy("word").agg(
        F.max("n").alias("n"),
        F.count("near").alias("n_near"),
        F.min("near").alias("best"),
    )
    form = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best"))
    forms = word_stats.select(
        "word",
        form["word"].alias("form"),
        "n",
        "n_near",
        (-form["rank"]).alias("form_n"),
    )
    return _resolve_root_forms(materialise_as_parquet(forms, "forms")).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, cell_bags: int = BAGS_PER_CELL) -> DataFrame:
    """Return each pair of rows at edit distance 1 on `word` once, as `first` and `second`. Words must be distinct."""
    bag = F.array_join(F.sort_array(F.split("word", "")), "").alias("bag")
    indexed = words.select(
        F.monotonically_increasing_id().alias("number"),
        "word",
        bag,
        F.struct("*").alias("row"),
    )
    indexed = materialise_as_parquet(indexed, "words")
    swap_lookup = SkewAwareLookup(
        find_candidate_substitutions(
            materialise_as_parquet(indexed.select("bag").distinct(), "bags"), cell_bags
        ),
        "bag",
    )

    with_swaps = swap_lookup.attach(
        indexed.repartition(estimate_partition_count(indexed), "number")
    ).select("number", "word", "swaps")
    edit_hashes = map_rows(
        with_swaps, _hash_edits, "number long, hash array<long>, place array<int>"
    )
    word_hashes = map_rows(
        indexed.select("number", "word"), _hash_words, "other long, hash long"
    )
    candidates = SkewAwareLookup(word_hashes, "hash").attach(
        edit_hashes.select("number", F.inline(F.arrays_zip("hash", "place")))
    )
    # Hashes can collide, so verify that the two words match on both sides of the edit position.
    first = F.col("first.word")
    second = F.col("second.word")
    position = F.col("place") + 1
    n_added = (F.length(first) == F.length(second)).cast("int")
    return (
        candidates.join(indexed.select("number", F.col("row").alias("first")), "number")
        .join(
            indexed.select(
                F.col("number").alias("other"), F.col("row").alias("second")
            ),
            "other",
        )
        .filter(
            F.overlay(first, F.lit(""), position, 1)
            == F.overlay(second, F.lit(""), position, n_added)
        )
        .select("first", "second")
    )


def find_candidate_substitutions(
    bags: DataFrame, cell_bags: int = BAGS_PER_CELL
) -> DataFrame:
    """Return the `swaps` that turn each `bag` into another, with one row per bag and matching cell.

    Bags must be distinct strings of sorted letters. A substitution is emitted only for the bag with the lower letter.
    """
    partition_trees = broadcast(
        bags.sparkSession, _build_partition_trees(bags, cell_bags)
    )

    def find_cells(
        queries: Sequence[str], length: int, max_extra: int, max_missing: int
    ) -> Iterator[tuple[str, int, int]]:
        if tree := partition_trees.value.get(length):
            query_indices, cells = tree.search(
                tree.counts(queries), max_extra, max_missing
            )
            return (
                (queries[i], length, cell)
                for i, cell in zip(query_indices.tolist(), cells.tolist())
            )
        return ((bag, length, 0) for bag in queries)

    def route_to_cells(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (block,) in iter_blocks(rows):
            for length, group in _group_by_length(block):
                yield from (
                    (*build_row, False) for build_row in find_cells(group, length, 0, 0)
                )
                yield from (
                    (*query_row, True) for query_row in find_cells(group, length, 1, 1)
                )
                yield from (
                    (*query_row, True)
                    for query_row in find_cells(group, length - 1, 1, 0)
                )

    routed = map_rows(
        bags, route_to_cells, "bag string, length int, cell long, is_visitor boolean"
    )
    # Rows are small but searches are expensive, so fix the partition count to stop AQE coalescing by size.
    n_partitions = int(bags.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = routed.repartition(
        n_partitions, "length", "cell"
    ).sortWithinPartitions("length", "cell", "is_visitor", "bag")
    return map_rows(partitioned, _search_cells, "bag string, swaps binary")


def _build_partition_trees(bags: DataFrame, cell_bags: int) -> dict[int, LetterTree]:
    """Build a partitioning tree, with one leaf per cell, for each length that has more than `cell_bags` bags."""
    length_counts = bags.groupBy(F.length("bag").alias("length")).agg(
        F.count("*").alias("n")
    )
    oversized = dict(length_counts.filter(F.col("n") > cell_bags).collect())
    if not oversized:
        return {}
    fraction = min(
        1,
        _SAMPLED_PER_CELL / cell_bags,
        _SAMPLE_BYTES / sum(length * n for length, n in oversized.items()),
    )
    is_sampled = F.shiftrightunsigned(F.xxhash64("bag"), 11) < fraction * 2**53
    sample = (
        bags.filter(F.length("bag").isin(list(oversized)) & is_sampled)
        .toArrow()["bag"]
        .to_pylist()
    )
    return {
        length: LetterTree(group, math.ceil(fraction * cell_bags), unbounded=True)
        for length, group in _group_by_length(sample)
    }


def _search_cells(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Index each cell's own bags, which must come first, then stream any number of query bags against the index."""
    indexed_key = None
    for (length, cell, is_query), group in groupby(rows, lambda row: row[1:]):
        if not is_query:
            indexed_key, index = (length, cell), _Cell([row[0] for row in group])
        elif (length, cell) == indexed_key:
            for block, *_ in iter_blocks(group, _SEARCH_BYTES):
                for _, queries in _group_by_length(block):
                    yield from (
                        (queries[i], swaps.tobytes())
                        for i, swaps in _group_values_by_key(*index.swaps(queries))
                    )


class _Cell:
    """A k-d tree index over bags of the same length, with one bag per leaf."""

    def __init__(self, bags: Sequence[str]) -> None:
        self._length = len(bags[0])
        self._tree = LetterTree(bags)
        points = self._tree.counts(bags)
        self._points = np.zeros(
            (self._tree.leaves.max() + 1, points.shape[1]), points.dtype
        )
        self._points[self._tree.leaves] = points

    def swaps(self, queries: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return (query indices, swaps) for every swap that turns a query into a bag in this cell.

        Queries must all have the cell's bag length, or all be one letter longer.
        """
        tree, length = self._tree, len(queries[0])
        points = tree.counts(queries)
        # A letter outside this cell's alphabet must be the one removed.
        query_indices, leaves = tree.search(
            points, 1 - (length - points.sum(axis=1)), int(length == self._length)
        )
        delta = self._points[leaves] - points[query_indices]
        unknown_codes = (
            extract_code_points(queries)[0].reshape(-1, length).sum(axis=1)
            - points @ tree.alphabet
        )
        removed = np.where(
            delta.min(axis=1) < 0,
            tree.alphabet[delta.argmin(axis=1)],
            unknown_codes[query_indices],
        )
        added = np.where(delta.max(axis=1) > 0, tree.alphabet[delta.argmax(axis=1)], -1)
        keep_mask = (removed < added) | (length > self._length)
        return (
            query_indices[keep_mask],
            ((removed << _CODE_BITS) + added + 1)[keep_mask],
        )


class _WordHashes:
    """Karp-Rabin hashes for a batch of words. Prefix sums give the hash after any single edit in constant time."""

    def __init__(self, words: Sequence[str]) -> None:
        self.codes, self.owners = extract_code_points(words)
        starts = np.flatnonzero(run_start_mask(self.owners))
        self.places = np.arange(len(self.codes)) - starts[self.owners]
        self._powers = np.cumprod(
            np.full(self.places.max() + 1, KARP_RABIN_BASE, np.uint64)
        )[self.places]
        self._terms = self._term(self.codes, self._powers)
        prefix_sums = np.cumsum(self._terms) - self._terms
        self._before = prefix_sums - prefix_sums[starts][self.owners]
        self.hashes = np.add.reduceat(self._terms, starts)

    def edited(self, indices: np.ndarray, added: np.ndarray) -> np.ndarray:
        """Return the word hashes after replacing each letter at `indices` with `added`, where -1 means deletion."""
        suffix = (
            self.hashes[self.owners[indices]]
            - self._before[indices]
            - self._terms[indices]
        )
        shifted_suffix = suffix * np.uint64(pow(KARP_RABIN_BASE, -1, 2**64))
        return self._before[indices] + np.where(
            added < 0, shifted_suffix, self._term(added, self._powers[indices]) + suffix
        )

    @staticmethod
    def _term(codes: np.ndarray, powers: np.ndarray) -> np.ndarray:
        return mix64((codes + 1).view(np.uint64)) * powers


def _hash_words(rows: Iterator[tuple]) -> Iterator[tuple]:
    for word_ids, words in iter_blocks(rows):
        yield from zip(word_ids, _WordHashes(words).hashes.view(np.int64).tolist())


def _hash_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For each (id, word, swaps) row, yield the id with the hashes and edit positions of all resulting words."""
    for word_ids, words, packed_swaps in iter_blocks(rows):
        word_hashes = _WordHashes(words)
        swaps = np.frombuffer(b"".join(packed_swaps), np.int64)
        word_indices = np.repeat(
            np.arange(len(words)), [len(packed) // 8 for packed in packed_swaps]
        )
        letter_keys = (word_hashes.owners << _CODE_BITS) + word_hashes.codes
        order, search_keys = np.argsort(letter_keys), (word_indices << _CODE_BITS) + (
            swaps >> _CODE_BITS
        )
        start, end = (
            np.searchsorted(letter_keys, search_keys, side, order)
            for side in ("left", "right")
        )
        swap_indices = np.repeat(np.arange(len(swaps)), end - start)
        letter_indices = order[
            np.arange(len(swap_indices)) + (end - np.cumsum(end - start))[swap_indices]
        ]
        added, positions = swaps[
            swap_indices
        ] % 2**_CODE_BITS - 1, word_hashes.places[letter_indices].astype(np.int32)
        hashes = word_hashes.edited(letter_indices, added).view(np.int64)
        # Deduplicate deletions: removing any letter from a run of identical letters gives the same word.
        unique_edits = np.flatnonzero(
            (added >= 0) | run_start_mask(letter_keys)[letter_indices]
        )
        yield from (
            (word_ids[i], hashes[edits], positions[edits])
            for i, edits in _group_values_by_key(
                word_indices[swap_indices][unique_edits], unique_edits
            )
        )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer jumping. Counts grow geometrically along a chain, so few passes suffice."""
    pointers = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = pointers.join(
            pointers.select(F.col("word").alias("root"), F.col("root").alias("next")),
            "root",
            "left",
        )
        joined = materialise_as_parquet(joined, "roots")
        pointers = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter(F.col("next").isNotNull()).isEmpty():
            return forms.join(pointers, "word", "left").withColumn(
                "root", F.coalesce("root", "word")
            )


def _group_by_length(bags: Sequence[str]) -> Iterator[tuple[int, list[str]]]:
    return (
        (length, list(group)) for length, group in groupby(sorted(bags, key=len), len)
    )


def _group_values_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return zip(keys[order][starts].tolist(), np.split(values[order], starts[1:]))
