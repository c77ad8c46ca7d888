"""Detect benchmark contamination in training documents using greedy string tiling (Wise, 1993).

A seed is an n-gram of `min_match` words. A single pass over the corpus keeps only the spans whose seeds pass a Bloom
filter of benchmark seeds, so no raw text is shuffled. These seeds are joined with the item seeds, and a document is
tiled against an item only if their shared seeds could reach the coverage threshold. Tiles may appear in any order, so
items with reordered or scattered sentences are also detected.

Items often share an instruction that reaches the threshold by itself. Items that differ only outside that instruction
share a *template*. A document is tiled once against the template, and against an individual item only if their overlap
extends beyond the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.llm import words
from tarncast.llm.columns import utf8
from tarncast.llm.tasks import iter_blocks, map_rows
from tarncast.operators.skew import SkewAwareLookup, with_running_totals
from tarncast.sources.workspace import materialise_as_parquet

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Cap the number of 64-bit cells because the Bloom filter is broadcast. Saturation only adds false positives.
_MAX_BLOOM_CELLS = 2**21
# Seeds that occur in more items than this are boilerplate. They are assumed to match instead of being joined.
_COMMON_SEED_ITEM_THRESHOLD = 16
# Placeholder for item-specific words in a template. It matches neither a word nor the gap marker between spans.
_ITEM_SPECIFIC_WORD = 1
_TILES_SCHEMA = "array<struct<item_word: int, doc_word: int, n_words: int>>"
_LEAK_COLUMNS = ("doc_id", "item_id", "coverage", "tiles", "n_items")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find pairs of documents (doc_id, text) and items (item_id, text) with item coverage of at least `min_coverage`.

    Returns `doc_id`, `item_id`, `coverage` (the fraction of the item's words covered by tiles), `tiles` (with zero-based
    word positions) and `n_items`. `n_items` is 1 unless the row represents all the items that a document matches only
    through their shared template, in which case `item_id` is the highest of their ids.

    Matching ignores case and punctuation. Texts that are null or shorter than `min_match` words never match. Ids are
    only passed through, so they may be null. Duplicate rows in either input are tiled and reported once.
    """
    keyed_items = benchmark.select(
        "item_id", F.unhex(F.md5("text")).alias("item"), utf8("text").alias("text")
    )
    items = materialise_as_parquet(
        _tokenize_items(keyed_items.select("item", "text").distinct(), min_match),
        "items",
    )
    targets = materialise_as_parquet(
        _targets(items, min_match, min_coverage), "targets"
    )
    excerpts = materialise_as_parquet(
        _extract_candidate_excerpts(
            docs, _build_bloom_filter(items), min_match
        ).distinct(),
        "excerpts",
    )

    postings = targets.select("item", F.inline(F.arrays_zip("seed", "start")))
    seed_matches = SkewAwareLookup(postings, "seed").attach(
        excerpts.select("excerpt", F.explode("seeds").alias("seed"))
    )
    matched_starts = seed_matches.groupBy("excerpt", "item").agg(
        F.collect_set("start").alias("starts")
    )
    pairs = SkewAwareLookup(
        targets.select("item", "n_words", "item_words", "granted"), "item"
    ).attach(matched_starts)
    candidate_pairs = pairs.filter(
        _count_covered_words(F.concat("starts", "granted"), min_match)
        / F.col("n_words")
        >= min_coverage
    )
    tilings = materialise_as_parquet(
        _tiled(candidate_pairs, excerpts, min_match), "tiles"
    )

    item_ids = keyed_items.select("item", "item_id").distinct()
    leaks = (
        tilings.join(item_ids, "item")
        .withColumn("n_items", F.lit(1).cast("long"))
        .select(*_LEAK_COLUMNS)
    )
    item_templates = targets.select("item", "template").dropna()
    if not item_templates.isEmpty():
        leaks = leaks.union(
            _resolve_template_leaks(
                tilings, item_ids.join(item_templates, "item")
            ).select(*_LEAK_COLUMNS)
        )
    return leaks.filter(F.col("coverage") >= min_coverage)


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report `contaminated`, `n_items` and the highest-coverage leak per `doc_id`. Ties go to the highest `item_id`."""
    docs_and_leaks = docs.select("doc_id").unionByName(leaks, allowMissingColumns=True)
    report = docs_and_leaks.groupBy("doc_id").agg(
        F.zeroifnull(F.sum("n_items")).alias("n_items"),
        F.max(F.struct("coverage", "item_id", "tiles")).alias("best"),
    )
    return report.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        "best.item_id",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns. Ids do not affect the result."""
    keyed_docs = docs.select(
        F.xxhash64("text").alias("doc_id"), F.struct("*").alias("row")
    )
    leaks = find_leaks(
        keyed_docs.select("doc_id", "row.text"), benchmark, min_match, min_coverage
    )
    return (
        SkewAwareLookup(leaks.select("doc_id").distinct(), "doc_id")
        .exclude(keyed_docs)
        .select("row.*")
    )


def find_greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile two sequences of word hashes and return (item start, document start, length) tuples, longest first.

    The longest common run of unmarked words is found by binary search on its length, using Karp-Rabin rolling hashes.
    All matches of that length are then marked, in order of item position and then document position.
    """
    item_seq = _HashedSequence(item)
    doc_seq = _HashedSequence(doc)
    tiles, max_length = [], min(len(item), len(doc))
    while max_length >= min_match:
        length, probe_length = min_match - 1, max_length
        while length < max_length:
            if np.isin(
                item_seq.unmarked(probe_length)[1], doc_seq.unmarked(probe_length)[1]
            ).any():
                length = probe_length
            else:
                max_length = probe_length - 1
            probe_length = (length + max_length + 1) // 2
        if length < min_match:
            break
        doc_starts, doc_hashes = doc_seq.unmarked(length)
        for item_start, item_hash in zip(*item_seq.unmarked(length)):
            for doc_start in (
                doc_starts[doc_hashes == item_hash]
                if item_seq.is_free(item_start, length)
                else ()
            ):
                if doc_seq.is_free(doc_start, length) and np.array_equal(
                    item[item_start : item_start + length],
                    doc[doc_start : doc_start + length],
                ):
                    item_seq.marked[item_start : item_start + length] = doc_seq.marked[
                        doc_start : doc_start + length
                    ] = True
                    tiles.append((int(item_start), int(doc_start), length))
                    break
        max_length = min(length - 1, int(np.count_nonzero(~item_seq.marked)))
    return tiles


class _HashedSequence:
    """A word sequence that tracks which words are tiled. Prefix sums give the Karp-Rabin hash of any window in O(1)."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(hashes), words.KARP_RABIN_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(words.KARP_RABIN_BASE, -1, 2**64), np.uint64)
        )
        self.marked = np.zeros(len(hashes), bool)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows of `length` words that contain no marked word."""
        n_marked = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def _tokenize_items(texts: DataFrame, min_match: int) -> DataFrame:
    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for keys, block in iter_blocks(rows):
            tokens = words.terms(block)
            for key, hashes in zip(
                keys, np.split(tokens.hashes(), tokens.bounds[1:-1])
            ):
                yield key, len(hashes), hashes.tobytes(), words.hash_ngrams(
                    hashes, min_match
                ).view(np.int64)

    return map_rows(
        texts,
        tokenize,
        "item binary, n_words int, item_words binary, seeds array<long>",
    )


def _targets(items: DataFrame, min_match: int, min_coverage: float) -> DataFrame:
    """Build the tiling targets: one row per item, with its `template` if any, and one per template, treated as an item.

    Each target lists the `seed` values to join on and their `start` positions. `granted` holds the positions of an
    item's boilerplate seeds, which are assumed to match without a join. If those alone reach `min_coverage`, they are
    joined through the item's template instead, so no leak is missed.
    """

    def build_target_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item, item_words, assumed_starts in rows:
            hashes = np.frombuffer(item_words, np.uint64)
            common_starts = np.array(assumed_starts or [], np.int32)
            template = None
            seeds = words.hash_ngrams(hashes, min_match).view(np.int64)
            covered_positions = words.distinct(
                (common_starts[:, None] + np.arange(min_match)).ravel()
            )
            if assumed_starts and len(covered_positions) / len(hashes) >= min_coverage:
                masked_hashes = np.full_like(hashes, _ITEM_SPECIFIC_WORD)
                masked_hashes[covered_positions] = hashes[covered_positions]
                template = xxhash.xxh3_128_digest(masked_hashes)
                yield template, None, len(hashes), masked_hashes.tobytes(), [], seeds[
                    common_starts
                ], common_starts
            specific_starts = np.delete(
                np.arange(len(seeds), dtype=np.int32), common_starts
            )
            yield item, template, len(hashes), item_words, common_starts, seeds[
                specific_starts
            ], specific_starts

    seeds = items.select("item", F.posexplode("seeds").alias("start", "seed"))
    seed_counts = (
        items.select(F.explode(F.array_distinct("seeds")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    common_seeds = seeds.join(
        seed_counts.filter(F.col("count") > _COMMON_SEED_ITEM_THRESHOLD),
        "seed",
        "left_semi",
    )
    assumed_matches = common_seeds.groupBy("item").agg(
        F.sort_array(F.collect_list("start")).alias("granted")
    )
    schema = (
        "item binary, template binary, n_words int, item_words binary, "
        "granted array<int>, seed array<long>, start array<int>"
    )
    return map_rows(
        items.select("item", "item_words").join(assumed_matches, "item", "left"),
        build_target_rows,
        schema,
    ).distinct()


def _resolve_template_leaks(tilings: DataFrame, members: DataFrame) -> DataFrame:
    """Add to each template tiling the count and highest id of the members not tiled individually against the document.

    Members are ranked by descending id. The reported member has the first rank not used by the document's item tilings.
    """
    members = members.withColumns(
        {"order": F.struct("item_id", "item"), "one": F.lit(1)}
    )
    ranked = with_running_totals(members, ["template"], "order", "one").withColumn(
        "rank", F.col("total") - F.col("below")
    )
    ranked = materialise_as_parquet(
        ranked.select("template", "rank", "total", "item", "item_id"), "templates"
    )
    tiled_members = (
        tilings.join(ranked, "item")
        .groupBy("excerpt", "template")
        .agg(F.collect_list("rank").alias("ranks"))
    )
    used_ranks = F.coalesce("ranks", F.array())
    first_unused_rank = F.array_min(
        F.array_except(
            F.sequence(F.lit(1).cast("long"), F.size(used_ranks) + 1), used_ranks
        )
    )
    template_tilings = tilings.withColumnRenamed("item", "template").join(
        tiled_members, ["excerpt", "template"], "left"
    )
    template_leaks = SkewAwareLookup(ranked, "template", "rank").attach(
        template_tilings.withColumn("rank", first_unused_rank)
    )
    return template_leaks.withColumn("n_items", F.col("total") - F.size(used_ranks))


def _count_covered_words(starts: Column, min_match: int) -> Column:
    """Count the distinct word positions covered by the seeds beginning at `starts`."""
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    starts, lambda start: F.sequence(start, start + min_match - 1)
                )
            )
        )
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's low bits select a cell, and its top two 6-bit groups each set a bit in it."""
    n_seeds = items.agg(F.sum(F.size("seeds"))).first()[0] or 0
    cells = np.zeros(min(2 ** n_seeds.bit_length(), _MAX_BLOOM_CELLS), np.int64)
    seeds = items.select(F.explode("seeds").alias("seed"))
    bitmask = F.expr(
        "shiftleft(1L, int(seed >>> 58)) | shiftleft(1L, int((seed >>> 52) & 63))"
    )
    cell_masks = (
        seeds.groupBy(F.col("seed").bitwiseAND(len(cells) - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    cells = bloom_filter[seeds.view(np.int64) & (len(bloom_filter) - 1)]
    return (cells >> (seeds >> 58)) & (cells >> (seeds >> 52 & 63)) & 1 == 1


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Extract each document's words covered by seeds that pass the Bloom filter, with their positions in `places`."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, texts in iter_blocks(rows):
            tokens = words.terms(texts)
            hashes = tokens.hashes()
            seeds = words.hash_ngrams(hashes, min_match)
            hits = np.flatnonzero(_might_contain(broadcast_filter.value, seeds))
            hits = hits[
                hits + min_match
                <= tokens.bounds[np.searchsorted(tokens.bounds, hits, "right")]
            ]
            for doc_id, doc_offset, (start, end) in zip(
                doc_ids, tokens.bounds, pairwise(np.searchsorted(hits, tokens.bounds))
            ):
                if start < end:
                    covered_words, positions = _extract_covered_words(
                        hashes, hits[start:end], min_match
                    )
                    doc_seeds = words.distinct(seeds[hits[start:end]]).view(np.int64)
                    yield doc_id, covered_words.tobytes(), (
                        positions - doc_offset
                    ).astype(np.int32).tobytes(), doc_seeds

    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    excerpts = map_rows(
        texts,
        extract_excerpts,
        "doc_id long, doc_words binary, places binary, seeds array<long>",
    )
    excerpt_json = F.to_json(F.struct("doc_id", "doc_words", "places"))
    return excerpts.withColumn("excerpt", F.unhex(F.md5(excerpt_json)))


def _extract_covered_words(
    hashes: np.ndarray, starts: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes covered by the seeds at `starts`, with a zero marking each gap, and their positions."""
    positions = words.distinct((starts[:, None] + np.arange(min_match + 1)).ravel())
    return (
        np.where(
            np.diff(positions) == 1,
            hashes.take(positions[:-1], mode="clip"),
            np.uint64(0),
        ),
        positions,
    )


def _tiled(pairs: DataFrame, excerpts: DataFrame, min_match: int) -> DataFrame:
    """Compute `coverage` and `tiles` for each (excerpt, item) pair.

    A document may contain an entire benchmark, so its excerpt is shuffled and indexed once and sorted ahead of its
    items. Each item is tiled only against the spans covered by its own seeds.
    """

    def tile_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for excerpt_key, group in groupby(rows, lambda row: row[0]):
            _, doc_id, doc_words, positions, *_ = next(group)
            excerpt = _Excerpt(
                np.frombuffer(doc_words, np.uint64),
                np.frombuffer(positions, np.int32),
                min_match,
            )
            for *_, item, item_words in group:
                item_words = np.frombuffer(item_words, np.uint64)
                tiles = excerpt.tiles(item_words)
                yield excerpt_key, doc_id, item, sum(
                    length for _, _, length in tiles
                ) / len(item_words), tiles

    tiling_input = excerpts.select("excerpt", "doc_id", "doc_words", "places")
    tiling_input = tiling_input.unionByName(
        pairs.select("excerpt", "item", "item_words"), allowMissingColumns=True
    )
    sorted_input = tiling_input.repartition("excerpt").sortWithinPartitions(
        "excerpt", F.asc_nulls_first("item")
    )
    return map_rows(
        sorted_input,
        tile_partition,
        f"excerpt binary, doc_id long, item binary, coverage double, tiles {_TILES_SCHEMA}",
    )


class _Excerpt:
    """A subset of a document's words and their original positions, indexed by seed."""

    def __init__(
        self, hashes: np.ndarray, positions: np.ndarray, min_match: int
    ) -> None:
        seeds = words.hash_ngrams(hashes, min_match)
        self._hashes = hashes
        self._places = positions
        self._min_match = min_match
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[tuple[int, int, int]]:
        """Return the tiles `find_greedy_tiles` would find for the item and the full document, sorted by item position."""
        item_seeds = words.distinct(words.hash_ngrams(item, self._min_match))
        ranges = zip(
            np.searchsorted(self._seeds, item_seeds),
            np.searchsorted(self._seeds, item_seeds, "right"),
        )
        starts = np.concatenate([self._starts[left:right] for left, right in ranges])
        covered_words, positions = _extract_covered_words(
            self._hashes, starts, self._min_match
        )
        tiles = sorted(find_greedy_tiles(item, covered_words, self._min_match))
        return [
            (item_start, int(self._places[positions[match_start]]), length)
            for item_start, match_start, length in tiles
        ]
