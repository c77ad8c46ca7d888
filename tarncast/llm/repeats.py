"""Deduplicate passages within and across documents using content-defined chunking.

A rolling gear hash is computed over the bytes. A word is a chunk boundary if its hash is the minimum in any window
of `spacing` consecutive words, so boundaries depend only on local content and an insertion does not shift them
elsewhere. A chunk runs from one boundary to the first boundary at least `min_words` later. Chunks overlap, with one
starting at every boundary, because non-overlapping chunks would resynchronise after a shift only by chance.

Chunks are deduplicated by their 128-bit digest. A duplicate passage of at least `min_words + 2 * spacing + 3` words
(50 by default) is always detected, and one shorter than `min_words` never is. Text outside the passage's outermost
shared boundaries is retained, usually a few words at each end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarncast.llm import words
from tarncast.llm.columns import utf8
from tarncast.llm.tasks import iter_blocks, iter_rows

MIN_WORDS = 27
SPACING = 10

_GEAR_TABLE = words.random_constants(256, seed=2).astype(np.uint16)
_CHUNK_BATCH_SIZE = 500_000
_CHUNK_SCHEMA = "doc_id long, text_key int, start int, length int, digest_high long, digest_low long, known_repeat boolean"


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, spacing: int = SPACING
) -> DataFrame:
    """Remove chunks of `text` that already occurred in the same document or in one with a smaller `doc_id`.

    All rows and columns are preserved. Two columns are added or overwritten: `removed_spans`, the (start, end) byte
    offsets in the original UTF-8, and `removed_bytes`. Null text stays null, and a full duplicate becomes blank.
    A chunk that overlaps its own first occurrence is not a duplicate. Rows sharing an id are treated as one document,
    ordered by text hash, and identical rows get identical results. Rows with a null id are left unchanged.
    """
    keyed = docs.select(
        "doc_id", F.hash("text").alias("text_key"), F.struct("*").alias("row")
    )
    keyed = keyed.join(
        find_repeated_spans(docs, min_words, spacing), ["doc_id", "text_key"], "left"
    )
    spans = F.coalesce("spans", F.array())
    original_text = F.col("row.text")
    text = F.when(F.col("spans").isNull(), original_text).otherwise(
        _remove_spans(original_text, spans)
    )
    removed_bytes = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("removed_spans", spans)
        .withField("removed_bytes", removed_bytes)
    )
    return keyed.select(row.alias("row")).select("row.*")


def find_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, spacing: int = SPACING
) -> DataFrame:
    """Return the merged byte `spans` of duplicate chunks for each affected `doc_id` and `text_key` (text hash)."""

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _flag_batch_duplicates(
            _build_chunk_table(*block, min_words, spacing)
            for block in iter_blocks(iter_rows(batches))
        )

    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.hash("text"), utf8("text")
    )
    chunks = texts.toDF("doc_id", "text_key", "text").mapInArrow(
        chunk_partition, _CHUNK_SCHEMA
    )
    # Salt the duplicates already flagged map-side to limit skew: a digest's window gets only one document per batch.
    digest_window = Window.partitionBy(
        "digest_high", "digest_low", F.when(F.col("known_repeat"), F.col("doc_id"))
    )
    ranked = chunks.withColumn(
        "holder", F.rank().over(digest_window.orderBy("doc_id", "text_key"))
    )
    duplicates = ranked.filter("known_repeat OR holder > 1").withColumn(
        "end", F.col("start") + F.col("length")
    )

    text_window = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicates = duplicates.withColumn(
        "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    duplicates = duplicates.withColumn("passage", F.count_if("opens").over(text_window))
    passages = duplicates.groupBy("doc_id", "text_key", "passage").agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return passages.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 16-bit gear hash `h = (h << 2) + GEAR[byte]` at every byte. Each depends on the last eight bytes."""
    hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    for stride in (1, 2, 4):
        hashes[stride:] += hashes[:-stride] << np.uint16(2 * stride)
    return hashes


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.octet_length(data))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    # Bind the bytes to a lambda argument so they are copied once. A binary column would be copied in full per span.
    return F.transform(F.array(text.cast("binary")), concat_remaining)[0]


def _find_chunk_boundaries(
    tokens: words.Words, text_indices: np.ndarray, spacing: int
) -> np.ndarray:
    """Return the word indices where a chunk can start or end (exclusive), including both ends of every text."""
    sort_keys = compute_gear_hashes(tokens.data)[tokens.starts - 1].astype(
        np.int64
    ) << 32 | np.arange(len(text_indices))
    n_windows = max(len(sort_keys) - spacing + 1, 0)
    window_min = sort_keys[:n_windows].copy()
    for offset in range(1, spacing):
        np.minimum(window_min, sort_keys[offset : offset + n_windows], out=window_min)
    is_boundary = np.zeros(len(sort_keys) + 1, bool)
    is_boundary[
        window_min[text_indices[:n_windows] == text_indices[spacing - 1 :]] & 0xFFFFFFFF
    ] = True
    is_boundary[tokens.bounds] = True
    return np.flatnonzero(is_boundary)


def _build_chunk_table(
    doc_ids: Sequence[int],
    text_keys: Sequence[int],
    texts: Sequence[bytes],
    min_words: int,
    spacing: int,
) -> pa.Table:
    tokens = words.split(texts, words.SPLIT_ON_WHITESPACE_AND_IDEOGRAPHS)
    text_indices = tokens.owners()
    boundaries = _find_chunk_boundaries(tokens, text_indices, spacing)
    start_word = boundaries[:-1][
        boundaries[:-1] + min_words <= tokens.bounds[text_indices[boundaries[:-1]] + 1]
    ]
    end_word = boundaries[np.searchsorted(boundaries, start_word + min_words)]
    # Add a tail chunk from each text's last chunk start to its end, so a full duplicate is removed completely.
    text_end = tokens.bounds[text_indices[start_word] + 1]
    needs_tail = words.run_start_mask(text_end[::-1])[::-1] & (end_word < text_end)
    start_word = np.concatenate([start_word, start_word[needs_tail]])
    end_word = np.concatenate([end_word, text_end[needs_tail]])

    chunk_text_indices = text_indices[start_word]
    start = tokens.starts[start_word]
    end = tokens.ends[end_word - 1]
    data, digest = tokens.data, xxhash.xxh3_128_digest
    digests = np.frombuffer(
        b"".join([digest(data[a:b]) for a, b in zip(start.tolist(), end.tolist())]),
        np.int64,
    )
    return pa.table(
        {
            "doc_id": np.array(doc_ids, np.int64)[chunk_text_indices],
            "text_key": np.array(text_keys, np.int32)[chunk_text_indices],
            "start": (start - tokens.origins[chunk_text_indices]).astype(np.int32),
            "length": (end - start).astype(np.int32),
            "digest_high": digests[::2],
            "digest_low": digests[1::2],
        }
    )


def _flag_batch_duplicates(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Flag chunks that match an earlier chunk in the same batch. These are duplicates regardless of other partitions.

    A text is never split across batches, so this finds all duplicates within a text.
    """
    sort_cols = ("digest_high", "digest_low", "doc_id", "text_key", "start")
    for chunks in tables:
        while (
            chunks.num_rows < _CHUNK_BATCH_SIZE
            and (next_table := next(tables, None)) is not None
        ):
            chunks = pa.concat_tables([chunks, next_table])
        order = np.lexsort([chunks[name].to_numpy() for name in reversed(sort_cols)])
        high, low, ids, keys, starts, lengths = (
            chunks[name].to_numpy()[order] for name in (*sort_cols, "length")
        )
        is_first = words.run_start_mask(high) | words.run_start_mask(low)
        first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        is_duplicate = np.empty(len(ids), bool)
        is_duplicate[order] = (
            (ids != ids[first_indices])
            | (keys != keys[first_indices])
            | (starts - starts[first_indices] >= lengths)
        )
        yield from chunks.append_column(
            "known_repeat", pa.array(is_duplicate)
        ).to_batches()
