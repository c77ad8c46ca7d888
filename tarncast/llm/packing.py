"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

A document is split only if it is longer than a sequence. A linear program over the histogram of piece lengths decides
how often to use each pattern of lengths. A piece's rank among those of the same length then determines its sequence,
so the pieces are never collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarncast.llm.columns import utf8
from tarncast.llm.cutting_stock import solve_cutting_stock
from tarncast.llm.tasks import iter_blocks, broadcast, map_rows
from tarncast.llm.tokens import Encoder, read_tokenizer_json
from tarncast.sources.workspace import materialise_as_parquet

SEQUENCE_TOKENS = 2048

# Lengths are rounded up to at most this many widths to bound the linear program. Packed pieces remain contiguous.
_MAX_DISTINCT_WIDTHS = 512
# Salt each width into this many partitions for ranking, so a common width does not cause task skew.
_N_SALTS = 1024
# There are at most half a million (width, salt) counts, spread evenly across this many tasks.
_COUNTING_TASKS = 16
# A larger batch has fewer distinct words per byte, but uses about twelve times its size in memory.
_TOKENISE_BATCH_BYTES = 2**23
_SLOTS_SCHEMA = (
    "width int, first_rank long, end_rank long, first_sequence long, per_sequence long"
)


def tokenise_and_split(
    docs: DataFrame,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each (doc_id, text), append `end_id`, and split the ids into full-length pieces and a remainder.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian uint32). A null or empty text
    yields only the end id. Every row is treated as a document, even if its id is null or duplicated. Each text is
    encoded in full, using about twelve times its size in memory.
    """
    encoder = broadcast(docs.sparkSession, Encoder(read_tokenizer_json(tokenizer_path)))

    def iter_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, texts in iter_blocks(rows, _TOKENISE_BATCH_BYTES):
            for doc_id, ids in zip(doc_ids, encoder.value.encode(texts)):
                ids = np.concatenate([ids, np.array([end_id], "<u4")])
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    yield doc_id, start, len(piece), len(ids), piece.tobytes()

    texts = docs.select(
        F.col("doc_id").cast("long"), utf8(F.make_valid_utf8("text")).alias("text")
    )
    return map_rows(
        texts,
        iter_pieces,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece from `tokenise_and_split` a zero-based `sequence_id` and an `offset` in that sequence.

    The layout carries `ids_crc32` instead of the token ids, so they are neither stored nor shuffled. Pieces of equal
    width are assigned in hash order to mix the corpus. Within a sequence, the longest piece comes first.
    """
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    granularity = math.ceil(sequence_tokens / _MAX_DISTINCT_WIDTHS)
    capacity = sequence_tokens // granularity
    pieces = materialise_as_parquet(
        pieces.withColumn("ids_crc32", F.crc32("ids")).select(*columns), "pieces"
    ).withColumns(
        {
            "width": F.least(
                F.ceil(F.col("length") / granularity), F.lit(capacity)
            ).cast("int"),
            "salt": F.pmod(F.xxhash64(*columns), F.lit(_N_SALTS)),
        }
    )
    histogram = (
        pieces.groupBy("width")
        .agg(F.count("*").alias("n"), F.max("length").alias("longest"))
        .collect()
    )
    if any(row.longest > sequence_tokens for row in histogram):
        raise ValueError(
            f"some pieces are longer than a sequence of {sequence_tokens} tokens"
        )
    plan = solve_cutting_stock({row.width: row.n for row in histogram}, capacity)
    # The number of patterns depends only on the widths, so the slots table is safe to broadcast.
    slots = pa.table(
        list(np.array(list(_iter_slots(plan)), np.int64).reshape(-1, 5).T),
        StructType.fromDDL(_SLOTS_SCHEMA).names,
    )
    slots = pieces.sparkSession.createDataFrame(slots, _SLOTS_SCHEMA)

    layout = (
        _rank_within_width(pieces, columns)
        .join(F.broadcast(slots), "width")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    layout = layout.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "rank"
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    return layout.select(*columns, "sequence_id", offset.alias("offset"))


def join_token_ids(layout: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add the token `ids` from the source pieces to a layout, shuffling them only once."""
    join_keys = ["doc_id", "start", "length", "ids_crc32"]
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).select(*join_keys, "ids")
    # Unlike a join, a window matches null keys and does not fan out on duplicate rows.
    ids = F.first("ids", ignorenulls=True).over(Window.partitionBy(*join_keys))
    combined = layout.unionByName(pieces, allowMissingColumns=True)
    return combined.withColumn("ids", ids).filter(F.col("sequence_id").isNotNull())


def build_sequences(
    packed_pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces from `join_token_ids` into rows of `sequence_id`, `n_tokens`, `offsets` and padded `ids`.

    A sequence whose length is a power of two is not padded, since it can be batched with others of that length.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, F.concat(ids, padding).alias("ids")
    )


def _rank_within_width(pieces: DataFrame, order_by: list[str]) -> DataFrame:
    """Add each piece's zero-based `rank` within its width. Only a width's per-salt counts go to a single task."""
    counts = (
        pieces.groupBy("width", "salt")
        .count()
        .repartitionById(_COUNTING_TASKS, "width")
    )
    salt_offset = F.sum("count").over(
        Window.partitionBy("width").orderBy("salt")
    ) - F.col("count")
    rank_in_salt = (
        F.row_number().over(Window.partitionBy("width", "salt").orderBy(*order_by)) - 1
    )
    with_offsets = pieces.join(
        counts.select("width", "salt", salt_offset.alias("before")), ["width", "salt"]
    )
    return with_offsets.withColumn("rank", F.col("before") + rank_in_salt)


def _iter_slots(
    plan: Counter[tuple[int, ...]],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the rank range and target sequences for each width in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for width, per_sequence in Counter(pattern).items():
            yield width, next_rank[width], next_rank[
                width
            ] + n_sequences * per_sequence, sequence_id, per_sequence
            next_rank[width] += n_sequences * per_sequence
        sequence_id += n_sequences
